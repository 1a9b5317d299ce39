"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Each letter
is assigned a random +1/-1 vector. An n-gram vector is the element-wise product (binding) of its
letter vectors, each rotated by its position. A text's profile is the sum (bundling) of its n-gram
vectors, and a language's prototype is the sum of its text profiles.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from hailgrid.llm.documents import (
    select_id_and_text,
    rebatch_by_text_size,
    sanitized_text,
)

UNDETERMINED = "und"

# Prototypes are sent to every task, so reject label sets that are too large to be languages.
MAX_LANGUAGES = 1000

# Number of distinct n-gram vectors held in memory at a time.
_BOUND_AT_ONCE = 1024


@dataclass(frozen=True)
class Profiler:
    """Encodes texts as profiles, ignoring case and collapsing runs of non-letters to one space."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def profiles(
        self, texts: Sequence[str], group_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute one profile per text, or one per group if `group_ids` is given.

        Each n-gram is weighted by the bit length of its count in the text, so heavily repeated
        words do not dominate. All sums are over small integers and are therefore exact.
        Texts without letters contribute nothing.
        """
        group_ids = np.arange(len(texts)) if group_ids is None else group_ids
        alphabet, letters, text_ids = self._letters(texts)
        ngrams, ngram_ids = self._ngrams(letters, len(alphabet))
        text_ids = text_ids[self.ngram - 1 :]
        keys, counts = np.unique(
            (ngram_ids * len(texts) + text_ids)[text_ids >= 0], return_counts=True
        )
        ngram_ids, text_ids = np.divmod(keys, len(texts))
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        weights = np.frexp(counts)[1] * has_letter[text_ids]

        vectors = np.stack([self._letter_vector(letter) for letter in alphabet])
        rotated = [
            np.roll(vectors, self.ngram - 1 - pos, axis=1) for pos in range(self.ngram)
        ]
        profiles = np.zeros((group_ids.max() + 1, self.dimensions))
        for start in range(0, len(ngrams), _BOUND_AT_ONCE):
            batch = ngrams[start : start + _BOUND_AT_ONCE]
            ngram_vectors = rotated[0][batch[:, 0]]
            for pos in range(1, self.ngram):
                ngram_vectors *= rotated[pos][batch[:, pos]]
            span = slice(*np.searchsorted(ngram_ids, [start, start + len(batch)]))
            bins = group_ids[text_ids[span]] * len(batch) + ngram_ids[span] - start
            totals = np.bincount(
                bins, weights[span], len(profiles) * len(batch)
            ).astype(np.float32)
            profiles += totals.reshape(len(profiles), -1) @ ngram_vectors.astype(
                np.float32
            )
        return profiles

    def _letters(
        self, texts: Sequence[str]
    ) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Return the alphabet (space first) and each letter's alphabet index and text index.

        Texts are left-padded with spaces so that no n-gram contains letters from two texts.
        This padding has text index -1.
        """
        padding = self.ngram - 1
        padded = [" " * padding + text.lower() + " " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        observed = np.flatnonzero(np.bincount(code_points)).tolist()
        alphabet = [
            ord(" "),
            *(cp for cp in observed if unicodedata.category(chr(cp))[0] in "LM"),
        ]
        lookup = np.zeros(observed[-1] + 1, np.int32)
        lookup[alphabet] = range(len(alphabet))
        letters = lookup.take(code_points)
        lengths = np.array([len(text) for text in padded])
        text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
        text_ids[(np.cumsum(lengths) - lengths)[:, None] + np.arange(padding)] = -1
        keep_mask = (letters != 0) | (np.roll(letters, 1) != 0) | (text_ids < 0)
        return alphabet, letters[keep_mask], text_ids[keep_mask]

    def _ngrams(
        self, letters: np.ndarray, alphabet_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the letters of each distinct n-gram and the n-gram id at each start position."""
        keys = np.zeros(len(letters) - self.ngram + 1, np.int64)
        for pos in range(self.ngram):
            keys *= alphabet_size
            keys += letters[pos : pos + len(keys)]
        ngram_ids, unique_keys = pd.factorize(keys, size_hint=_BOUND_AT_ONCE)
        starts = np.empty(len(unique_keys), np.intp)
        starts[ngram_ids] = np.arange(len(ngram_ids))
        return letters[starts[:, None] + np.arange(self.ngram)], ngram_ids

    def _letter_vector(self, code_point: int) -> np.ndarray:
        bits = np.random.default_rng([self.seed, code_point]).integers(
            2, size=self.dimensions
        )
        return (2 * bits - 1).astype(np.int8)


@dataclass(frozen=True, eq=False)
class LanguagePrototypes:
    """One unit-length prototype vector per language, with `languages` sorted alphabetically."""

    profiler: Profiler
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, nearest language `lang_pred` and cosine similarity `score`.

        The full text is used, and duplicate rows get identical predictions. Negative similarities
        are clipped to 0, and ties resolve to the first language. Null texts and texts without
        letters are labelled "und" with score 0, as are all texts if the model has no languages.
        """
        labels = np.array([*self.languages, UNDETERMINED])

        def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                profiles = _l2_normalise(
                    self.profiler.profiles(batch["text"].to_pylist())
                )
                similarities = profiles @ self.prototypes.T
                fallback = np.where(profiles.any(axis=1), -np.inf, np.inf)
                nearest = np.column_stack([similarities, fallback]).argmax(axis=1)
                score = similarities.max(axis=1, initial=0).round(9).clip(0, 1)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": labels[nearest],
                        "score": score,
                    }
                )

        schema = "doc_id bigint, lang_pred string, score double"
        return select_id_and_text(docs).mapInArrow(classify, schema)


def fit_languages(
    examples: DataFrame, profiler: Profiler = Profiler()
) -> LanguagePrototypes:
    """Fit prototypes on `text` and `lang`, ignoring rows with a null language or no letters.

    Each task pre-aggregates its profiles and emits only one sum per language.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in rebatch_by_text_size(batches):
            languages = batch["lang"].dictionary_encode()
            profiles = profiler.profiles(
                batch["text"].to_pylist(), languages.indices.to_numpy()
            )
            for language, profile in zip(languages.dictionary.to_pylist(), profiles):
                sums[language] = sums.get(language, 0) + profile
        for language, profile in sums.items():
            if profile.any():
                yield pa.record_batch({"lang": [language], "profile": [profile]})

    labelled = examples.where("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    sums = (
        labelled.mapInArrow(sum_profiles, "lang string, profile array<double>")
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    prototypes = sums["value"].to_numpy().reshape(-1, profiler.dimensions)
    languages = tuple(sums["lang"].unique().to_pylist())
    return LanguagePrototypes(profiler, languages, _l2_normalise(prototypes))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
