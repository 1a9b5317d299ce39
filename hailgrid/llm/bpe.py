"""Byte-level byte-pair encoding (BPE) and decoding using Spark higher-order functions.

Merges are applied by an `aggregate` over each word's bytes, with merge ranks stored in a literal.
Spark map lookups are linear scans, so the ranks are hash-bucketed by token pair into an array of
small maps. Python only pre-tokenizes text into words and looks up words that are already encoded.
"""

import base64
import json
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    format_string,
    from_json,
    get,
    lit,
    log2,
    map_from_arrays,
    octet_length,
    raise_error,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hailgrid.llm.arrays import to_list_array, list_lengths
from hailgrid.llm.documents import (
    select_id_and_text,
    rebatch_by_text_size,
    get_utf8_texts,
)
from hailgrid.llm.long_words import LongWordCutter
from hailgrid.llm.tokenizer_file import END_MARK
from hailgrid.llm.word_splitter import WordSplitter
from hailgrid.session import settings, stored, task_count

# The lexicon is broadcast to every task, so cap its word count and the bytes per word.
LEXICON_WORDS = 1 << 19
_LEXICON_WORD_BYTES = 32

# Up to this many tokens, merging one pair per step is faster than finding all its occurrences.
_SHORT_WORD_LENGTH = 32

# Spark disallows subqueries in lambdas because correlated ones are unsafe. A constant one is safe.
_LAMBDA_SUBQUERY_CONF = {
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true"
}


class BytePairCodec:
    """BPE encoder and decoder for a trained vocabulary in which token ids are merge ranks.

    Each match of `word_splitter.SPLIT_PATTERN`, called a *word*, is encoded independently.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self._size = max(ranks.values()) + 1

    @classmethod
    def from_rank_file(cls, path: str) -> Self:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(
        self, docs: DataFrame, max_lexicon_words: int = LEXICON_WORDS
    ) -> DataFrame:
        """Return `doc_id` and the full text's `token_ids` for every row, including duplicates.

        Null or empty text produces no ids, special token strings are treated as ordinary text, and
        empty input returns no rows.

        The most frequent words in the corpus are encoded once and cached in a size-limited lexicon.
        All other words are encoded inline, so texts and ids are never shuffled. Very long words are
        split at boundaries that no token can span, and encoded in parts.
        """
        texts = select_id_and_text(docs)
        cutter = docs.sparkSession.sparkContext.broadcast(LongWordCutter(self.ranks))
        lexicon = self.encode_words(
            _get_frequent_words(texts, cutter, max_lexicon_words)
        ).toArrow()

        def encode_text(maps: Column) -> Column:
            def encode_part(part: Column) -> Column:
                return concat(part["ids"], self._folded(part["word"], maps))

            return flatten(transform("parts", encode_part))

        partially_encoded = _encode_known_words(texts, cutter, lexicon)
        return _with_large_literal_column(
            partially_encoded, "token_ids", self._rank_maps(), encode_text
        ).drop("parts")

    def encode_words(self, words: DataFrame) -> DataFrame:
        """Add an `ids` column with the token ids of each binary `word`."""
        word = col("word")
        return _with_large_literal_column(
            words, "ids", self._rank_maps(), lambda maps: self._folded(word, maps)
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `token_ids` into a binary `decoded` column. An unknown id raises an error."""
        tokens = {
            rank: base64.b64encode(token).decode() for token, rank in self.ranks.items()
        }
        tokens_by_id = _large_literal(
            [tokens.get(rank) for rank in range(self._size)], "array<binary>"
        )

        def decode_ids(vocab: Column) -> Column:
            def look_up_token(token_id: Column) -> Column:
                unknown_id_error = raise_error(
                    format_string("no token has the id %s", token_id)
                )
                return coalesce(get(vocab, token_id), unknown_id_error)

            return array_join(transform("token_ids", look_up_token), "").cast("binary")

        # Only strings can be concatenated in linear time. The casts preserve the raw bytes.
        return _with_large_literal_column(
            encoded, "decoded", tokens_by_id.cast("array<string>"), decode_ids
        )

    def _rank_maps(self) -> Column:
        """Build the bucketed maps of each mergeable pair's rank, keyed by the left token id."""
        maps = [([], []) for _ in range(self._size)]
        for token, rank in self.ranks.items():
            for split_at in range(1, len(token)):
                left = self.ranks.get(token[:split_at])
                right = self.ranks.get(token[split_at:])
                if left is not None and right is not None:
                    left_ids, ranks = maps[self._map_of(left, right)]
                    left_ids.append(left)
                    ranks.append(rank)
        buckets = _large_literal(maps, "array<array<array<int>>>")
        return transform(buckets, lambda bucket: map_from_arrays(bucket[0], bucket[1]))

    def _map_of(self, left, right):
        """Return the bucket index for a pair of token ids. Accepts integers or columns."""
        return (left * 257 + right) % self._size

    def _folded(self, word: Column, rank_maps: Column) -> Column:
        """Encode one word, starting from its byte ids and merging the lowest-rank pair each step."""

        def look_up_rank(left: Column, right: Column) -> Column:
            return get(rank_maps, self._map_of(left, right))[left]

        def merge_best(ids: Column, ranks: Column) -> Column:
            return _let(
                array_min(ranks),
                lambda min_rank: when(
                    min_rank.isNull(), _make_merge_state(ids, is_final=True)
                ).otherwise(_make_merge_state(_merge_best_pair(ids, ranks, min_rank))),
            )

        def merge_step(state: Column, _: Column) -> Column:
            ids = state["ids"]
            ranks = zip_with(ids, F.slice(ids, 2, size(ids)), look_up_rank)
            return when(state["is_final"], state).otherwise(
                _let(ranks, lambda r: merge_best(ids, r))
            )

        byte_ids = _large_literal(
            [self.ranks[bytes([byte])] for byte in range(256)], "array<int>"
        )
        characters = array_remove(split(F.decode(word, "ISO-8859-1"), ""), "")
        initial_ids = transform(
            characters, lambda character: get(byte_ids, F.ascii(character))
        )
        return _let(
            initial_ids,
            lambda ids: aggregate(ids, _make_merge_state(ids), merge_step)["ids"],
        )


def _make_merge_state(ids: Column, is_final: bool = False) -> Column:
    return struct(ids.cast("array<int>").alias("ids"), lit(is_final).alias("is_final"))


def _merge_best_pair(ids: Column, ranks: Column, min_rank: Column) -> Column:
    """Replace the first pair in `ids` with rank `min_rank` by the token with that id.

    In long words, later occurrences of the pair, which would be merged next, are replaced too. This
    bounds the number of steps by the number of ranks, even for a multi-megabyte word.
    """
    position = array_position(ranks, min_rank).cast("int")
    prefix = F.slice(ids, 1, position - 1)
    suffix = F.slice(ids, position + 2, size(ids))
    # String replacement is left-to-right and non-overlapping, which matches BPE merge semantics.
    mask = array_join(
        transform(ranks, lambda r: when(r == min_rank, "x").otherwise(".")), ""
    )
    for pattern in ("xx", "x."):
        mask = replace(mask, lit(pattern), lit("m-"))
    all_merged = zip_with(
        ids,
        split(mask, ""),
        lambda token_id, flag: when(flag == "m", min_rank).when(flag == ".", token_id),
    )
    first_merged = concat(prefix, array(min_rank), suffix)
    return when(size(ids) <= _SHORT_WORD_LENGTH, first_merged).otherwise(
        array_compact(all_merged)
    )


def _get_frequent_words(
    texts: DataFrame, cutter: Broadcast, max_words: int
) -> DataFrame:
    """Return up to `max_words` of the most frequent distinct words that occur at least twice."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _pretokenize_batches(batches, cutter.value):
            counts = np.bincount(words.indices.to_numpy())
            yield pa.record_batch(
                {"word": words.dictionary.cast(pa.binary()), "count": counts}
            )

    # Bucket frequencies on a log scale, so only a few hundred levels are collected to the driver.
    frequency_level = floor(8 * log2(F.sum("count"))).alias("level")
    word_counts = texts.select("text").mapInArrow(
        count_words, "word binary, count bigint"
    )
    short_words = word_counts.filter(octet_length("word") <= _LEXICON_WORD_BYTES)
    repeated_words = stored(
        short_words.groupBy("word").agg(frequency_level).filter("level > 0")
    )
    remaining, selected_levels = max_words, []
    for level, num_words in sorted(
        repeated_words.groupBy("level").count().collect(), reverse=True
    ):
        if (remaining := remaining - num_words) >= 0:
            selected_levels.append(level)
    frequent_words = repeated_words.filter(col("level").isin(selected_levels)).select(
        "word"
    )
    return frequent_words.repartition(task_count(texts.sparkSession))


def _encode_known_words(
    texts: DataFrame, cutter: Broadcast, lexicon: pa.Table
) -> DataFrame:
    """Split each text into `parts`: the `ids` of a run of lexicon words, then one unknown `word`.

    The last part of each text has an empty `word`.
    """
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)
    unknown_sentinel = -1
    end_sentinel = -2

    def look_up_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words = lexicon_bc.value["word"].to_numpy()
        ids = lexicon_bc.value["ids"].combine_chunks()
        row_by_word = dict(zip(known_words, range(len(known_words))))
        row_by_word[END_MARK] = end_sentinel
        for batch, words in _pretokenize_batches(batches, cutter.value):
            dictionary, indices = (
                words.dictionary.to_numpy(False),
                words.indices.to_numpy(),
            )
            rows = np.array(
                [row_by_word.get(word, unknown_sentinel) for word in dictionary]
            ).take(indices)
            known_ids = ids.take(rows[rows >= 0])
            part_ends = np.flatnonzero(rows < 0)
            id_offsets = np.append(0, np.cumsum(list_lengths(known_ids)))[
                part_ends - range(len(part_ends))
            ]
            is_last = rows[part_ends] == end_sentinel
            fields = {
                "ids": to_list_array(
                    known_ids.flatten(), np.diff(id_offsets, prepend=0)
                ),
                "word": pa.array(
                    np.where(is_last, b"", dictionary[indices[part_ends]]), pa.binary()
                ),
            }
            parts_per_doc = np.diff(np.flatnonzero(is_last), prepend=-1)
            parts = to_list_array(
                pa.record_batch(fields).to_struct_array(), parts_per_doc
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "parts": parts})

    schema = "doc_id bigint, parts array<struct<ids: array<int>, word: binary>>"
    return texts.mapInArrow(look_up_words, schema)


def _pretokenize_batches(
    batches: Iterator[pa.RecordBatch], cutter: LongWordCutter
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield small batches with their pre-tokenized words. `END_MARK` terminates each text."""
    splitter = WordSplitter()
    for batch in rebatch_by_text_size(batches):
        stream = END_MARK.join([*get_utf8_texts(batch), b""])
        yield batch, cutter.cut(
            pa.chunked_array(splitter.words(stream)).combine_chunks()
        )


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal, sent to the JVM as JSON and parsed once during plan optimization."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _with_large_literal_column(
    df: DataFrame, name: str, literal: Column, build_column: Callable[[Column], Column]
) -> DataFrame:
    """Add the column `build_column(literal)`, where `literal` may be several megabytes.

    Spark would include an inline literal in every plan description it retains and logs. As a scalar
    subquery over a one-row table, it is still constant for the tasks but is never printed.
    """
    subquery = (
        df.sparkSession.sql("VALUES (0)").select(literal.alias("literal")).scalar()
    )
    with settings(df.sparkSession, _LAMBDA_SUBQUERY_CONF):
        return df.withColumn(name, _let(subquery, build_column))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), body)[0]
