import zlib
from collections import Counter

import numpy as np
import pytest
import regex

from hailgrid.llm import language_id, queries
from hailgrid.llm.language_id import Profiler, fit_languages
from tests.llm import support
from tests.support.compare import to_sorted_tuples

# Syllables for two synthetic languages.
SYLLABLES = {"xa": ("ka", "tu", "mir", "zo"), "xb": ("ле", "на", "дом", "ри")}


def reference_profile(profiler, text):
    profile = np.zeros(profiler.dimensions)
    n = profiler.ngram
    if not regex.search(r"\p{L}", text):
        return profile
    padded = (
        " " * (n - 1) + " ".join(regex.findall(r"[\p{L}\p{M}]+", text.lower())) + " "
    )
    for ngram, count in Counter(
        padded[i : i + n] for i in range(len(padded) - n + 1)
    ).items():
        vectors = [profiler._letter_vector(ord(letter)) for letter in reversed(ngram)]
        ngram_vector = np.prod(
            [np.roll(vector, shift) for shift, vector in enumerate(vectors)], axis=0
        )
        profile += count.bit_length() * ngram_vector
    return profile


@pytest.mark.parametrize("ngram", [2, 3, 4])
def test_batched_profiles_match_per_text_reference(ngram, monkeypatch):
    monkeypatch.setattr(language_id, "_BOUND_AT_ONCE", 16)
    profiler = Profiler(dimensions=64, ngram=ngram)
    texts = support.EDGE_CASE_TEXTS[1:]
    assert (
        profiler.profiles(texts)
        == [reference_profile(profiler, text) for text in texts]
    ).all()


def test_profile_depends_on_character_order():
    forward, backward = Profiler().profiles(["abcdefgh", "hgfedcba"])
    assert abs(forward @ backward) / (forward @ forward) < 0.1


def test_handles_edge_case_rows(spark):
    languages = [*SYLLABLES, *SYLLABLES]
    rows = [
        (n, support.generate_prose(n, syllables=SYLLABLES[lang]))
        for n, lang in enumerate(languages)
    ]
    invalid_rows = [(8, "unlabelled"), (9, "123"), (10, None)]
    train_df = support.create_documents_df(
        spark, rows + invalid_rows, lang=[*languages, None, "xc", "xa"]
    )
    mostly_xb_text = "kazo " * 20 + support.generate_prose(
        0, words=3000, syllables=SYLLABLES["xb"]
    )
    test_rows = [
        *support.make_edge_case_rows(),
        (100, "TUKA zomir"),
        (101, mostly_xb_text),
    ]
    result = to_sorted_tuples(
        fit_languages(train_df).predict(support.create_documents_df(spark, test_rows))
    )

    assert len(result) == len(test_rows)
    for doc_id, language, score in result:
        has_letter = any(map(str.isalpha, dict(test_rows)[doc_id] or ""))
        assert language in SYLLABLES if has_letter else (language, score) == ("und", 0)
        assert 0 <= score <= 1
    assert [language for doc_id, language, _ in result if doc_id in (100, 101)] == [
        "xa",
        "xb",
    ]


def test_breaks_ties_by_language_code(spark):
    train_df = support.create_documents_df(
        spark, [(1, "same"), (2, "same")], lang=["xb", "xa"]
    )
    assert to_sorted_tuples(fit_languages(train_df).predict(train_df)) == [
        (1, "xa", 1),
        (2, "xa", 1),
    ]


def test_handles_empty_input(spark):
    model = fit_languages(support.create_documents_df(spark, []))
    assert to_sorted_tuples(
        model.predict(support.create_documents_df(spark, [(1, "text")]))
    ) == [(1, "und", 0)]
    assert to_sorted_tuples(model.predict(support.create_documents_df(spark, []))) == []


def test_held_out_accuracy(spark, sample_tables):
    labels = dict(
        to_sorted_tuples(
            support.read(sample_tables, "documents").select(["doc_id", "lang"])
        )
    )
    result = to_sorted_tuples(queries.document_languages(spark, sample_tables))
    assert [row[:2] for row in result] == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in labels
    ]
    assert (
        np.mean([labels[n] == lang for n, held_out, lang, _ in result if held_out])
        >= 0.97
    )
