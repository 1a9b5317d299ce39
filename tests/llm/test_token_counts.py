import json
from pathlib import Path

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from hailgrid.llm import queries
from hailgrid.llm.token_counts import MergeTransducer, TokenCounter, count_tokens
from hailgrid.llm.tokenizer_file import END_MARK, get_merge_ranks
from hailgrid.llm.word_splitter import SPLIT_PATTERN, WordSplitter
from tests.llm import support
from tests.support.compare import to_sorted_tuples

MIXED_CHAR_CLASS_TEXT = st.text("  \n '''stmdrvleaé1½!🚕", max_size=30)
TEXT_FRAGMENTS = [
    "the",
    "ing",
    " ",
    "a",
    "aa",
    "==",
    "-",
    "0",
    "00",
    "ation",
    "é",
    "<|endoftext|>",
    "\n",
]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(Path(path).read_text(encoding="utf-8"))


@pytest.fixture(scope="module", params=[3, 1000])
def splitter(request):
    return WordSplitter(window_bytes=request.param)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(MIXED_CHAR_CLASS_TEXT)
def test_splitter_matches_regex_for_any_window_size(splitter, text):
    words = [
        word
        for batch in splitter.words(text.encode() + END_MARK)
        for word in batch.to_pylist()
    ]
    assert words == [
        *(word.encode() for word in regex.findall(SPLIT_PATTERN, text)),
        END_MARK,
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_counts_match_reference_tokenizer(counter, texts):
    counts = counter.counts([text.encode() for text in texts])
    assert counts.tolist() == [len(support.reference_token_ids(text)) for text in texts]


def test_appended_byte_can_invalidate_earlier_merges():
    pairs = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b"), (b"ab", b"cd")]
    transducer = MergeTransducer({pair: rank for rank, pair in enumerate(pairs)})
    assert [transducer.count(b"abcde"[:size]) for size in range(6)] == [
        0,
        1,
        1,
        2,
        1,
        3,
    ]


def test_transition_cache_eviction_preserves_counts(path):
    transducer = MergeTransducer(
        get_merge_ranks(json.loads(Path(path).read_bytes())), most_transitions=20
    )
    for word in support.generate_prose(0, words=300).removesuffix(".").split():
        assert transducer.count(word.encode()) == len(support.reference_token_ids(word))


def test_handles_edge_case_rows_and_empty_input(spark, path):
    rows = support.make_edge_case_rows()
    expected = [
        (doc_id, len((text or "").encode()), len(support.reference_token_ids(text)))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        count_tokens(support.create_documents_df(spark, rows), path)
    ) == support.sort_rows(expected)
    assert (
        to_sorted_tuples(count_tokens(support.create_documents_df(spark, []), path))
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        count_tokens(
            support.create_documents_df(spark, []),
            queries.tokenizer_path("word_bpe_49k.json"),
        )


def test_query_matches_reference_tokenizer(spark, sample_tables):
    expected = []
    for doc_id, text in support.read_texts(sample_tables).items():
        count = len(support.reference_token_ids(text))
        expected.append((doc_id, len(text.encode()), count, count > 512))
    assert to_sorted_tuples(
        queries.document_token_counts(spark, sample_tables)
    ) == sorted(expected)
