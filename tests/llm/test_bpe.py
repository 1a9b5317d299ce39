import hashlib
import random
import string
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from hailgrid.llm import queries
from hailgrid.llm.bpe import BytePairCodec
from hailgrid.llm.long_words import LongWordCutter
from tests.llm import support
from tests.support.compare import to_sorted_tuples

MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name, lexicon_words", [(queries.RANK_FILE, 2000), (MULTILINGUAL_VOCAB_FILE, 0)]
)
def test_edge_cases_match_tiktoken_and_round_trip(spark, name, lexicon_words):
    codec = BytePairCodec.from_rank_file(queries.tokenizer_path(name))
    rows = support.make_edge_case_rows()
    encoded = codec.encode(support.create_documents_df(spark, rows), lexicon_words)
    result = to_sorted_tuples(codec.decode(encoded))
    encode = support.rank_encoding(name).encode_ordinary
    assert result == support.sort_rows(
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    )


def test_each_vocabulary_token_encodes_to_its_own_id(spark):
    codec = queries.load_byte_pair_codec()
    tokens = spark.createDataFrame(list(codec.ranks.items()), "word binary, rank int")
    assert all(
        ids == [rank] for _, rank, ids in to_sorted_tuples(codec.encode_words(tokens))
    )


def test_long_random_words_match_tiktoken(spark):
    alphabets = (
        string.ascii_lowercase,
        string.ascii_letters,
        map(chr, range(0x4E00, 0x5E00)),
    )
    words = [
        "".join(random.Random(0).choices([*letters], k=100_000))
        for letters in alphabets
    ]
    rows = list(enumerate([*words, f"before {words[0]} between {words[0]} after"]))
    encoded = queries.load_byte_pair_codec().encode(
        support.create_documents_df(spark, rows)
    )
    assert to_sorted_tuples(encoded) == [
        (doc_id, support.rank_encoding().encode_ordinary(text)) for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def cutter():
    return LongWordCutter(queries.load_byte_pair_codec().ranks)


@settings(deadline=None)
@given(st.text("aeinqstxzAQé的世") | st.text("=-.!*") | st.text("0129"))
def test_splits_words_only_at_token_boundaries(cutter, word):
    encoding = support.rank_encoding()
    parts = list(cutter.parts(word.encode()))
    tokens = encoding.decode_tokens_bytes(encoding.encode_ordinary(word))
    assert b"".join(parts) == word.encode()
    assert set(accumulate(map(len, parts))) <= set(accumulate(map(len, tokens)))


def test_vocabulary_is_not_inlined_in_query_plan(spark, capsys):
    codec = queries.load_byte_pair_codec()
    codec.decode(
        codec.encode(support.create_documents_df(spark, [(1, "a a a")]))
    ).explain()
    assert len(capsys.readouterr().out) < 20_000


def test_handles_empty_table(spark):
    assert (
        to_sorted_tuples(
            queries.load_byte_pair_codec().encode(
                support.create_documents_df(spark, [])
            )
        )
        == []
    )


def test_rejects_unknown_token_id_and_incomplete_vocabulary(spark):
    codec = BytePairCodec({bytes([byte]): byte for byte in range(256)})
    with pytest.raises(PySparkException, match="no token has the id 256"):
        codec.decode(spark.range(1).withColumn("token_ids", lit([1, 256]))).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_query_matches_tiktoken(spark, sample_tables):
    expected = []
    for doc_id, text in support.read_texts(sample_tables).items():
        ids = support.rank_encoding().encode_ordinary(text)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        )
    assert to_sorted_tuples(queries.bpe_round_trip(spark, sample_tables)) == sorted(
        expected
    )
