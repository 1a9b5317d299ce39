import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from hailgrid.llm import queries
from hailgrid.llm.top_k import SortedLists, find_top_k_rows, quantise, top_k
from tests.llm import support
from tests.support.compare import to_sorted_tuples

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_rows, rows, k):
    result = []
    for query_id, query_vector in query_rows:
        scores = [
            (-sum(map(int.__mul__, query_vector, v)), n)
            for n, v in rows
            if n != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], start=1)
        result += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(result)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.data(), st.integers(1, 40), st.integers(1, 5))
def test_top_k_matches_full_scan_with_ties(data, num_vectors, dimensions):
    vectors = data.draw(
        arrays(np.int64, (num_vectors, dimensions), elements=st.integers(-3, 3))
    )
    query_vectors = data.draw(
        arrays(np.int64, (4, dimensions), elements=st.integers(-3, 3))
    )
    k = data.draw(st.integers(1, num_vectors))
    expected = np.sort(np.argsort(-query_vectors @ vectors.T, kind="stable")[:, :k])
    assert (find_top_k_rows(SortedLists(vectors), query_vectors, k) == expected).all()


def test_scan_terminates_early_when_top_scores_dominate():
    vectors = np.random.default_rng(0).integers(-5, 5, (1000, 3))
    vectors[[7, 500]] = [[90, -90, 90], [80, -80, 80]]
    sorted_lists = SortedLists(vectors)
    assert find_top_k_rows(sorted_lists, np.array([[1, -2, 1]]), 2).tolist() == [
        [7, 500]
    ]
    assert 2 * sorted_lists.depth == 250


def test_handles_multiple_blocks_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).integers(-9, 9, (120, 6))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), start=-30))
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS query_block"
    )
    result = top_k(df.filter("vec_id % 4 = 0"), df, k=5, block_rows=16)
    assert to_sorted_tuples(result) == brute_force_top_k(
        [row for row in rows if row[0] % 4 == 0], rows, 5
    )


def test_handles_edge_case_vectors(spark):
    large = 2**31
    valid_rows = [
        (0, [large, 1]),
        (1, [large, 2]),
        (2, [large, 3]),
        (3, []),
        (4, [1, 1, 5]),
    ]
    ignored_rows = [
        (1, [large, 2]),
        (2, [large, 9]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    df = spark.createDataFrame(valid_rows + ignored_rows, SCHEMA)
    assert to_sorted_tuples(top_k(df, df, k=9)) == brute_force_top_k(
        valid_rows, valid_rows, 9
    )
    assert (
        to_sorted_tuples(top_k(df.limit(0), df, 5))
        == to_sorted_tuples(top_k(df, df.limit(0), 5))
        == []
    )
    with pytest.raises(ValueError, match="positive"):
        top_k(df, df, 0)


def test_clamps_overflowing_score_to_int64_range(spark):
    df = spark.createDataFrame(
        [(0, [1e30]), (1, [-1e30])], "vec_id bigint, v array<float>"
    )
    df = df.withColumn("vector", quantise("v", 256))
    assert to_sorted_tuples(top_k(df, df, 1)) == [
        (0, 1, 1, -(2**63)),
        (1, 1, 0, -(2**63)),
    ]


def test_only_finite_vectors_are_quantised(spark):
    vectors = [[0.5, -0.001], [float("nan")], [float("-inf")], [None], None]
    df = spark.createDataFrame(list(enumerate(vectors)), "n bigint, v array<float>")
    result = to_sorted_tuples(df.select("n", quantise("v", 256)))
    assert [vector for _, vector in result] == [[128, -1], None, None, None, None]


def test_query_matches_reference_sql(spark, sample_tables):
    embeddings = support.read(sample_tables, "embeddings")
    expected = support.run_statement("nearest_embeddings", embeddings=embeddings)
    assert to_sorted_tuples(
        queries.nearest_embeddings(spark, sample_tables)
    ) == to_sorted_tuples(expected)
