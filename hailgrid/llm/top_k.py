"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Based on Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2003). Each
dimension is a sorted list that is only read sequentially. The values read so far give lower and
upper bounds on every candidate's score, and a query stops once no other candidate can reach its k
best lower bounds. Exact scores are then computed for those k candidates only.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from hailgrid.functions.columns import finite_or_null
from hailgrid.llm.arrays import flatten_lists, list_lengths

# Target rows per block. A tile pairs one query block with one candidate block.
BLOCK_ROWS = 8192

# Queries per search batch, sized so that their score bounds fit in the CPU cache.
_STRIP_QUERIES = 64

# The first step reads 25% of each list, and each later step reads 80% of the remainder.
_FIRST_UNREAD, _LATER_UNREAD = 0.75, 0.2

_BIGINT = np.iinfo(np.int64)


def quantise(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component x, or null if any is null or non-finite."""
    is_valid = forall(vector, lambda x: finite_or_null(x).isNotNull())
    return when(is_valid, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query, excluding the query's own id.

    Both inputs have `vec_id` and an integer array `vector`. Returns `query_id`, `rank` (1-based),
    `vec_id` and `score`; ties go to the smaller `vec_id`. Rows with a null id, vector or component
    are dropped, and duplicate ids keep only their lexicographically smallest vector. Shorter
    vectors are zero-padded, and scores are clamped to the 64-bit range. If either input is empty,
    no rows are returned.

    Both inputs are hash-partitioned into blocks of about `block_rows` rows. Each pair of blocks is
    searched independently, so per-task memory and work do not depend on table size or on duplicate
    vectors.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    block_counts = {
        "query_block": max(1, ceil(queries.count() / block_rows)),
        "candidate_block": max(parallelism, ceil(candidates.count() / block_rows)),
    }

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        blocked = df.withColumn(
            block_col, pmod(F.hash("vec_id"), block_counts[block_col])
        )
        other_blocks = sequence(lit(0), lit(block_counts[other_block_col] - 1))
        return blocked.withColumn(other_block_col, explode(other_blocks)).groupBy(
            *block_counts
        )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        # Fetch one extra candidate, since the results may include a self-match.
        return _search_tile(query_rows, candidate_rows, k + 1)

    matches = (
        group_by_tile(queries, "query_block", "candidate_block")
        .cogroup(group_by_tile(candidates, "candidate_block", "query_block"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        matches.filter("query_id != vec_id")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


class SortedLists:
    """One list per dimension, sorted by value and scanned incrementally from both ends.

    Positive weights use the top of a list and negative weights use the bottom, so all queries
    share a single scan. `depth` is the number of entries read from each end.
    """

    def __init__(self, vectors: np.ndarray):
        self.size, self.depth = len(vectors), 0
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self._known = np.zeros_like(vectors)
        self._is_read = np.zeros(vectors.shape, bool)
        self._steps = []

    def ranges(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds on each component after the given scan step."""
        while len(self._steps) <= step:
            self._read_on(_FIRST_UNREAD * _LATER_UNREAD ** len(self._steps))
        return self._steps[step]

    def _read_on(self, unread_fraction: float) -> None:
        prev_depth, self.depth = self.depth, ceil(
            (self.size - int(self.size * unread_fraction)) / 2
        )
        entries = np.r_[
            prev_depth : self.depth, self.size - self.depth : self.size - prev_depth
        ]
        np.put_along_axis(
            self._known, self._rows[entries], self._values[entries], axis=0
        )
        np.put_along_axis(self._is_read, self._rows[entries], True, axis=0)
        last_read = self._values[self.depth - 1], self._values[self.size - self.depth]
        self._steps.append(
            tuple(np.where(self._is_read, self._known, bound) for bound in last_read)
        )


def find_top_k_rows(lists: SortedLists, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the top `k` row indices for each row of `weights`; ties go to the lower index."""
    top_indices = np.empty((len(weights), k), np.intp)
    active_queries, candidates = np.arange(len(weights)), np.arange(lists.size)
    step = 0
    while len(active_queries):
        min_values, max_values = (bounds[candidates] for bounds in lists.ranges(step))
        # Scale the bounds so that the row index breaks ties without reordering distinct scores.
        scaled_weights = weights[active_queries] * lists.size
        midpoint = scaled_weights @ (max_values + min_values).T - candidates
        radius = np.abs(scaled_weights) @ (max_values - min_values).T
        lower_bounds = midpoint - radius
        upper_bounds = midpoint + radius
        can_qualify = upper_bounds >= np.partition(lower_bounds, -k, axis=1)[:, [-k]]
        is_resolved = can_qualify.sum(axis=1) == k
        resolved_rows = candidates[np.nonzero(can_qualify[is_resolved])[1]]
        top_indices[active_queries[is_resolved]] = resolved_rows.reshape(-1, k)
        active_queries = active_queries[~is_resolved]
        candidates = candidates[can_qualify[~is_resolved].any(axis=0)]
        step += 1
    return top_indices


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull())
    return df.filter(is_valid).select(
        col("vec_id").cast("bigint").alias("vec_id"),
        col("vector").cast("array<bigint>").alias("vector"),
    )


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    if not len(query_rows) or not len(candidate_rows):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
        )
    num_dims = max(
        1,
        *(list_lengths(rows["vector"]).max() for rows in (query_rows, candidate_rows))
    )
    query_ids, weights = _to_matrix(query_rows, num_dims)
    ids, vectors = _to_matrix(candidate_rows, num_dims)
    # Doubles multiply fastest and are exact below 2**53. Beyond that, fall back to Python integers.
    score_bound = np.abs(weights * 1.0).sum(axis=1).max() * np.abs(vectors * 1.0).max()
    dtype = np.float64 if 8 * len(ids) * score_bound < 2**53 else object
    weights = weights.astype(dtype)
    vectors = vectors.astype(dtype)
    k = min(k, len(ids))

    lists = SortedLists(vectors)
    match_ids = []
    scores = []
    for start in range(0, len(weights), _STRIP_QUERIES):
        query_batch = weights[start : start + _STRIP_QUERIES]
        top_indices = find_top_k_rows(lists, query_batch, k)
        match_ids.append(ids[top_indices])
        scores.append((vectors[top_indices] * query_batch[:, None]).sum(axis=2))
    clamped_scores = np.clip(np.concatenate(scores), _BIGINT.min, _BIGINT.max).astype(
        np.int64
    )
    return pa.table(
        {
            "query_id": np.repeat(query_ids, k),
            "vec_id": np.concatenate(match_ids).ravel(),
            "score": clamped_scores.ravel(),
        }
    )


def _to_matrix(table: pa.Table, num_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and one vector per id, zero-padded to `num_dims`."""
    ids = table["vec_id"].to_numpy()
    vectors = np.zeros((len(table), num_dims), np.int64)
    vectors[np.arange(num_dims) < list_lengths(table["vector"])[:, None]] = (
        flatten_lists(table["vector"])
    )
    order = np.lexsort((*vectors.T[::-1], ids))
    distinct_ids, first_indices = np.unique(ids[order], return_index=True)
    return distinct_ids, vectors[order[first_indices]]
