"""Exact deduplication: find candidates with counting quotient filters, then compare their bytes."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    expr,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailgrid.llm.arrays import find_run_starts
from hailgrid.llm.documents import (
    sanitized_text,
    filter_by_ids,
    exclude_ids,
    deduplicate_rows,
)
from hailgrid.llm.quotient_filter import FILTER_SCHEMA, QuotientFilter
from hailgrid.operators.skew import join_skewed
from hailgrid.session import get_shuffle_partitions, stored

# Number of leading digest bits used as the fingerprint. Fewer bits only produce more candidates.
FINGERPRINT_BITS = 60

# Approximate maximum number of fingerprints per merged filter, used to choose the shard count.
_SHARD_FINGERPRINTS = 1 << 20


def find_duplicate_groups(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: `doc_id`, `keep_id` (the group's minimum id), `group_size`,
    `kept` (whether the two ids are equal) and `text_sha256` (the digest of the normalised text).
    Null texts are treated as empty. Duplicate rows are each counted and get identical results.
    `keep_id` is null only if every id in the group is null. Empty input returns no rows.

    Each partition pre-aggregates its fingerprints into filters, so all its copies of a text are
    shuffled as one entry. A second scan selects only the texts whose merged count is above one
    and groups them by their bytes.
    """
    if not 1 <= fingerprint_bits <= FINGERPRINT_BITS:
        raise ValueError(f"fingerprint_bits must be between 1 and {FINGERPRINT_BITS}")
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    digests = stored(
        docs.select("doc_id", sha2(_normalised_text(), 256).alias("text_sha256"))
    )
    leading_bits = conv(substring("text_sha256", 1, FINGERPRINT_BITS // 4), 16, 10)
    fingerprint = shiftright(
        leading_bits.cast("bigint"), FINGERPRINT_BITS - fingerprint_bits
    )
    fingerprints = digests.select("doc_id", fingerprint.alias("fingerprint"))

    duplicates = _find_duplicate_fingerprints(
        fingerprints.select("fingerprint"), fingerprint_bits
    )
    candidates = stored(
        join_skewed(fingerprints, duplicates, ["fingerprint"], "left_semi")
    )
    unique_docs = exclude_ids(digests, candidates).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    return unique_docs.unionByName(
        _verify_candidates(filter_by_ids(docs, candidates))
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        expr("doc_id <=> keep_id AS kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one copy of each row kept by `find_duplicate_groups`, with all its columns.

    Rows with a null id cannot be excluded by id, so one of them is retained per text.
    """
    duplicates = find_duplicate_groups(docs).where("NOT kept AND doc_id IS NOT NULL")
    return exclude_ids(deduplicate_rows(docs), duplicates)


def _normalised_text() -> Column:
    # Skip single spaces: they are already normalised, and replacing them would double the cost.
    return regexp_replace(
        sanitized_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    ).cast("binary")


def _find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    spark = fingerprints.sparkSession
    n_shards = max(
        get_shuffle_partitions(spark), ceil(fingerprints.count() / _SHARD_FINGERPRINTS)
    )
    schema = StructType.fromDDL(f"shard bigint, {FILTER_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = pa.chunked_array(
            [batch[0] for batch in batches], pa.int64()
        ).to_numpy()
        values = values[np.argsort(values % n_shards)]
        filters = [
            {"shard": shard_values[0] % n_shards}
            | QuotientFilter.of(shard_values, bits).as_row()
            for shard_values in np.split(values, find_run_starts(values % n_shards))[1:]
        ]
        yield pa.RecordBatch.from_pylist(filters, arrow_schema)

    def find_shard_duplicates(filters: pa.Table) -> pa.Table:
        merged = QuotientFilter.merged(
            [*map(QuotientFilter.from_row, filters.to_pylist())]
        )
        values, counts = merged.entries()
        return pa.table({"fingerprint": values[counts > 1]})

    filters_by_shard = fingerprints.mapInArrow(build_filters, schema).groupBy("shard")
    return filters_by_shard.applyInArrow(find_shard_duplicates, "fingerprint bigint")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by normalised bytes so that hash collisions cannot merge different texts."""
    texts = stored(candidates.select("doc_id", _normalised_text().alias("bytes")))
    groups = texts.groupBy("bytes").agg(
        F.min("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
        sha2("bytes", 256).alias("text_sha256"),
    )
    # Force a sort-merge join: stored duplicates look small enough to wrongly trigger a broadcast.
    return join_skewed(texts.hint("merge"), groups, ["bytes"]).drop("bytes")
