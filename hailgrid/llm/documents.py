"""Shared helpers for handling document text and filtering documents by id."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from hailgrid.operators.skew import broadcast_if_small
from hailgrid.session import truncate_lineage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Limit the text processed per Python batch to keep temporary arrays small.
_BATCH_BYTES = 1 << 20

# Per-row overhead added to the text size, so batches of empty texts are also bounded.
_ROW_BYTES = 512


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that their total `text` size exceeds `batch_bytes` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // batch_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def get_utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.large_binary()).to_pylist()


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose `doc_id` is in `ids`. Broadcasts small id sets to avoid shuffling text."""
    return _join_on_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is in `ids`. Broadcasts small id sets to avoid shuffling text."""
    return _join_on_ids(docs, ids, "left_anti")


def deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` and `text`. Text is shuffled only for rows with a duplicate id."""
    duplicate_ids = truncate_lineage(docs.groupBy("doc_id").count().filter("count > 1"))
    if duplicate_ids.isEmpty():
        return docs
    deduplicated = filter_by_ids(docs, duplicate_ids).dropDuplicates(["doc_id", "text"])
    return exclude_ids(docs, duplicate_ids).union(deduplicated)


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(ids.select(col("doc_id").alias("listed_id")))
    return docs.join(join_keys, docs["doc_id"].eqNullSafe(join_keys["listed_id"]), how)
