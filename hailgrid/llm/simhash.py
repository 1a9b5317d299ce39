"""Near-duplicate detection using SimHash, with exact search over a Gray-order index."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
)

from hailgrid.llm.arrays import find_run_starts
from hailgrid.llm.components import find_connected_components, union_components
from hailgrid.llm.documents import (
    select_id_and_text,
    rebatch_by_text_size,
    get_utf8_texts,
    exclude_ids,
    deduplicate_rows,
)
from hailgrid.llm.gray_index import GrayIndex
from hailgrid.operators.skew import join_skewed
from hailgrid.session import stored, task_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Buckets with more distinct fingerprints than this are split before indexing. No matches are lost.
BUCKET_ROWS = 4096

# Maximum shingles per batch, so that the 16-bit counters cannot overflow.
_VOTE_BATCH_SIZE = 0xFFFF

# One mask for each bit of a signed 64-bit integer.
_BIT_MASKS = [*(1 << bit for bit in range(63)), -(1 << 63)]


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of `text`: the bitwise majority of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Tied bits are 0. A text shorter than
    one shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed bigint) and `component_id` for each input row.

    Documents are connected if their full-text fingerprints are within Hamming distance
    `max_distance`, and the component id is the minimum id in the connected component. Null and
    blank texts have fingerprint 0 and are matched like any other. Duplicate rows get identical
    results. A fingerprint that occurs only in rows with a null id creates no edges and has a null
    component id. Empty input returns no rows.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            values = np.array(
                [compute_fingerprint(t, shingle_words) for t in get_utf8_texts(batch)],
                np.uint64,
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)}
            )

    fingerprints = select_id_and_text(docs).mapInArrow(
        hash_texts, "doc_id bigint, fingerprint bigint"
    )
    return cluster_fingerprints(stored(fingerprints), max_distance, bucket_rows)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each group from `find_near_duplicate_groups`.

    All columns are preserved. Rows with a null id cannot be dropped by id, so one is kept per text.
    """
    duplicates = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id != component_id"
    )
    return exclude_ids(deduplicate_rows(docs), duplicates)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add `component_id` to a DataFrame of `doc_id` and `fingerprint`. The input is read twice.

    Fingerprints are deduplicated before the search. Each task emits a spanning forest of the edges
    it finds, so its output is linear rather than quadratic in the size of a near-duplicate cluster.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    nodes = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _rebatch_by_bucket(batches):
            yield _find_spanning_edges(members, max_distance)

    edges = (
        _assign_buckets(nodes.filter("node IS NOT NULL"), max_distance, bucket_rows)
        .repartition(task_count(fingerprints.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_edges, "node bigint, neighbour bigint")
    )
    components = nodes.join(find_connected_components(edges), "node", "left")
    return join_skewed(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", coalesce("component", "node").alias("component_id")
    )


def _assign_buckets(nodes: DataFrame, max_distance: int, bucket_rows: int) -> DataFrame:
    """Assign fingerprints to small buckets so that every near-duplicate pair shares at least one.

    The bits are partitioned into `max_distance + 1` blocks. By the pigeonhole principle, a pair
    within `max_distance` matches on at least one block, so each fingerprint goes to one bucket per
    block. Oversized buckets are split again in the same way, on the bits that vary within them.
    """
    num_blocks = max_distance + 1
    initial_masks = lit(
        [sum(_BIT_MASKS[block::num_blocks]) for block in range(num_blocks)]
    )
    to_split = nodes.withColumns(
        {"bucket": lit(0), "blocks": initial_masks.cast("array<bigint>")}
    )
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    final_buckets = []
    while True:
        members = to_split.withColumn("block", explode("blocks")).selectExpr(
            "node",
            "fingerprint",
            "xxhash64(bucket, block, fingerprint & block) AS bucket",
        )
        oversized_buckets = stored(
            members.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter((col("size") > bucket_rows) & (bit_count("varying") >= num_blocks))
            .select("bucket", _split_mask(col("varying"), num_blocks).alias("blocks"))
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, final_buckets, members)
        members = stored(join_skewed(members, oversized_buckets, ["bucket"], "left"))
        final_buckets.append(members.filter("blocks IS NULL").drop("blocks"))
        to_split = members.filter("blocks IS NOT NULL")


def _split_mask(mask: Column, num_blocks: int) -> Column:
    """Distribute the set bits of `mask` round-robin across `num_blocks` masks."""
    return aggregate(
        F.filter(lit(_BIT_MASKS), lambda bit: mask.bitwiseAND(bit) != 0),
        lit([0] * num_blocks).cast("array<bigint>"),
        lambda masks, bit: array_append(
            F.slice(masks, 2, num_blocks - 1), masks[0].bitwiseOR(bit)
        ),
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows so that no bucket spans two batches. The input must be sorted by `bucket`."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_bucket_start = find_run_starts(table["bucket"].to_numpy())[-1]
        buffered = table.slice(last_bucket_start).to_batches()
        yield table.slice(0, last_bucket_start)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_spanning_edges(members: pa.Table, max_distance: int) -> pa.RecordBatch:
    fingerprints = members["fingerprint"].to_numpy().view(np.uint64)
    index = GrayIndex(fingerprints, members["bucket"].to_numpy())
    distinct, first_indices = np.unique(fingerprints, return_index=True)
    positions = np.searchsorted(distinct, index.fingerprints)
    labels = np.arange(len(distinct))
    for left, right in index.close_pairs(max_distance):
        labels = union_components(labels, positions[left], positions[right])
    nodes = members["node"].to_numpy()[first_indices]
    has_parent = labels != np.arange(len(distinct))
    return pa.record_batch(
        {"node": nodes[has_parent], "neighbour": nodes[labels[has_parent]]}
    )
