"""Document scoring with a stupid-backoff n-gram model trained on the corpus itself.

Based on Brants, Popat, Xu, Och and Dean, "Large language models in machine translation" (2007).
The model stays distributed. For each order, documents are exploded into n-grams, which are
aggregated into a hash-partitioned count table and joined back to it. The joined counts give each
word's score, and the scores are summed per document.

Shuffling one row per n-gram would cost many times its eight-byte payload. Instead, n-grams are
pre-aggregated and packed into arrays, with one row per document block and hash partition. Even the
most frequent word then takes only one entry per block.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, try_divide

from hailgrid.llm.arrays import (
    to_list_array,
    flatten_lists,
    list_lengths,
    positions_within_runs,
    sum_by_key,
)
from hailgrid.llm.documents import select_id_and_text, rebatch_by_text_size
from hailgrid.session import settings, get_shuffle_partitions, stored

ORDER = 3
BACKOFF = 0.4

# Target text bytes per block and n-grams per hash partition. A task holds one block or one
# partition in memory at a time.
BLOCK_BYTES = 4 << 20
PARTITION_NGRAMS = 1 << 20

# Nearly all counts are shuffled back as one byte. This sentinel marks those in `large_counts`.
_LARGE_COUNT = 127

# Clean up the shuffle files of each n-gram order before the next one starts.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def score_documents(
    docs: DataFrame,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
    partition_ngrams: int = PARTITION_NGRAMS,
) -> DataFrame:
    """Score each document's full text using n-gram counts from all other rows (leave-one-out).

    Text is lowercased and split on ASCII whitespace. A word's score is its n-gram count divided by
    the count of that n-gram's context. If no other row contains the n-gram, the score is `backoff`
    times the score with one less word of context. A unigram's score is its relative frequency in
    the other rows, or `backoff` divided by their total word count if it is out of vocabulary. Words
    at the start of a text use the available context. N-grams are identified by a 64-bit hash.

    Returns `doc_id`, `n_words`, `n_unknown` (out-of-vocabulary words), `log10_score` (summed over
    words) and `perplexity` for each row. Null or blank text has a score of 0 and null perplexity.
    Duplicate rows count as separate documents, so they score high. Empty input returns no rows.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive, and backoff above 0 and at most 1")
    spark = docs.sparkSession
    blocks = stored(_build_word_blocks(select_id_and_text(docs), block_bytes))
    total_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(spark), ceil(total_words / partition_ngrams)
    )
    count_dfs = []
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        # The highest order has the largest shuffle, so run it first, while storage use is lowest.
        for n in range(order, 0, -1):
            ngrams = _count_block_ngrams(blocks, n, num_partitions)
            count_dfs.append(
                stored(_join_corpus_counts(ngrams).withColumn("size", lit(n)))
            )

    def score_group(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, order, backoff, total_words)

    scores = (
        blocks.groupBy("block")
        .cogroup(reduce(DataFrame.union, count_dfs).groupBy("block"))
        .applyInArrow(
            score_group,
            "doc_id bigint, n_words bigint, n_unknown bigint, log10_score double",
        )
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )


def _build_word_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with document `lengths` and `words` as indices into `hashes`."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, block_bytes):
            tokens = pc.ascii_split_whitespace(pc.utf8_lower(batch["text"]))
            is_word = pc.not_equal(tokens.flatten(), "")
            doc_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
            words = (
                tokens.flatten()
                .filter(is_word)
                .cast(pa.large_binary())
                .dictionary_encode()
            )
            hashes = map(xxhash.xxh64_intdigest, words.dictionary.to_numpy(False))
            columns = {
                "doc_ids": batch["doc_id"],
                "lengths": np.bincount(doc_indices, minlength=len(batch)),
                "hashes": np.fromiter(hashes, np.uint64).view(np.int64),
                "words": words.indices,
            }
            list_columns = {
                name: to_list_array(values, [len(values)])
                for name, values in columns.items()
            }
            yield pa.record_batch(list_columns | {"n_words": [len(words)]})

    return texts.mapInArrow(
        build_blocks,
        "doc_ids array<bigint>, lengths array<bigint>, hashes array<bigint>, words array<int>, "
        "n_words bigint",
    ).withColumn("block", monotonically_increasing_id())


def _ngrams(
    block: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the last-word indices and hashes of a block's n-grams, for n = 1, 2, ..."""
    word_hashes = flatten_lists(block["hashes"]).view(np.uint64)[
        flatten_lists(block["words"])
    ]
    positions = positions_within_runs(flatten_lists(block["lengths"]))
    hashes = word_hashes
    for n in count(1):
        end_indices = np.flatnonzero(positions >= n - 1)
        yield end_indices, hashes[end_indices].view(np.int64)
        # Mix the context hash with a SplitMix64 constant before adding the next word's hash.
        context_hashes = np.roll(hashes, 1) * np.uint64(0xBF58476D1CE4E5B9)
        hashes = (context_hashes ^ (context_hashes >> 31)) + word_hashes


def _count_block_ngrams(blocks: DataFrame, n: int, num_partitions: int) -> DataFrame:
    """Return each block's distinct `ngrams` and local `counts`, grouped by hash range (`part`)."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            _, hashes = next(islice(_ngrams(block), n - 1, None))
            ngrams, counts = np.unique(hashes, return_counts=True)
            partition_ids, sizes = np.unique(
                (ngrams >> 32) * num_partitions >> 32, return_counts=True
            )
            yield pa.record_batch(
                {
                    "part": partition_ids,
                    "block": pa.repeat(block["block"][0], len(partition_ids)),
                    "ngrams": to_list_array(ngrams, sizes),
                    "counts": to_list_array(counts.astype(np.int32), sizes),
                }
            )

    schema = "part bigint, block bigint, ngrams array<bigint>, counts array<int>"
    return blocks.select("block", "lengths", "hashes", "words").mapInArrow(
        count_ngrams, schema
    )


def _join_corpus_counts(ngrams: DataFrame) -> DataFrame:
    """Replace each row's n-grams with their corpus-wide `counts`.

    Each count table partition is aggregated and joined in one task, so the table is never shuffled.
    """

    def join_partition(partition: pa.Table) -> pa.Table:
        join_keys = flatten_lists(partition["ngrams"])
        corpus_ngrams, corpus_counts = sum_by_key(
            join_keys, flatten_lists(partition["counts"])
        )
        counts = corpus_counts[np.searchsorted(corpus_ngrams, join_keys)]
        sizes = list_lengths(partition["ngrams"])
        is_large = counts >= _LARGE_COUNT
        large_sizes = np.add.reduceat(
            is_large, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return (
            partition.select(["part", "block"])
            .append_column(
                "counts",
                to_list_array(counts.clip(max=_LARGE_COUNT).astype(np.int8), sizes),
            )
            .append_column("large_counts", to_list_array(counts[is_large], large_sizes))
        )

    schema = (
        "part bigint, block bigint, counts array<tinyint>, large_counts array<bigint>"
    )
    return ngrams.groupBy("part").applyInArrow(join_partition, schema)


def _score_block(
    block: pa.Table, counts: pa.Table, order: int, backoff: float, total_words: int
) -> pa.Table:
    lengths = flatten_lists(block["lengths"])
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    context_counts = np.maximum(total_words - lengths, 1)[doc_indices]
    scores = 1 / context_counts
    for n, (end_indices, hashes) in zip(range(1, order + 1), _ngrams(block)):
        # Partitions are hash ranges, so sorting by `part` aligns the counts with the sorted
        # distinct n-grams.
        partitions = counts.filter(pc.equal(counts["size"], n)).sort_by("part")
        corpus_counts = flatten_lists(partitions["counts"]).astype(np.int64)
        corpus_counts[corpus_counts == _LARGE_COUNT] = flatten_lists(
            partitions["large_counts"]
        )
        ngram_ids = np.unique(hashes, return_inverse=True)[1]
        _, inverse, in_doc_counts = np.unique(
            doc_indices[end_indices] * len(corpus_counts) + ngram_ids,
            return_inverse=True,
            return_counts=True,
        )
        counts_by_position = np.zeros(len(doc_indices), np.int64)
        counts_by_position[end_indices] = other_doc_counts = (
            corpus_counts[ngram_ids] - in_doc_counts[inverse]
        )
        ratios = other_doc_counts / np.maximum(context_counts[end_indices], 1)
        scores[end_indices] = np.where(
            other_doc_counts > 0, ratios, backoff * scores[end_indices]
        )
        context_counts = np.roll(counts_by_position, 1)
        if n == 1:
            n_unknown = np.bincount(
                doc_indices[other_doc_counts == 0], minlength=len(lengths)
            )
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_words": lengths,
            "n_unknown": n_unknown,
            "log10_score": np.bincount(
                doc_indices, np.log10(scores), len(lengths)
            ).astype(float),
        }
    )
