"""Sharded binary storage for token ids, with per-document compression and a shared dictionary.

Short documents compress poorly on their own, so all documents share a zstandard dictionary trained
on token id arrays. A store is a directory with the following files; numbers are little-endian:

    manifest.json   the dictionary's SHA-256, the token id dtype, and the shards in `doc_id` order
    dictionary.bin  the compression dictionary
    shard-*.bin     a zstandard frame per document, an index entry per document, and a footer

The manifest is written last and lists only shards from successful tasks, so a store is committed
atomically.
"""

import hashlib
import json
import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, octet_length, pmod, xxhash64
from tokenizers import Tokenizer

from hailgrid.llm.arrays import to_list_array, find_run_starts
from hailgrid.llm.documents import (
    select_id_and_text,
    rebatch_by_text_size,
    get_utf8_texts,
)
from hailgrid.llm.tokenizer_file import (
    ADDED_MARK,
    END_MARK,
    AddedTokens,
    broadcast_tokenizer,
)
from hailgrid.llm.word_splitter import WordSplitter
from hailgrid.sources.file_tree import FileTree

MANIFEST = "manifest.json"
DICTIONARY = "dictionary.bin"
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("size", "<u4"), ("n_tokens", "<u4")]
)

# Footer layout: index offset, index entry count, and the dictionary's SHA-256.
FOOTER = "<QQ32s"

SHARD_TEXT_BYTES = 64 << 20
DICTIONARY_BYTES = 110 << 10

# Limits for the dictionary training sample: number of documents and bytes per document.
SAMPLE_DOCUMENTS = 4000
_SAMPLE_DOCUMENT_BYTES = 8192

_READ_TOKENS = 1 << 20
_WORD_CACHE_SIZE = 1 << 19


class TextEncoder:
    """Encodes texts using a per-word cache, calling the tokenizers library only on cache misses."""

    _END, _ADDED = -1, -2

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._added = AddedTokens(json.loads(tokenizer_json))
        self._splitter = WordSplitter()
        self._known = {}

    def encode(self, texts: Sequence[bytes], end_id: int) -> list[np.ndarray]:
        """Return the token ids of each text, with `end_id` appended."""
        stream, added_ids = self._added.marked(texts)
        packed = bytearray()
        for words in self._splitter.words(stream):
            encoded = self._packed_ids(words.dictionary.to_numpy(False))
            packed += (
                pa.array(encoded, pa.large_binary()).take(words.indices).buffers()[2]
            )
        ids = np.frombuffer(packed, np.int32)
        end_positions = np.flatnonzero(ids == self._END)
        ids[ids == self._ADDED], ids[end_positions] = added_ids, end_id
        return np.split(ids, end_positions + 1)[:-1]

    def _packed_ids(self, words: Sequence[bytes]) -> list[bytes]:
        if not 0 < len(self._known) <= _WORD_CACHE_SIZE:
            marker_ids = {END_MARK: self._END, ADDED_MARK: self._ADDED}
            self._known = {
                marker: np.int32(value).tobytes()
                for marker, value in marker_ids.items()
            }
        if uncached := [word for word in words if word not in self._known]:
            encoding = self._tokenizer.encode(
                [word.decode() for word in uncached],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            packed = np.array(encoding.ids, np.int32).tobytes()
            starts = (4 * find_run_starts(np.array(encoding.word_ids))).tolist()
            spans = map(slice, starts, [*starts[1:], None])
            self._known.update(
                zip(uncached, (packed[span] for span in spans), strict=True)
            )
        return [self._known[word] for word in words]


class TokenStore:
    """Reader for the store at `root`, supporting point lookups and full scans with Spark."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._tree = FileTree(spark, root)
        self.manifest = json.loads(b"".join(self._tree.blocks(MANIFEST)))
        self._dictionary = b"".join(self._tree.blocks(DICTIONARY))
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(f"the store at {root} was made with another dictionary")

    def document(self, doc_id: int) -> np.ndarray:
        """Return one document's token ids, reading only its shard's index and its own frame."""
        shards = self.manifest["shards"]
        shard_idx = bisect_left(shards, doc_id, key=itemgetter("last_doc_id"))
        if shard_idx < len(shards):
            with self._tree.open(shards[shard_idx]["file"]) as file:
                shard = _Shard(file, self._dictionary, self.manifest["id_type"])
                entry = shard.index[np.searchsorted(shard.index["doc_id"], [doc_id])]
                if entry["doc_id"][0] == doc_id:
                    return shard.ids(entry)
        raise KeyError(doc_id)

    def read(self) -> DataFrame:
        """Return each document's `doc_id`, `token_ids` and `start` (its global token offset)."""
        tree = self._tree
        dictionary = self._dictionary
        id_type = self.manifest["id_type"]

        def read_shard(name: str, start: int) -> Iterator[pa.RecordBatch]:
            with tree.open(name) as file:
                shard = _Shard(file, dictionary, id_type)
                token_counts = shard.index["n_tokens"].astype(np.int64)
                starts = start + np.cumsum(token_counts) - token_counts
                splits = find_run_starts(starts // _READ_TOKENS)[1:]
                for entries, offsets in zip(
                    np.split(shard.index, splits), np.split(starts, splits)
                ):
                    ids = to_list_array(
                        shard.ids(entries).astype(np.int32), entries["n_tokens"]
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": entries["doc_id"].copy(),
                            "start": offsets,
                            "token_ids": ids,
                        }
                    )

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in chain.from_iterable(batch.to_pylist() for batch in batches):
                yield from read_shard(**row)

        shards = self.manifest["shards"]
        starts = accumulate((shard["n_tokens"] for shard in shards), initial=0)
        shard_offsets = [(shard["file"], start) for shard, start in zip(shards, starts)]
        # One task per shard. With a local relation, Spark would estimate the whole store as tiny.
        shards_rdd = self.spark.sparkContext.parallelize(
            shard_offsets, max(1, len(shard_offsets))
        )
        return self.spark.createDataFrame(
            shards_rdd, "name string, start bigint"
        ).mapInArrow(read_shards, "doc_id bigint, start bigint, token_ids array<int>")


def write_token_store(
    docs: DataFrame,
    root: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> TokenStore:
    """Encode each text without truncation, append `end_id`, and write a store in `doc_id` order.

    `tokenizer_path` points to a byte-level BPE file in the tokenizers library format. Null or empty
    texts are stored as just `end_id`. Rows with duplicate ids are all stored, ordered by text.
    Rows with a null id cannot be indexed and are dropped. Empty input produces a store with no
    shards. An existing store at `root` is never overwritten.
    """
    spark = docs.sparkSession
    tree = FileTree(docs.sparkSession, root)
    if tree.exists(MANIFEST):
        raise FileExistsError(f"{root} already holds a token store")
    get_encoder = broadcast_tokenizer(spark, tokenizer_path, TextEncoder)
    id_type = "<u2" if max(end_id, get_encoder().largest_id) < 1 << 16 else "<u4"

    def encode_to_bytes(texts: Sequence[bytes]) -> list[bytes]:
        return [
            ids.astype(id_type).tobytes() for ids in get_encoder().encode(texts, end_id)
        ]

    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    is_short = octet_length("text") <= _SAMPLE_DOCUMENT_BYTES
    short_count, text_bytes = texts.agg(
        count_if(is_short), F.sum(octet_length("text"))
    ).first()
    sample = _sample_texts(texts.filter(is_short), short_count, sample_documents)
    dictionary = _train_dictionary(encode_to_bytes(sample))
    tree.create(DICTIONARY, [dictionary])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = chain.from_iterable(
            zip(batch["doc_id"].to_pylist(), encode_to_bytes(get_utf8_texts(batch)))
            for batch in rebatch_by_text_size(batches)
        )
        if first := next(documents, None):
            shard = _write_shard(
                tree, chain([first], documents), dictionary, np.dtype(id_type)
            )
            yield pa.record_batch({"shard": [json.dumps(shard)]})

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        ceil((text_bytes or 0) / shard_text_bytes),
    )
    sorted_texts = texts.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    shard_rows = sorted_texts.mapInArrow(write_partition, "shard string").collect()
    shards = (json.loads(row.shard) for row in shard_rows)
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_type": id_type,
        "end_id": end_id,
        "shards": sorted(shards, key=itemgetter("last_doc_id")),
    }
    tree.create(MANIFEST, [json.dumps(manifest, indent=1).encode()])
    return TokenStore(spark, root)


class _Shard:
    def __init__(self, file: pa.NativeFile, dictionary: bytes, id_type: str):
        size = struct.calcsize(FOOTER)
        offset, count, digest = struct.unpack(
            FOOTER, file.read_at(size, file.size() - size)
        )
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError("a shard was compressed with another dictionary")
        self.index = np.frombuffer(
            file.read_at(count * INDEX_ENTRY.itemsize, offset), INDEX_ENTRY
        )
        self._file, self._id_type = file, id_type
        self._codec = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def ids(self, entries: np.ndarray) -> np.ndarray:
        """Return the token ids for consecutive index entries, fetched in a single read."""
        sizes = entries["size"].tolist()
        reader = pa.BufferReader(self._file.read_at(sum(sizes), entries["offset"][0]))
        decompressed = b"".join(
            self._codec.decompress(reader.read(size)) for size in sizes
        )
        return np.frombuffer(decompressed, self._id_type)


def _write_shard(
    tree: FileTree,
    documents: Iterable[tuple[int, bytes]],
    dictionary: bytes,
    id_type: np.dtype,
) -> dict:
    """Stream documents to a shard unique to this task attempt and return its manifest entry."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    codec = zstandard.ZstdCompressor(
        dict_data=zstd_dict, write_checksum=True, write_dict_id=False
    )
    name = f"shard-{uuid.uuid4().hex}.bin"
    entries = []

    def generate_chunks() -> Iterator[bytes]:
        offset = 0
        for doc_id, ids in documents:
            frame = codec.compress(ids)
            entries.append((doc_id, offset, len(frame), len(ids) // id_type.itemsize))
            offset += len(frame)
            yield frame
        yield np.array(entries, INDEX_ENTRY).tobytes()
        yield struct.pack(
            FOOTER, offset, len(entries), hashlib.sha256(dictionary).digest()
        )

    tree.create(name, generate_chunks())
    return {
        "file": name,
        "last_doc_id": entries[-1][0],
        "n_documents": len(entries),
        "n_tokens": sum(entry[-1] for entry in entries),
    }


def _sample_texts(texts: DataFrame, row_count: int, max_samples: int) -> list[bytes]:
    """Return a deterministic sample of at most `max_samples` of the `row_count` texts."""
    sampled = texts.filter(pmod(xxhash64("doc_id"), max(row_count, 1)) < max_samples)
    return [
        row.text.encode() for row in sampled.orderBy("doc_id", "text").take(max_samples)
    ]


def _train_dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on, so fall back to the raw samples as the dictionary.
        return b"".join(samples)[-DICTIONARY_BYTES:]
