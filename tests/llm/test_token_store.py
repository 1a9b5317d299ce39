import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from hailgrid.llm import queries
from hailgrid.llm.token_store import (
    DICTIONARY,
    INDEX_ENTRY,
    TokenStore,
    write_token_store,
)
from tests.llm import support
from tests.support.compare import to_sorted_tuples


def write(spark, rows, root, end_id=0, **options):
    path = queries.tokenizer_path(queries.TOKENIZER_FILE)
    return write_token_store(
        support.create_documents_df(spark, rows), str(root), path, end_id, **options
    )


def expected_rows(rows, end_id=0):
    rows = sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    ids = [[*support.reference_token_ids(text), end_id] for _, text in rows]
    return list(
        zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )


def test_edge_case_rows_round_trip_via_full_scan_and_point_lookup(spark, tmp_path):
    rows = support.make_edge_case_rows()
    write(spark, rows, tmp_path, shard_text_bytes=40_000)
    # Simulate an orphaned partial shard left by a failed task.
    (tmp_path / "shard-lost.bin").write_bytes(b"cut off")
    store = TokenStore(spark, str(tmp_path))
    expected = expected_rows(rows)
    assert len(store.manifest["shards"]) > 4
    assert to_sorted_tuples(store.read()) == expected
    assert all(store.document(doc_id).tolist() == ids for doc_id, _, ids in expected)
    with pytest.raises(KeyError):
        store.document(-5)


def test_dictionary_improves_compression_of_short_documents(spark, tmp_path):
    rows = [(n, support.generate_prose(n, words=25)) for n in range(3000)]
    write(spark, rows, tmp_path, sample_documents=1000)
    shard_bytes = sum(path.stat().st_size for path in tmp_path.glob("shard-*"))
    raw_buffers = (np.array(ids, "<u2").tobytes() for _, _, ids in expected_rows(rows))
    baseline_bytes = sum(len(zstandard.compress(buffer)) for buffer in raw_buffers)
    assert shard_bytes - len(rows) * INDEX_ENTRY.itemsize < 0.8 * baseline_bytes


def test_store_rejects_overwrite_and_mismatched_dictionary(spark, tmp_path):
    rows, large_end_id = [(1, "One text.")], 70_000
    assert to_sorted_tuples(
        write(spark, rows, tmp_path, large_end_id).read()
    ) == expected_rows(rows, large_end_id)
    with pytest.raises(FileExistsError):
        write(spark, rows, tmp_path)
    (tmp_path / DICTIONARY).write_bytes(b"another")
    with pytest.raises(ValueError, match="another dictionary"):
        TokenStore(spark, str(tmp_path))


def test_handles_empty_input(spark, tmp_path):
    assert to_sorted_tuples(write(spark, [], tmp_path).read()) == []


def test_query_matches_reference_tokenizer(spark, sample_tables):
    assert to_sorted_tuples(queries.token_store_round_trip(spark, sample_tables)) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, offset, ids in expected_rows(
            support.read_texts(sample_tables).items()
        )
    ]
