import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from hailgrid.llm import gray_index, queries
from hailgrid.llm.components import find_connected_components
from hailgrid.llm.gray_index import GrayIndex, gray_rank
from hailgrid.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from hailgrid.session import settings
from tests.llm import support
from tests.support.compare import to_sorted_tuples


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=4):
    """Map each id to the minimum id in its connected component by comparing all pairs."""
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for (id_a, a), (id_b, b) in combinations(fingerprints.items(), 2):
        if (a ^ b).bit_count() <= max_distance and labels[id_a] != labels[id_b]:
            low, high = sorted((labels[id_a], labels[id_b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def generate_clustered_fingerprints(count, seed):
    """Generate clustered fingerprints by flipping up to six bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(0, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return fingerprints


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63 + 5, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("max_distance", [0, 4, 9])
def test_index_finds_each_same_bucket_pair_within_max_distance_once(
    max_distance, monkeypatch
):
    monkeypatch.setattr(gray_index, "_STEP_PAIRS", 100)
    fingerprints = np.array(generate_clustered_fingerprints(400, seed=1), np.uint64)
    index = GrayIndex(fingerprints, fingerprints % 3)
    result = [pair for pairs in index.close_pairs(max_distance) for pair in zip(*pairs)]
    assert sorted(result) == [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(index.fingerprints.tolist()), 2)
        if a % 3 == b % 3 and (a ^ b).bit_count() <= max_distance
    ]


def test_splitting_skewed_buckets_and_batches_preserves_components(spark):
    fingerprints = dict(
        zip(
            random.Random(0).sample(range(9999), 600),
            generate_clustered_fingerprints(600, seed=2),
        )
    )
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()]
    fingerprints_df = spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        groups = to_sorted_tuples(
            cluster_fingerprints(fingerprints_df, bucket_rows=12).drop("fingerprint")
        )
    assert dict(groups) == reference_components(fingerprints)


def test_connected_components_of_chain_and_star_centered_on_max_id(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [*pairwise(chain), *((999, n) for n in range(100, 150)), (7, 7), (500, 500)]
    result = find_connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 150), 999]
    ]
    assert to_sorted_tuples(result) == expected


def test_handles_edge_case_rows(spark):
    rows = support.make_edge_case_rows()
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    components = reference_components(
        {n: value for n, value in fingerprints.items() if n is not None}
    )
    expected = [
        (n, to_signed_int64(fingerprints[n]), components.get(n)) for n, _ in rows
    ]
    assert to_sorted_tuples(
        find_near_duplicate_groups(support.create_documents_df(spark, rows))
    ) == support.sort_rows(expected)


def test_dedup_keeps_one_document_per_group(spark):
    text = support.generate_prose(1, words=3000)
    expected = [(2, text.upper()), (5, support.generate_prose(2)), (6, None)]
    rows = [*expected, (9, text), (4, text + " More."), (7, " "), expected[1]]
    assert to_sorted_tuples(
        drop_near_duplicates(support.create_documents_df(spark, rows))
    ) == to_sorted_tuples(support.table(expected))


def test_handles_empty_input(spark):
    assert (
        to_sorted_tuples(
            find_near_duplicate_groups(support.create_documents_df(spark, []))
        )
        == []
    )


def test_query_matches_brute_force_reference(spark, sample_tables):
    fingerprints = {
        n: reference_fingerprint(text)
        for n, text in support.read_texts(sample_tables).items()
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", min_id)
        for n, min_id in reference_components(fingerprints).items()
    ]
    assert to_sorted_tuples(queries.near_duplicates(spark, sample_tables)) == sorted(
        expected
    )
