import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailgrid.llm import queries
from hailgrid.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates
from hailgrid.llm.quotient_filter import QuotientFilter
from tests.llm import support
from tests.support.compare import to_sorted_tuples


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    result = []
    for text, ids in groups.items():
        keep_id = min((n for n in ids if n is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        result += [(n, keep_id, len(ids), n == keep_id, digest) for n in ids]
    return support.sort_rows(result)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.data(), st.sampled_from([1, 4, 9, 63]))
def test_quotient_filter_merge_is_lossless_for_any_size(data, bits):
    partitions = data.draw(
        st.lists(st.lists(st.integers(0, 2**bits - 1)), min_size=1, max_size=4)
    )
    filters = [
        QuotientFilter.of(np.array(partition, np.int64), bits)
        for partition in partitions
    ]
    merged = QuotientFilter.merged(
        [QuotientFilter.from_row(qf.as_row()) for qf in filters]
    )
    assert list(zip(*merged.entries())) == sorted(Counter(sum(partitions, [])).items())


def test_quotient_filter_shifts_run_when_home_slot_is_in_use():
    qf = QuotientFilter.of(np.array([0b01_11, 0b01_00, 0b10_01, 0b10_01]), bits=4)
    assert qf.occupied.tolist() == [False, True, True, False]
    assert qf.run_ends.tolist() == [False, False, True, True]
    assert qf.remainders.tolist() == [0, 0b00, 0b11, 0b01]
    assert qf.counts.tolist() == [0, 1, 1, 2]


@pytest.mark.parametrize("fingerprint_bits", [3, 60])
def test_handles_edge_case_rows_and_fingerprint_collisions(spark, fingerprint_bits):
    variants = ["a b", "a \t\n b", "a\x0bb", " a b", "A b", "a\u00a0b", *["hot"] * 40]
    rows = [
        *support.make_edge_case_rows(),
        *enumerate(variants, start=100),
        (100, "other"),
        (None, "hot"),
    ]
    result = find_duplicate_groups(
        support.create_documents_df(spark, rows), fingerprint_bits
    )
    assert to_sorted_tuples(result) == brute_force_dedup(rows)


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [(3, "x y"), (1, "x\ny"), (1, "x\ny"), (2, "z"), (5, ""), (4, None)]
    deduped_df = drop_exact_duplicates(support.create_documents_df(spark, rows))
    assert to_sorted_tuples(deduped_df) == to_sorted_tuples(
        support.table([(1, "x\ny"), (2, "z"), (4, None)])
    )


def test_handles_empty_input(spark):
    assert (
        to_sorted_tuples(find_duplicate_groups(support.create_documents_df(spark, [])))
        == []
    )


def test_query_matches_reference_sql(spark, sample_tables):
    docs = support.read(sample_tables, "documents")
    expected = support.run_statement("exact_copies", documents=docs)
    assert to_sorted_tuples(
        queries.exact_copies(spark, sample_tables)
    ) == to_sorted_tuples(expected)
