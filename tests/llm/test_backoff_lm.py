from collections import Counter
from math import log10

import numpy as np
import pyarrow.compute as pc
import pytest

from hailgrid.llm import queries
from hailgrid.llm.backoff_lm import score_documents
from tests.llm import support
from tests.support.compare import to_sorted_tuples


def count_ngrams(words, order):
    """Count all n-grams up to length `order`. The empty n-gram maps to the total word count."""
    spans = (
        (end - n, end) for n in range(1, order + 1) for end in range(n, len(words) + 1)
    )
    return Counter(tuple(words[start:end]) for start, end in spans) + Counter(
        {(): len(words)}
    )


def reference_score(ngram, corpus_counts, doc_counts):
    if not ngram:
        return 1 / max(corpus_counts[()] - doc_counts[()], 1)
    if corpus_counts[ngram] > doc_counts[ngram]:
        return (corpus_counts[ngram] - doc_counts[ngram]) / (
            corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
        )
    return 0.4 * reference_score(ngram[1:], corpus_counts, doc_counts)


def brute_force_scores(rows, order):
    tokenized_docs = [
        pc.utf8_lower(text or "").as_py().encode().split() for _, text in rows
    ]
    counts_per_doc = [count_ngrams(words, order) for words in tokenized_docs]
    corpus_counts, scores = Counter(), []
    for doc_counts in counts_per_doc:
        corpus_counts.update(doc_counts)
    for (doc_id, _), words, doc_counts in zip(rows, tokenized_docs, counts_per_doc):
        ngrams = [
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        ]
        log_score = sum(
            log10(reference_score(ngram, corpus_counts, doc_counts)) for ngram in ngrams
        )
        oov_count = sum(corpus_counts[(word,)] == doc_counts[(word,)] for word in words)
        perplexity = 10 ** (-log_score / len(words)) if words else None
        scores.append((doc_id, len(words), oov_count, log_score, perplexity))
    return support.sort_rows(scores)


def assert_close(result, expected):
    assert [row[:3] for row in result] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        np.array(result, float), np.array(expected, float), atol=1e-9
    )


def test_score_matches_hand_computed_value(spark):
    rows = [(1, "A b c d x"), (2, "a b c"), (3, "a b e c d")]
    result = to_sorted_tuples(score_documents(support.create_documents_df(spark, rows)))
    a = 2 / 8
    ab = 2 / 2
    abc = 1 / 2
    cd = 0.4 * 1 / 2
    x = 0.4**3 / 8
    product = a * ab * abc * cd * x
    assert result[0] == pytest.approx((1, 5, 1, log10(product), product ** (-1 / 5)))


@pytest.mark.parametrize("order", [1, 4])
def test_edge_cases_match_reference_across_blocks_and_partitions(spark, order):
    rows = support.make_edge_case_rows() + [
        (100 + n, f"of the {support.generate_prose(n)} of the") for n in range(40)
    ]
    docs = support.create_documents_df(spark, rows)
    result = score_documents(docs, order, block_bytes=3000, partition_ngrams=9000)
    assert_close(to_sorted_tuples(result), brute_force_scores(rows, order))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone")]])
def test_handles_empty_and_single_row_tables(spark, rows):
    result = score_documents(support.create_documents_df(spark, rows), order=2)
    assert_close(to_sorted_tuples(result), brute_force_scores(rows, 2))


def test_query_matches_reference_sql(spark, sample_tables):
    docs = support.read(sample_tables, "documents")
    expected = support.run_statement("backoff_scores", documents=docs)
    assert_close(
        to_sorted_tuples(queries.backoff_scores(spark, sample_tables)),
        to_sorted_tuples(expected),
    )
