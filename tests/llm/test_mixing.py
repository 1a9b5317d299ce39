import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import explode, lit

from hailgrid.llm import queries
from hailgrid.llm.mixing import (
    Mixture,
    draw,
    select_sampled_documents,
    allocate_leaf_budgets,
)
from tests.llm import support
from tests.support.compare import to_sorted_tuples


def collect_budgets(spark, supplies, mixture):
    leaves_df = spark.createDataFrame(
        list(supplies.items()), "path array<string>, supply bigint"
    )
    return {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(leaves_df, mixture).collect()
    }


def reference_budgets(capacities, weights, total, depth=0):
    """Compute exact leaf budgets by capping children at capacity and redistributing the excess."""
    if depth == len(weights):
        return dict.fromkeys(capacities, total)
    subtrees = defaultdict(dict)
    for path, capacity in capacities.items():
        subtrees[path[depth]][path] = capacity
    result = {}
    while subtrees:
        unit_share = Fraction(total) / sum(weights[depth][child] for child in subtrees)
        saturated = [
            c
            for c in subtrees
            if sum(subtrees[c].values()) <= unit_share * weights[depth][c]
        ]
        for child in saturated or list(subtrees):
            leaves = subtrees.pop(child)
            share = min(sum(leaves.values()), unit_share * weights[depth][child])
            result |= reference_budgets(leaves, weights, share, depth + 1)
            total -= share
    return result


@pytest.mark.parametrize(
    "second_supply, expected",
    [(1000, [10, 190, 200]), (90, [10, 90, 300])],
    ids=["near", "far"],
)
def test_redistributes_unused_budget_to_siblings_first(spark, second_supply, expected):
    supplies = {("en", "a"): 10, ("en", "b"): second_supply, ("de", None): 1000}
    mixture = Mixture({"lang": {"fr": 0}, "source": {}}, tokens=400)
    result = collect_budgets(spark, supplies | {("fr", "a"): 500}, mixture)
    assert result == dict(zip(supplies, expected))


@pytest.mark.parametrize("tokens", [1001, 9000, 10**9])
def test_random_tree_budgets_match_reference_within_rounding(spark, tokens):
    rng = random.Random(5)
    supplies = {tuple(rng.choices("abcd", k=3)): rng.randint(1, 400) for _ in range(40)}
    weights = [{name: rng.randint(1, 9) for name in "abcd"} for _ in range(3)]
    result = collect_budgets(
        spark, supplies, Mixture(dict(zip("xyz", weights)), tokens, max_epochs=2)
    )
    expected = reference_budgets(
        {path: 2 * supply for path, supply in supplies.items()}, weights, tokens
    )
    assert sum(result.values()) == min(tokens, 2 * sum(supplies.values()))
    assert all(abs(result[path] - share) < 3 for path, share in expected.items())


def test_samples_each_leaf_in_seeded_epoch_order_until_budget_is_met(spark):
    token_counts = {n: 1 + n % 7 for n in range(600)}
    sources = {n: "hot" if n >= 40 else "rare" for n in token_counts}
    rows = [(n, "w " * count) for n, count in token_counts.items()]
    docs = support.create_documents_df(spark, rows, source=list(sources.values()))
    result = draw(
        docs, Mixture({"source": {"hot": 3}}, tokens=1600, max_epochs=3, seed=9)
    )

    epochs_df = docs.withColumn("epoch", explode(lit([0, 1, 2])))
    sampling_order = to_sorted_tuples(
        epochs_df.selectExpr("epoch", "xxhash64(9, epoch, doc_id)", "doc_id")
    )
    expected = []
    offsets = Counter()
    budgets = {"hot": 1200, "rare": 400}
    for epoch, _, doc_id in sampling_order:
        source = sources[doc_id]
        if offsets[source] < budgets[source]:
            expected.append(
                (
                    doc_id,
                    [source],
                    epoch,
                    token_counts[doc_id],
                    offsets[source],
                    budgets[source],
                )
            )
        offsets[source] += token_counts[doc_id]
    assert to_sorted_tuples(result) == sorted(expected)


def test_repeats_edge_case_rows_once_per_epoch_and_preserves_columns(spark):
    rows = support.make_edge_case_rows()
    docs = support.create_documents_df(spark, rows)
    sampled_df = draw(docs, Mixture({"lang": {}, "source": {}}, share=5, max_epochs=2))
    valid_rows = {
        (n, text) for n, text in rows if n is not None and (text or "").encode().split()
    }
    assert to_sorted_tuples(
        select_sampled_documents(docs, sampled_df)
    ) == to_sorted_tuples(support.table(2 * list(valid_rows)))


def test_handles_empty_input(spark):
    assert (
        to_sorted_tuples(
            draw(support.create_documents_df(spark, []), Mixture({"source": {}}))
        )
        == []
    )


@pytest.mark.parametrize(
    "choices", [{"share": -1}, {"max_epochs": 0}, {"default_weight": 1e999}]
)
def test_rejects_invalid_mixture_config(choices):
    with pytest.raises(ValueError):
        Mixture({"source": {}}, **choices)


def test_query_matches_domain_weights_within_one_document_per_leaf(
    spark, sample_tables
):
    samples = (
        queries.source_mixture(spark, sample_tables)
        .toPandas()
        .sort_values("token_offset")
    )
    leaf_stats = samples.groupby(["domain", "lang", "source"]).agg(
        drawn=("n_tokens", "sum"), last=("n_tokens", "last"), budget=("budget", "first")
    )
    assert (
        (leaf_stats["drawn"] - leaf_stats["budget"])
        .between(0, leaf_stats["last"] - 1)
        .all()
    )
    total_tokens = sum(
        len(text.encode().split())
        for text in support.read_texts(sample_tables).values()
    )
    for domain, percent in queries.MIXTURE_WEIGHTS["domain"].items():
        assert leaf_stats["budget"][domain].sum() == pytest.approx(
            total_tokens * percent / 100, abs=1
        )
