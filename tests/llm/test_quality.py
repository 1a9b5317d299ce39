import zlib

import numpy as np
import pyarrow as pa
import pytest

from hailgrid.llm import queries
from hailgrid.llm.quality import fit_quality, filter_by_quality, score_quality
from hailgrid.llm.rule_ensemble import fit_rules
from tests.llm import support
from tests.support.compare import to_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed):
    """Generate low-quality text by repeating one word or appending symbols to every word."""
    words = support.generate_prose(seed).split()
    return " ".join([words[0]] * 60 if seed % 4 else [f"{word}###" for word in words])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, support.generate_prose(n) if n % 2 else generate_low_quality_text(n))
        for n in range(200)
    ]
    labels = [
        *((n, n % 2) for n in range(200)),
        (1, 1),
        (0, 1),
        (3, None),
        (None, 0),
        (999, 0),
    ]
    docs = support.create_documents_df(spark, rows + rows[:3])
    return fit_quality(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), most_examples=150
    )


def test_sparse_rules_learn_conjunction_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 3000))))
    labels = (features["a"] > 0.4) & (features["b"] <= 0.7)
    noisy_labels = (labels ^ (rng.random(3000) < 0.05)).astype(float)
    model = fit_rules(
        {name: v[:2000] for name, v in features.items()},
        noisy_labels[:2000],
        penalty=5e-3,
    )
    logits = model.intercept + sum(
        weight
        * np.all(
            [condition.holds(features[condition.statistic]) for condition in rule], 0
        )
        for rule, weight in model.weights.items()
    )
    assert len(model.weights) <= 12
    assert np.mean((logits > 0)[2000:] == labels[2000:]) > 0.98

    df = spark.createDataFrame(pa.table(features | {"n": np.arange(3000)}))
    scores = [
        score
        for _, score in to_sorted_tuples(df.select("n", model.probability().alias("p")))
    ]
    np.testing.assert_allclose(scores, 1 / (1 + np.exp(-logits)))


def test_filter_drops_low_quality_text_despite_clean_prefix_and_preserves_columns(
    spark, model
):
    clean_rows = [
        (1, support.generate_prose(1001)),
        (1, support.generate_prose(1001)),
        (None, support.generate_prose(1003)),
    ]
    low_quality_rows = [
        (2, generate_low_quality_text(1000)),
        (3, generate_low_quality_text(1002)),
        (4, f"{support.generate_prose(7)} {generate_low_quality_text(1000) * 50}"),
    ]
    filtered_df = filter_by_quality(
        support.create_documents_df(spark, clean_rows + low_quality_rows),
        model,
        threshold=0.3,
    )
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(support.table(clean_rows))


def test_scores_all_edge_case_rows(spark, model):
    result = to_sorted_tuples(
        score_quality(
            support.create_documents_df(spark, support.make_edge_case_rows()), model
        )
    )
    assert len(result) == len(support.make_edge_case_rows())
    assert all(0 <= score <= 1 for _, score in result)
    assert dict(result)[0] == dict(result)[1], "a null text differs from an empty one"
    assert (
        to_sorted_tuples(score_quality(support.create_documents_df(spark, []), model))
        == []
    )


@pytest.mark.parametrize(
    "labels, rate", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, rate):
    docs = support.create_documents_df(spark, [(1, "a"), (2, None)])
    model = fit_quality(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [
        score for _, score in to_sorted_tuples(score_quality(docs, model))
    ] == pytest.approx([rate] * 2)


def test_held_out_accuracy_on_both_classes(spark, sample_tables):
    labels = dict(
        to_sorted_tuples(
            support.read(sample_tables, "labels").select(["doc_id", "quality"])
        )
    )
    result = to_sorted_tuples(queries.document_quality(spark, sample_tables))
    doc_ids = sorted(support.read_texts(sample_tables))
    assert [row[:2] for row in result] == [
        (n, zlib.crc32(b"%d" % n) % 5 == 0) for n in doc_ids
    ]
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in result)
    for label in (0, 1):
        predictions = [
            predicted
            for n, held_out, _, predicted in result
            if held_out and labels.get(n) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
