import hashlib
import re

import pytest

import corpus_pipeline
from hailgrid.session import stored
from tests.llm import support
from tests.support.compare import to_sorted_tuples

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_tokenizes_deduplicated_high_quality_documents(spark, sample_tables):
    texts = support.read_texts(sample_tables)
    result = to_sorted_tuples(corpus_pipeline.run(spark, sample_tables))
    for doc_id, token_ids, n_tokens, digest in result:
        assert token_ids == support.rank_encoding().encode_ordinary(texts[doc_id])
        assert (n_tokens, digest) == (
            len(token_ids),
            hashlib.sha256(texts[doc_id].encode()).hexdigest(),
        )

    retained_ids = {row[0] for row in result}
    labels = to_sorted_tuples(
        support.read(sample_tables, "labels").select(["doc_id", "quality"])
    )
    low_quality_ids = {doc_id for doc_id, quality in labels if quality == 0}
    assert len({re.sub(r"\s+", " ", texts[doc_id]) for doc_id in retained_ids}) == len(
        result
    )
    assert len(retained_ids & low_quality_ids) <= 0.05 * len(low_quality_ids)
    assert len(retained_ids) > len(texts) / 2


@pytest.fixture(scope="module")
def outputs(spark, sample_tables, run_ahead):
    def run_stage(name):
        input_dfs = (
            stored(support.create_documents_df(spark, rows))
            for rows in (support.make_edge_case_rows(), [])
        )
        return [
            STAGES[name](spark, docs_df, sample_tables).toArrow()
            for docs_df in input_dfs
        ]

    return run_ahead(test_each_stage_takes_odd_rows_and_an_empty_table, run_stage)


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_takes_odd_rows_and_an_empty_table(outputs, name):
    input_table = support.table(support.make_edge_case_rows())
    edge_case_output, empty_output = outputs[name].result()
    assert empty_output.num_rows == 0 < edge_case_output.num_rows
    if name == corpus_pipeline.STAGES[-1][0]:
        assert edge_case_output.num_rows == input_table.num_rows
    else:
        assert (
            edge_case_output.column_names
            == empty_output.column_names
            == input_table.column_names
        )
        assert set(to_sorted_tuples(edge_case_output)) <= set(
            to_sorted_tuples(input_table)
        )
