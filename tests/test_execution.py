"""Tests for physical plan and session properties that matter on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hailgrid import session
from hailgrid.operators import counts, decode, versions
from hailgrid.operators.ratios import with_ratio
from hailgrid.plans import reports
from hailgrid.schemas import MESSAGE_SCHEMA
from hailgrid.sources.dataset import Dataset


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_counting_parses_once_shuffles_once_and_avoids_python_udfs(
    spark, sample_tables, plan_of
):
    messages_df = spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{sample_tables}/driver_messages.parquet"
    )
    decoded_df = decode.decode(messages_df.withColumn("stream", lit("driver")))
    plan = plan_of(counts.count_events(decode.filter_counted_events(decoded_df)))
    assert plan.count("from_json(") == plan.count("Exchange") == 1
    assert "partial_count" in plan and "Python" not in plan
    assert "ReadSchema: struct<payload:string>" in plan


@pytest.mark.parametrize(
    "condition", ["on_shift", "outcome = 'bad_time'", "event_id > status"]
)
def test_filters_do_not_duplicate_json_parsing(
    spark, sample_tables, plan_of, condition
):
    decoded_df = Dataset(spark, sample_tables).decoded("driver")
    assert plan_of(decoded_df.filter(condition)).count("from_json(") == 1


def test_lookup_predicate_is_pushed_down_to_scan(spark, sample_tables, plan_of):
    result_df = versions.look_up_totals(
        Dataset(spark, sample_tables).versions(), cell="100000004"
    )
    assert "EqualTo(cell_id,1152921505680588800)" in plan_of(result_df)


def test_ranking_applies_partial_limit_before_shuffle(spark, sample_tables, plan_of):
    assert "10, Partial" in plan_of(reports.shortage_hotspots(spark, sample_tables))


def test_uses_skew_join_when_ratio_store_is_too_large_to_broadcast(spark, plan_of):
    isolated_spark = session.configure(spark.newSession())
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "16")
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    isolated_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = isolated_spark.range(0, 90_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 1000)) AS cell_id",
        "sha2(string(id), 256) AS filler",
    )
    ratios_df = isolated_spark.range(1000).selectExpr(
        "id AS entity_id", "string(id) AS cell_id", "2D AS ratio"
    )
    result_df = with_ratio(skewed_df, ratios_df).agg(F.sum("ratio"), F.max("filler"))
    assert result_df.collect()[0][0] == 180_000
    assert "skew=true" in plan_of(result_df)


def test_truncate_lineage_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.truncate_lineage(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert session.new_scratch_path(spark, "test").startswith(f"{checkpoint_dir}/test-")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
