"""Queries that build, serve, audit and maintain the totals table and the ratio store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailgrid.functions import clock
from hailgrid.jobs import totals
from hailgrid.jobs.ratios import update_ratio_store
from hailgrid.operators import counts, decode, ratios, repairs, version_audits, versions
from hailgrid.options import EventRules
from hailgrid.schemas import (
    COUNT_COLUMN_BY_KIND,
    COUNT_COLUMNS,
    KEY,
    MEASURE_COLUMNS,
    STORED_KEY,
)
from hailgrid.session import truncate_lineage, new_scratch_path
from hailgrid.sinks.table import overwrite_table
from hailgrid.sinks.version_table import VersionTable
from hailgrid.sources.dataset import Dataset

# 2025-02-28 08:00:00 in epoch microseconds.
DEFAULT_MOMENT = 1_740_729_600_000_000


def demand_supply_batch(
    spark: SparkSession, data_dir: str, rules: EventRules = EventRules()
) -> DataFrame:
    """Aggregate all messages into a new totals table with one row per cell, bucket and model.

    Supply is the number of free reports. Demand is trip requests plus zero-vehicle app opens, with
    the app opens weighted by the cell's ratio.
    """
    dataset = Dataset(spark, data_dir)
    decoded = dataset.decoded(rules=rules)
    stored_totals = totals.write_totals(
        decoded, dataset.ratios(), new_scratch_path(spark, "totals")
    )
    return stored_totals.drop("insertion_time")


def demand_supply_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all messages into ten-second buckets, reading epoch timestamps in the +05:30 zone.

    The time zone aligns the feeds when driver devices report local time.
    """
    return demand_supply_batch(
        spark, data_dir, EventRules(window_seconds=10, epoch_zone="+05:30")
    )


def joined_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each of the four event kinds separately and join the counts by key.

    This computes the same counts as the batch totals in a different way, as a cross-check.
    """
    counted_events = truncate_lineage(
        decode.filter_counted_events(Dataset(spark, data_dir).decoded()).select(
            *KEY, "kind"
        )
    )
    joined_counts = counts.cogroup_counts(
        *(counts.count_kind(counted_events, kind) for kind in COUNT_COLUMN_BY_KIND)
    )
    return counts.with_key_text(joined_counts).select(*STORED_KEY, *COUNT_COLUMNS)


def version_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full version history from retained feeds in one batch run.

    Produces the same rows that the streaming job would have appended to an empty table.
    """
    dataset = Dataset(spark, data_dir)
    stored_versions = totals.backfill(
        dataset.decoded(), dataset.ratios(), new_scratch_path(spark, "backfill")
    )
    return stored_versions.select(*STORED_KEY, "publish_window", *MEASURE_COLUMNS)


def totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the messages as a single batch into a totals table with one row per key.

    The table is seeded with the current stored rows. Returns the updated and inserted rows.
    """
    dataset = Dataset(spark, data_dir)
    table = totals.KeyedTotals(spark, new_scratch_path(spark, "keyed-totals"))
    table.fill_from(dataset.versions())
    return table.merge("messages", dataset.decoded(), dataset.ratios())


def current_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each stored key, unchanged.

    Summing the raw table would also count superseded versions.
    """
    current_rows = versions.get_current_rows(Dataset(spark, data_dir).versions())
    bucket_start = clock.parse_label(col("bucket_label")).alias("bucket_start")
    return current_rows.select(
        *STORED_KEY, bucket_start, *versions.VERSION_ORDER, "stored_rows"
    )


def totals_as_of(
    spark: SparkSession, data_dir: str, moment: int = DEFAULT_MOMENT
) -> DataFrame:
    """Return a point-in-time snapshot of the totals as of `moment`, for auditing past decisions.

    `later_versions` is the number of times each key has been revised since then.
    """
    return versions.get_rows_as_of(Dataset(spark, data_dir).versions(), moment)


def version_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the totals to one row per key, partitioned by date, to keep lookups cheap.

    Returns each date's row counts before and after compaction, and the remaining event counts.
    """
    return totals.compact(
        Dataset(spark, data_dir).versions(), new_scratch_path(spark, "compacted")
    )


def version_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored running totals into a change feed of per-write deltas.

    Summing a key's deltas reproduces its current row.
    """
    return version_audits.build_change_feed(Dataset(spark, data_dir).versions())


def version_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose versions show retries, concurrent writes, lost updates or invalid values.

    Returns one row per affected key with counts of duplicate rows and of versions with tied
    timestamps, a decreased count, nulls, or a supply that differs from the free driver count.
    """
    return version_audits.audit_version_chains(Dataset(spark, data_dir).versions())


def malformed_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed stored keys and propose a repair for each.

    Events under these keys are missing from every report. Returns each key's intended label and
    cell, and the repair action: rename it, merge it with an existing key, or discard it.
    """
    return repairs.find_malformed_keys(Dataset(spark, data_dir).versions())


def bucket_settling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from a bucket's end until its totals stop changing, per date and model.

    This is how long consumers must wait before treating a bucket as final.
    """
    return version_audits.compute_settling_times(
        Dataset(spark, data_dir).usable_totals()
    )


def demand_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute totals with the current ratios and append a corrected version where they differ.

    Returns the restated keys with their old and new demand and supply.
    """
    dataset = Dataset(spark, data_dir)
    table = VersionTable(spark, new_scratch_path(spark, "restated"), dataset.versions())
    return totals.restate(table, dataset.ratios())


def effective_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's effective ratio, flagging defaults, conflicts and unused entries.

    There is one row per raw, unnormalized cell ID in the ratio store or the totals. Use it to debug
    how a cell's demand is weighted.
    """
    dataset = Dataset(spark, data_dir)
    return ratios.effective_ratios(dataset.ratios(), dataset.versions())


def ratio_store_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ratio store with one entry per valid cell, normalizing non-canonical cell IDs.

    Cells that already have a ratio keep it.
    """
    cleaned_ratios = repairs.clean_ratio_store(Dataset(spark, data_dir).ratios())
    return overwrite_table(cleaned_ratios, new_scratch_path(spark, "tidied-ratios"))


def ratio_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each cell's ratio by its trips per app open with vehicles, in a copy of the store.

    Returns each cell's counts with its old and new ratio.
    """
    dataset = Dataset(spark, data_dir)
    return update_ratio_store(
        dataset.versions(),
        dataset.ratios(),
        new_scratch_path(spark, "ratios"),
        "stored",
    )


def ratio_daily_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each cell's daily ratio and demand under nightly ratio updates.

    Use this to preview the effect of the update rule before enabling it.
    """
    dataset = Dataset(spark, data_dir)
    return ratios.simulate_daily_feedback(dataset.usable_totals(), dataset.ratios())


def ratio_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three ratio update rules by how accurately each predicts daily trips.

    Returns one row per date and rule. Nightly multiplicative updates decay the ratio to 0. The
    result shows how quickly, and whether the stored ratios or a running conversion rate do better.
    """
    dataset = Dataset(spark, data_dir)
    return ratios.compute_rule_errors(
        ratios.simulate_daily_feedback(dataset.usable_totals(), dataset.ratios())
    )
