"""Archive validation and maintenance. Files are compared by digest to avoid shuffling contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    sha2,
    struct,
    to_date,
    when,
)

from hailgrid.functions import archive_paths, s2
from hailgrid.functions.canonical_json import canonical_elements
from hailgrid.operators import archive, counts, decode
from hailgrid.operators.skew import broadcast_if_small, join_skewed, with_sequence
from hailgrid.options import EventRules
from hailgrid.schemas import COUNT_COLUMN_BY_KIND, COUNT_COLUMNS, KEY
from hailgrid.session import truncate_lineage


def find_integrity_problems(
    parsed_files_df: DataFrame, rules: EventRules = EventRules()
) -> DataFrame:
    """Find unexpected, unreadable, empty or duplicate files, and any with foreign or misfiled elements."""
    files_df = parsed_files_df.withColumns(
        {"problem": archive.file_problem(), "digest": _file_digest()}
    )
    is_misfiled = expr("vehicle_model != path_model OR bucket_start != path_time")
    file_stats_df = truncate_lineage(
        archive.described_elements(files_df, rules)
        .groupBy("file_path", "folder", "file_number", "digest", "problem")
        .agg(
            count("position").alias("elements"),
            expr("count(position) - count(vehicle_model) AS foreign_elements"),
            count_if(isnotnull("vehicle_model") & is_misfiled).alias("misfiled_events"),
        )
    )
    readable_df = _flag_duplicate_files(
        file_stats_df.filter("problem IS NULL"), ["folder"]
    )
    problem = (
        when(col("elements") == 0, "empty")
        .when(col("is_copy"), "copy")
        .when(col("foreign_elements") > 0, "foreign")
        .when(col("misfiled_events") > 0, "misfiled")
    )
    checked_df = readable_df.select(
        "file_path", problem.alias("problem"), "foreign_elements", "misfiled_events"
    )
    skipped_df = file_stats_df.select("file_path", "problem")
    return checked_df.unionByName(skipped_df, allowMissingColumns=True).filter(
        "problem IS NOT NULL"
    )


def plan_migration(files_df: DataFrame, rules: EventRules = EventRules()) -> DataFrame:
    """Map each `old_path` to an unused current-layout `new_path`, numbered after existing files."""
    target_folder = archive_paths.build_folder_path(
        rules.archive_folders, "path_model", "path_time"
    )
    targets_df = truncate_lineage(
        archive_paths.with_path_parts(files_df, rules.archive_folders)
        .filter("path_time IS NOT NULL")
        .select(
            "file_path",
            "layout",
            "file_number",
            target_folder.alias("target"),
            octet_length("file_text").cast("bigint").alias("total_bytes"),
        )
    )
    existing_by_folder = targets_df.filter("layout = 'current'").groupBy("target")
    max_file_numbers_df = existing_by_folder.agg(F.max("file_number").alias("highest"))
    legacy_df = with_sequence(
        targets_df.filter("layout = 'old'"), ["target"], ["file_number", "file_path"]
    )
    file_name = archive_paths.format_file_name(expr("coalesce(highest, -1) + position"))
    return join_skewed(legacy_df, max_file_numbers_df, ["target"], "left").select(
        col("file_path").alias("old_path"),
        concat_ws("/", "target", file_name).alias("new_path"),
        "total_bytes",
    )


def build_compaction_manifest(parsed_files_df: DataFrame) -> DataFrame:
    """List every file with its `problem` and an `is_copy` flag that marks duplicate flushes."""
    metadata_df = truncate_lineage(
        parsed_files_df.select(
            "file_path",
            "file_number",
            "stream",
            col("path_model").alias("vehicle_model"),
            col("path_time").alias("bucket_start"),
            archive.file_problem().alias("problem"),
            _file_digest().alias("digest"),
        )
    )
    flush_keys = ["stream", "vehicle_model", "bucket_start"]
    readable_df = _flag_duplicate_files(
        metadata_df.filter("problem IS NULL"), flush_keys
    )
    skipped_df = metadata_df.filter("problem IS NOT NULL").withColumn(
        "is_copy", lit(False)
    )
    return readable_df.unionByName(skipped_df).drop("digest", "file_number")


def select_files_to_compact(files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Exclude the files that the compaction manifest flags as invalid or duplicate."""
    excluded_df = manifest_df.filter("problem IS NOT NULL OR is_copy").select(
        "file_path"
    )
    return files_df.join(broadcast_if_small(excluded_df), "file_path", "left_anti")


def extract_compacted_elements(
    files_df: DataFrame, manifest_df: DataFrame, rules: EventRules = EventRules()
) -> DataFrame:
    """Explode the files selected for compaction into one row per element."""
    return archive_paths.with_path_parts(
        select_files_to_compact(files_df, manifest_df), rules.archive_folders
    ).select(
        "stream",
        col("path_model").alias("vehicle_model"),
        col("path_time").alias("bucket_start"),
        to_date("path_time").alias("bucket_date"),
        "file_path",
        posexplode(canonical_elements("file_text")).alias("position", "element_json"),
    )


def build_compaction_report(
    manifest_df: DataFrame, compacted_df: DataFrame
) -> DataFrame:
    """Summarize input files and output elements by stream, vehicle model and date."""
    group_keys = ["stream", "vehicle_model", "bucket_date"]
    source_stats_df = (
        manifest_df.filter("problem IS NULL")
        .withColumn("bucket_date", to_date("bucket_start"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("source_files"),
            count_if("is_copy").alias("dropped_copies"),
            F.min("bucket_start").alias("first_bucket"),
            F.max("bucket_start").alias("last_bucket"),
        )
    )
    return source_stats_df.join(
        compacted_df.groupBy(*group_keys).count(), group_keys, "left"
    ).selectExpr(
        *group_keys,
        "source_files",
        "dropped_copies",
        "coalesce(count, 0) AS packed_elements",
        "first_bucket",
        "last_bucket",
    )


def reconcile_counts(
    files_df: DataFrame, totals_df: DataFrame, rules: EventRules = EventRules()
) -> DataFrame:
    """Return stored counts minus recomputed archive counts, for buckets that the archive covers."""
    parsed_files_df = archive.open_files(files_df, rules)
    events_df = decode.filter_counted_events(
        archive.described_elements(parsed_files_df, rules)
    )
    negated_counts = [f"-{name} AS {name}" for name in COUNT_COLUMNS]
    archive_counts_df = counts.count_events(events_df).selectExpr(
        *KEY, *negated_counts, "false AS is_stored"
    )
    count_diffs = {
        f"{kind}_gap": F.sum(name) for kind, name in COUNT_COLUMN_BY_KIND.items()
    }
    comparison_df = (
        totals_df.selectExpr(*KEY, *COUNT_COLUMNS, "true AS is_stored")
        .union(archive_counts_df)
        .groupBy(*KEY)
        .agg(
            F.max("is_stored").alias("in_table"),
            (~F.min("is_stored")).alias("in_archive"),
            *(diff.alias(name) for name, diff in count_diffs.items()),
        )
    )
    covered_buckets_df = parsed_files_df.selectExpr(
        "path_time AS bucket_start", "true AS is_covered"
    ).dropna()
    status = (
        when(~col("in_table"), "archive_only")
        .when(~col("in_archive"), "table_only")
        .when(expr(" AND ".join(f"{name} = 0" for name in count_diffs)), "match")
        .otherwise("differs")
    )
    return (
        join_skewed(
            comparison_df, covered_buckets_df.distinct(), ["bucket_start"], "left"
        )
        .filter("in_archive OR is_covered")
        .select(
            s2.cell_id("cell").alias("cell_id"),
            *KEY[1:],
            status.alias("status"),
            *count_diffs,
        )
    )


def recount(parsed_files_df: DataFrame, rules: EventRules = EventRules()) -> DataFrame:
    """Recompute the four counts per key from archived events, deduplicating repeated flushes."""
    elements_df = archive.described_elements(
        parsed_files_df.withColumn("digest", _file_digest()), rules
    )
    dedup_keys = ("stream", "path_model", "path_time", "digest", "position")
    events_df = (
        decode.filter_counted_events(elements_df)
        .select(*dedup_keys, *KEY, "kind")
        .distinct()
    )
    return counts.count_events(events_df)


def _file_digest() -> Column:
    return sha2("file_text", 256)


def _flag_duplicate_files(files_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Set `is_copy` on all but the first file with the same `group_keys` and `digest`."""
    sort_key = struct("file_number", "file_path")
    dedup_keys = [*group_keys, "digest"]
    originals_df = (
        files_df.groupBy(*dedup_keys)
        .agg(F.min(sort_key).alias("original"), count("*").alias("alike"))
        .filter("alike > 1")
    )
    is_duplicate = isnotnull("original") & (sort_key != col("original"))
    return join_skewed(files_df, originals_df, dedup_keys, "left").select(
        *files_df.columns, is_duplicate.alias("is_copy")
    )
