"""Batch jobs that process the archive. Input files are never modified."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, md5, struct, when

from hailgrid.functions import s2
from hailgrid.jobs.totals import write_counts
from hailgrid.operators import archive, archive_upkeep, counts, decode, repairs
from hailgrid.options import EventRules
from hailgrid.schemas import COUNT_COLUMNS, KEY
from hailgrid.session import cached, truncate_lineage, staged
from hailgrid.sinks.archive import (
    EVENT_COLUMNS,
    EVENTS_PER_FILE,
    ArchiveWriter,
    write_tree,
)
from hailgrid.sinks.table import Table, overwrite_table

_MOVE_SCHEMA = "old_path string, new_path string, total_bytes bigint"


def replay(
    files: DataFrame,
    ratio_store: DataFrame,
    output: str,
    rules: EventRules = EventRules(),
) -> DataFrame:
    """Rebuild the totals from archived events, write them to `output`/totals and return them.

    Unreadable files are recorded in `output`/skipped.
    """
    parsed_files = archive.open_files(files, rules).withColumn(
        "problem", archive.file_problem()
    )
    elements = s2.with_cell(archive.described_elements(parsed_files, rules))
    key = when(decode.is_counted(), struct(*KEY)).alias("key")
    skipped = expr("if(problem IS NULL, NULL, struct(file_path, problem)) AS skipped")
    with cached(
        elements.groupBy(key, skipped).agg(*counts.kind_counts())
    ) as aggregated:
        overwrite_table(
            aggregated.filter("skipped IS NOT NULL").select("skipped.*"),
            f"{output}/skipped",
        )
        key_counts = aggregated.filter("key IS NOT NULL").select(
            "key.*", *COUNT_COLUMNS
        )
        return write_counts(key_counts, ratio_store, f"{output}/totals")


def migrate(
    files: DataFrame, output: str, rules: EventRules = EventRules()
) -> DataFrame:
    """Copy the archive to `output`/tree, migrating legacy files to the current layout.

    The migration plan is persisted to `output`/moves before copying, and is returned. A rerun with
    the same output directory reuses that plan and writes only the missing files.
    """
    plan_table = Table(files.sparkSession, f"{output}/moves", _MOVE_SCHEMA)
    if not plan_table.has_applied("plan"):
        plan_table.replace(archive_upkeep.plan_migration(files, rules), "plan")
    plan = plan_table.read()
    joined = files.join(plan, col("file_path") == col("old_path"), "left")
    migrated = joined.withColumn("file_path", coalesce("new_path", "file_path"))
    write_tree(migrated, f"{output}/tree")
    return plan


def repartition_archive(
    files: DataFrame,
    output: str,
    rules: EventRules = EventRules(),
    events_per_file: int | None = EVENTS_PER_FILE,
) -> DataFrame:
    """Repartition all events by model and bucket into `output`/tree, and return the file listing.

    This fixes events stored in the wrong partition and can change the archive's window size.
    Flushes are deduplicated. `output`/skipped records skipped files and, by `position`, skipped
    elements. A rerun with the same output directory resumes the job.
    """
    spark = files.sparkSession
    tree_path = f"{output}/tree"
    manifest_path = f"{output}/manifest"
    writer = ArchiveWriter(
        spark, tree_path, manifest_path, events_per_file, rules.archive_folders
    )
    manifest = archive_upkeep.build_compaction_manifest(
        archive.open_files(files, rules)
    )
    skipped_files = manifest.filter("problem IS NOT NULL OR is_copy").selectExpr(
        "file_path", "int(NULL) AS position", "coalesce(problem, 'copy') AS problem"
    )
    messages = archive.as_messages(
        archive_upkeep.select_files_to_compact(files, manifest), rules
    )
    required_columns = (*EVENT_COLUMNS, "file_path", "position", "outcome")
    with staged(decode.decode(messages, rules).select(*required_columns)) as decoded:
        skipped_elements = decoded.filter("vehicle_model IS NULL").select(
            "file_path", "position", "outcome"
        )
        overwrite_table(skipped_files.union(skipped_elements), f"{output}/skipped")
        writer.flush(decode.filter_archivable_events(decoded), number=0)
    return writer.files().drop("part", "group_events")


def compact(
    files: DataFrame, output: str, rules: EventRules = EventRules()
) -> DataFrame:
    """Compact the readable files into the `output`/elements table and return a report.

    Flushes are deduplicated. Unreadable files are recorded in `output`/skipped.
    """
    manifest = truncate_lineage(
        archive_upkeep.build_compaction_manifest(archive.open_files(files, rules))
    )
    skipped_files = manifest.filter("problem IS NOT NULL").select(
        "file_path", "problem"
    )
    overwrite_table(skipped_files, f"{output}/skipped")
    # Model names are arbitrary text, so hash any that are unsafe as partition directory names.
    model = col("vehicle_model")
    model_partition = when(model.rlike(r"^[\w-]{1,64}\z"), model).otherwise(md5(model))
    elements = archive_upkeep.extract_compacted_elements(files, manifest, rules)
    elements = elements.withColumn("model", model_partition)
    compacted = overwrite_table(
        elements, f"{output}/elements", ["stream", "model", "bucket_date"]
    )
    return archive_upkeep.build_compaction_report(manifest, compacted)


def salvage(
    files: DataFrame, output: str, rules: EventRules = EventRules()
) -> DataFrame:
    """Write the recoverable part of each unreadable file to its original path under `output`/tree.

    Returns one row per unreadable file with counts of the recovered elements and events. A file
    with no complete element is reported but not written.
    """
    repaired_files = truncate_lineage(
        repairs.repair_truncated_files(archive.open_files(files, rules))
    )
    parsed_files = archive.open_files(repaired_files, rules)
    write_tree(parsed_files.filter("array_size(elements) > 0"), f"{output}/tree")
    return (
        archive.described_elements(parsed_files, rules)
        .groupBy("file_path", "lost_bytes")
        .agg(
            count("position").alias("saved_elements"),
            count("event_time").alias("saved_events"),
        )
    )
