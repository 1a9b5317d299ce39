"""Batch and streaming readers that union the feeds into one DataFrame with a `stream` column."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, shiftleft, xxhash64
from pyspark.sql.streaming import DataStreamReader

from hailgrid.operators.skew import ensure_parallelism
from hailgrid.options import Feed
from hailgrid.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, validate_schema
from hailgrid.sources import hadoop


def read_messages(spark: SparkSession, feeds: Iterable[Feed]) -> DataFrame:
    """Read all messages currently available in the feeds."""
    return ensure_parallelism(
        reduce(DataFrame.union, (read_feed(spark, feed).drop("file") for feed in feeds))
    )


def read_feed(
    spark: SparkSession, feed: Feed, files: list[str] | None = None
) -> DataFrame:
    """Batch-read a feed, or only the given `files`, with each message's source `file`, if any."""
    return _load(spark.read, feed, files or feed.source)


def stream_messages(
    spark: SparkSession, feeds: Iterable[Feed], files_per_batch: int | None = None
) -> DataFrame:
    """Read the feeds as a streaming DataFrame, with each message's source `file`, if any."""

    def load_stream(feed: Feed) -> DataFrame:
        reader = spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if feed.has_files and hadoop.is_file(spark, feed.source):
            # The file stream source requires a folder or a glob, so match a single file by glob.
            folder, slash, name = feed.source.rpartition("/")
            return _load(reader, feed, f"{folder}{slash}{{{name}}}")
        return _load(reader, feed, feed.source)

    return reduce(DataFrame.union, map(load_stream, feeds))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using the key as sender and partition and offset as ID."""
    return records_df.select(
        (shiftleft(col("partition").cast("bigint"), 48) + col("offset")).alias(
            "message_id"
        ),
        col("timestamp").alias("publish_time"),
        col("key").cast("string").try_cast("bigint").alias("sender_id"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


def from_text_lines(lines_df: DataFrame) -> DataFrame:
    """Convert text lines to messages with no sender, using file modification time as publish time.

    Identical lines in the same file share a message ID, like a redelivery.
    """
    return lines_df.select(
        xxhash64("_metadata.file_path", "value").alias("message_id"),
        col("_metadata.file_modification_time").alias("publish_time"),
        lit(None).cast("bigint").alias("sender_id"),
        make_valid_utf8("value").alias("payload"),
        "_metadata",
    )


def _load(
    reader: DataFrameReader | DataStreamReader, feed: Feed, source: str | list[str]
) -> DataFrame:
    reader = reader.options(**feed.reader_options)
    if feed.format == "kafka":
        messages_df = from_kafka_records(reader.load(format="kafka", subscribe=source))
    elif feed.format == "text":
        messages_df = from_text_lines(reader.load(source, "text"))
    elif feed.format == "table":
        messages_df = validate_schema(reader.table(source), MESSAGE_SCHEMA)
    else:
        messages_df = reader.load(source, feed.format, MESSAGE_SCHEMA)
    file_expr = "_metadata.file_path" if feed.has_files else "string(NULL)"
    return messages_df.selectExpr(
        f"'{feed.stream}' AS stream", *MESSAGE_COLUMNS, f"{file_expr} AS file"
    )
