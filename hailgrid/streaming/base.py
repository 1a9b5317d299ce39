"""Base classes for streaming jobs: feed ingestion, checkpointing and publish window buffering.

Spark replays an uncommitted micro-batch with the same batch ID and rows. Jobs number their writes
by batch and tables skip writes that are already committed, which gives exactly-once results.
"""

import hashlib
import json
import logging
import time
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, fields
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from hailgrid.operators import decode
from hailgrid.operators.skew import ensure_parallelism
from hailgrid.options import JobOptions, Stores
from hailgrid.schemas import LOAD_SCHEMA, STREAMS, create_empty_df
from hailgrid.session import configure
from hailgrid.sinks.incremental import UpsertTable
from hailgrid.sinks.table import BatchTable
from hailgrid.sources import hadoop
from hailgrid.sources.feeds import stream_messages
from hailgrid.sources.stores import read_ratios
from hailgrid.streaming.progress import FeedProgress

log = logging.getLogger(__name__)


@dataclass
class FeedJob(ABC):
    """A streaming job that stores its checkpoint and tables in `folder`.

    To resume a stopped job, run the same job class on the same folder. Pacing options may change
    between runs, but changes to the sources or rules are rejected.
    """

    spark: SparkSession
    options: JobOptions
    folder: str
    stores: Stores = Stores()

    name: ClassVar[str]
    streams: ClassVar[tuple[str, ...]] = STREAMS
    output_mode: ClassVar[str] = "append"

    def __post_init__(self):
        configure(self.spark)
        self.options = self.options.reading(*self.streams)
        self.input_ends = False

    def start(self) -> StreamingQuery:
        """Start the streaming query from its checkpoint without blocking."""
        pacing = self.options.pacing
        checkpoint_dir = self._progress_folder()
        self.prepare()
        messages = stream_messages(
            self.spark, self.options.feeds, pacing.files_per_batch
        )
        writer = (
            self.transform(messages)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(self._run_batch)
        )
        if pacing.runs_forever:
            return writer.trigger(
                processingTime=f"{pacing.trigger_seconds} seconds"
            ).start()
        return writer.trigger(availableNow=True).start()

    def run(self) -> Self:
        """Start the job and block until it terminates, raising if a batch fails.

        Incomplete publish windows stay open, since a later run may receive more messages for them.
        """
        query = self.start()
        query.awaitTermination()
        if query.lastProgress and not self.options.pacing.runs_forever:
            self.finish(query.lastProgress.batchId)
        return self

    def run_to_end(self) -> Self:
        """Like `run`, but treat the input as bounded and finalize every publish window."""
        if self.options.pacing.runs_forever:
            raise ValueError("a job that keeps running has no end of its input")
        self.input_ends = True
        try:
            return self.run()
        finally:
            self.input_ends = False

    def prepare(self) -> None:
        """Validate and recover stored state before the first batch of a run."""

    def finish(self, last_batch_id: int) -> None:
        """Finalize stored state after a run that ended at `last_batch_id`."""

    def transform(self, messages: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `foreachBatch`."""
        return messages

    @abstractmethod
    def write_batch(self, batch: DataFrame, number: int) -> None:
        """Write one micro-batch. Must be idempotent, since the batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def decode(self, messages: DataFrame) -> DataFrame:
        if not messages.isStreaming:
            messages = ensure_parallelism(messages)
        return decode.decode(messages, self.options.rules)

    def ratio_store(self) -> DataFrame:
        """Reload the ratio store, so that a running job picks up changes in its next batch."""
        return read_ratios(self.spark, self.stores.ratios)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def _progress_folder(self) -> str:
        """Return the checkpoint path. It hashes output-affecting settings to detect changes."""
        subclass_fields = fields(self)[len(fields(FeedJob)) :]
        settings = {
            "job": self.name,
            "sources": [(feed.format, feed.source) for feed in self.options.feeds],
            "totals_table": self.stores.totals_table,
            **asdict(self.options.rules),
            **{field.name: getattr(self, field.name) for field in subclass_fields},
        }
        digest = hashlib.sha256(
            json.dumps(settings, sort_keys=True).encode()
        ).hexdigest()[:16]
        if set(hadoop.list_child_names(self.spark, self.path("progress"))) - {digest}:
            raise ValueError(
                f"the job in {self.folder} was started with other settings, so it cannot resume "
                f"with {settings}"
            )
        return self.path(f"progress/{digest}")

    def _run_batch(self, batch: DataFrame, number: int) -> None:
        start_time = time.monotonic()
        self.write_batch(batch, number)
        log.info(
            "%s: batch %d took %.1f s",
            self.folder,
            number,
            time.monotonic() - start_time,
        )


class StatefulJob(FeedJob):
    """A job whose `transform` is a stateful aggregation. Updated rows are upserted into `table`."""

    output_mode = "update"

    @property
    @abstractmethod
    def table(self) -> UpsertTable:
        """The job's output table."""

    def write_batch(self, batch: DataFrame, number: int) -> None:
        if self.table.has(number):
            # Force evaluation of the replayed batch, or the state store is not updated.
            batch.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch, number)

    def result(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.table.current()


class WindowedJob(FeedJob):
    """A job that processes complete publish windows in order, across batch and run boundaries.

    Messages in open windows are buffered in a table until `progress` marks the windows complete.
    A *straggler* is a late message that arrives after that point. Unlike with a watermark, it is
    never dropped: it triggers another flush of its window and is also recorded in `stragglers`.
    """

    progress: FeedProgress

    @cached_property
    def stragglers(self) -> BatchTable:
        return BatchTable(self.spark, self.path("stragglers"), LOAD_SCHEMA)

    @cached_property
    def _waiting(self) -> BatchTable:
        return BatchTable(
            self.spark, self.path("waiting"), f"{LOAD_SCHEMA}, second bigint"
        )

    @staticmethod
    def flush_number(batch_id: int) -> int:
        """Map a batch ID to its flush number. Odd numbers are reserved for end-of-input flushes."""
        return 2 * batch_id

    @abstractmethod
    def flush(self, decoded: DataFrame, number: int) -> None:
        """Write the decoded messages of complete windows. Must be idempotent to allow replays."""

    def check_stores(self) -> None:
        """Validate the stores at startup, raising if they are incompatible."""

    def prepare(self) -> None:
        path = self.path("cutoffs")
        self.progress = FeedProgress(self.spark, path, self.options, self.input_ends)
        self.check_stores()
        self._finish_last_flush()

    def finish(self, last_batch_id: int) -> None:
        last_flush = max(self.progress.flushes(), default=-1)
        was_interrupted = last_flush > self.flush_number(last_batch_id)
        if self.input_ends and not was_interrupted and last_flush % 2 == 0:
            self.progress.advance_to_end(last_flush + 1)
            self._finish_last_flush()

    def write_batch(self, batch: DataFrame, number: int) -> None:
        number = self.flush_number(number)
        self.progress.advance(batch, number)
        self.flush(self.decode(self._due(batch.drop("file"), number)), number)

    def _due(self, batch: DataFrame, number: int) -> DataFrame:
        """Return the new and buffered messages to flush, and buffer the rest exactly once."""
        start = self.progress.cutoff(before=number)
        end = self.progress.cutoff(before=number + 1)
        batch = batch.withColumn("second", unix_seconds("publish_time"))
        second = col("second")
        if self.progress.has_brought(number, end=start):
            log.warning(
                "%s: messages have come after their window was complete", self.folder
            )
            self.stragglers.append(batch.filter(second < start), number)
        if self.progress.has_brought(number, start=end):
            self._waiting.append(batch.filter(second >= end), number)
        prior_flushes = (n for n in self.progress.flushes() if n < number)
        buffered_batches = [
            n for n in prior_flushes if self.progress.has_brought(n, start, end)
        ]
        messages = batch.union(
            self._waiting.read_batches(*buffered_batches).filter(second >= start)
        )
        return messages.filter((second < end) | second.isNull()).drop("second")

    def _finish_last_flush(self) -> None:
        """Run or replay a trailing end-of-input flush, which is recorded only by its cutoff."""
        number = max(self.progress.flushes(), default=0)
        if number % 2:
            self.flush(
                self.decode(
                    self._due(create_empty_df(self.spark, LOAD_SCHEMA), number)
                ),
                number,
            )
