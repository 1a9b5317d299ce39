"""Job configuration options, validated on construction."""

import re
import zoneinfo
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from hailgrid.functions.clock import BUCKET_SECONDS
from hailgrid.schemas import ARCHIVE_FOLDERS, CATALOG_PREFIX, EVENT_TYPES, STREAMS

_FIXED_ZONE = re.compile(r"UTC|[+-](0\d|1[0-7]):[0-5]\d")


def _require_positive(name: str, value: object) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        raise ValueError(f"{name} must be a positive whole number, not {value!r}")


@dataclass(frozen=True)
class Feed:
    """One stream's source: a path for a file format, a topic for `kafka`, a name for `table`.

    Files and tables use the message schema, except for `text`, where each line is one payload.
    """

    stream: str
    source: str
    format: str = "parquet"
    reader_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.stream not in STREAMS:
            raise ValueError(f"stream must be one of {STREAMS}, not {self.stream!r}")
        if not self.source:
            raise ValueError(f"the {self.stream} feed needs a source")

    @property
    def has_files(self) -> bool:
        return self.format not in ("kafka", "table")


@dataclass(frozen=True)
class Pacing:
    """Batch size, trigger and watermark settings for a streaming job.

    By default the job processes all available data in one batch and stops.
    `files_per_batch` splits the backlog into micro-batches; `trigger_seconds` keeps the job running.

    `disorder_seconds` is the watermark delay: the feeds guarantee that no future message is that
    much older than their latest. Without it, a publish window is only complete at end of input.
    """

    files_per_batch: int | None = None
    trigger_seconds: int | None = None
    disorder_seconds: int | None = None

    def __post_init__(self):
        for name in ("files_per_batch", "trigger_seconds"):
            if getattr(self, name) is not None:
                _require_positive(name, getattr(self, name))
        if (self.disorder_seconds or 0) < 0:
            raise ValueError("disorder_seconds must not be negative")

    @property
    def runs_forever(self) -> bool:
        return self.trigger_seconds is not None


@dataclass(frozen=True)
class EventRules:
    """Settings for parsing payloads into events and routing them to archive folders.

    `window_seconds` is the length of both buckets and publish windows. `epoch_zone` is the time
    zone used to interpret passenger and trip epoch timestamps; driver timestamps are not converted.
    Streams omitted from `event_types` or `archive_folders` use their defaults.
    """

    window_seconds: int = BUCKET_SECONDS
    epoch_zone: str = "UTC"
    event_types: Mapping[str, str] = field(default_factory=dict, hash=False)
    archive_folders: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self):
        _require_positive("window_seconds", self.window_seconds)
        zone = self.epoch_zone
        if (
            not _FIXED_ZONE.fullmatch(zone)
            and zone not in zoneinfo.available_timezones()
        ):
            raise ValueError(
                f"epoch_zone must be a zone name or like +05:30, not {zone!r}"
            )
        for name, defaults in (
            ("event_types", EVENT_TYPES),
            ("archive_folders", ARCHIVE_FOLDERS),
        ):
            values = {**defaults, **getattr(self, name)}
            distinct_values = set(filter(None, values.values()))
            if not len(values) == len(distinct_values) == len(STREAMS):
                raise ValueError(f"{name} takes a different text for each of {STREAMS}")
            object.__setattr__(self, name, values)


@dataclass(frozen=True)
class JobOptions:
    """A job's input feeds, event parsing rules and streaming settings."""

    feeds: tuple[Feed, ...]
    rules: EventRules = EventRules()
    pacing: Pacing = Pacing()

    def __post_init__(self):
        streams = [feed.stream for feed in self.feeds]
        if not streams or len(set(streams)) < len(streams):
            raise ValueError(
                "a job needs at least one source and takes at most one per stream"
            )

    def reading(self, *streams: str) -> "JobOptions":
        """Return a copy restricted to `streams`, all of which must have a source."""
        feeds_by_stream = {feed.stream: feed for feed in self.feeds}
        if missing := [stream for stream in streams if stream not in feeds_by_stream]:
            raise ValueError(f"no source is given for: {', '.join(missing)}")
        return replace(self, feeds=tuple(feeds_by_stream[stream] for stream in streams))


@dataclass(frozen=True)
class Stores:
    """Input and output storage locations for a job.

    `ratios` is the ratio store and `history` a totals table from earlier runs; both are read-only
    and default to empty. New versions are written to `totals` and archive files under
    `archive_root`, by default inside the job's own folder. `totals` may be `table:<name>`, a table
    in the session catalog, which then also serves as the history.
    """

    ratios: str | None = None
    history: str | None = None
    totals: str | None = None
    archive_root: str | None = None

    def __post_init__(self):
        if self.totals is not None and self.totals == self.history:
            raise ValueError("totals and history must be different tables")
        if self.history and self.totals_table:
            raise ValueError("totals in the catalog are their own history")

    @property
    def totals_table(self) -> str | None:
        """The catalog table name for `totals`, or None if it is not a catalog table."""
        is_catalog_table = self.totals is not None and self.totals.startswith(
            CATALOG_PREFIX
        )
        return self.totals.removeprefix(CATALOG_PREFIX) if is_catalog_table else None
