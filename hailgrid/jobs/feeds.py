"""Batch jobs that process retained feeds. Rerunning a job overwrites its output.

Recovered messages are written as a *load*: a table of messages tagged with their target `stream`.
Use `hailgrid.sources.stores.read_load` to read a load in place of the feeds.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from hailgrid.operators import decode, event_tables, mending, quality
from hailgrid.options import EventRules
from hailgrid.sinks.table import overwrite_table


def write_events(decoded: DataFrame, output: str) -> DataFrame:
    """Write valid events to a typed table partitioned by stream and date, and return it."""
    events = event_tables.to_typed_events(decode.filter_valid_events(decoded))
    events_with_date = events.withColumn("event_date", to_date("event_time"))
    return overwrite_table(events_with_date, output, ["stream", "event_date"]).drop(
        "event_date"
    )


def quarantine(decoded: DataFrame, output: str) -> DataFrame:
    """Write invalid messages to a table partitioned by stream and reason, and return it."""
    return overwrite_table(quality.rejects(decoded), output, ["stream", "reason"])


def repair(
    decoded: DataFrame, output: str, rules: EventRules = EventRules()
) -> DataFrame:
    """Repair invalid messages where possible, write them as a load and return a repair report."""
    load = overwrite_table(mending.repair_messages(decoded, rules), output, ["stream"])
    return mending.build_repair_report(load)


def reroute(
    messages: DataFrame, output: str, rules: EventRules = EventRules()
) -> DataFrame:
    """Write messages that arrived on the wrong feed as a load, and return the recovered events."""
    load = overwrite_table(quality.misrouted(messages, rules), output, ["stream"])
    return quality.recovered_events(load, rules)
