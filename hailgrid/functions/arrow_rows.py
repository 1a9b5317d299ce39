"""Apply a Python generator to each partition, using Arrow for data transfer."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Flush an output batch to the JVM when it reaches either limit.
_BATCH_ROWS = 4096
_BATCH_CHARACTERS = 1 << 20


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func` as tuples, without materializing the partition."""
    output_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        for output_rows in _batch_rows(func(rows)):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=output_schema
            )

    return df.mapInArrow(map_batches, schema)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, char_count = [], 0
    for row in rows:
        batch.append(row)
        char_count += sum(len(value) for value in row if isinstance(value, str))
        if len(batch) >= _BATCH_ROWS or char_count >= _BATCH_CHARACTERS:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch
