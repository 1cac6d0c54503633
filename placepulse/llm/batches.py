"""Arrow batches in and out of Python tasks, a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Rows and characters or bytes that one batch holds at most (a single larger
# value still goes in and out whole). A batch is held several times over, by
# Spark and by Python, in every task that runs.
ROWS_PER_BATCH = 2048
BYTES_PER_BATCH = 4 << 20


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a stream of batches as tuples, converted a slice at a time."""
    for batch in batches:
        fitting = BYTES_PER_BATCH * batch.num_rows // max(batch.nbytes, 1)
        size = max(1, min(ROWS_PER_BATCH, fitting))
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pack tuples into batches of bounded size."""

    def packed(held: list[tuple]) -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
        )

    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str | bytes | list))
        if len(held) >= ROWS_PER_BATCH or size >= BYTES_PER_BATCH:
            yield packed(held)
            held, size = [], 0
    if held:
        yield packed(held)


def map_rows(
    df: DataFrame, schema: str | StructType, function: Callable[[Iterator[tuple]], Iterable[tuple]]
) -> DataFrame:
    """Run ``function`` once per task over the task's rows as a stream of tuples.

    Memory stays bounded by one batch, whatever a task holds, as long as
    ``function`` yields rows as it goes.
    """
    spark_schema = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    # By default Spark fills a batch with 10,000 rows, however long their texts are.
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(function(rows_of(batches)), to_arrow_schema(spark_schema))

    return df.mapInArrow(task, spark_schema)
