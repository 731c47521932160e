"""Partitioning and Arrow batching helpers for Python functions that run inside Spark tasks."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import islice
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyline.workspace import session_settings

ROWS_PER_BATCH = 10_000
BYTES_PER_BATCH = 2 << 20
BYTES_PER_TASK = 32 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 32 << 10

_batches_lock = Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_restore_stacks: defaultdict[SparkSession, ExitStack] = defaultdict(ExitStack)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about `BYTES_PER_BATCH`, for rows that hold file contents.

    Contexts may overlap across threads. The original session config is restored when the last one exits.
    """
    with _batches_lock:
        arrow_conf = {
            "spark.sql.execution.arrow.maxBytesPerBatch": str(BYTES_PER_BATCH)
        }
        _restore_stacks[spark].enter_context(session_settings(spark, arrow_conf))
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _batches_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _restore_stacks.pop(spark).close()


def repartition_for_tasks(df: DataFrame, *keys: str, tasks: int = 0) -> DataFrame:
    """Repartition rows that represent files into `max(tasks, defaultParallelism)` partitions.

    Without an explicit count Spark would coalesce these partitions, which are small in bytes but expensive
    to process. Rows with equal keys go to the same partition.
    """
    return df.repartition(
        max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing based on its file count and total `size_bytes`."""
    total_cost_bytes = files.selectExpr(
        f"coalesce(sum(size_bytes + {FILE_OPEN_COST_BYTES}), 0)"
    ).first()[0]
    return repartition_for_tasks(files, tasks=total_cost_bytes // BYTES_PER_TASK)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples, converting one batch at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_arrow_batches(
    rows: Iterable[tuple], types: list[pa.DataType]
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow record batches of at most `ROWS_PER_BATCH` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        columns = [
            pa.array(values, data_type) for values, data_type in zip(zip(*chunk), types)
        ]
        yield pa.record_batch(columns, names=[str(i) for i in range(len(types))])
