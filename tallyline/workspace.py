"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyline.sources.files import Folder

_intermediates: ContextVar[list[Folder]] = ContextVar("intermediates")
_local_folders: list[str] = []


def set_local_fallback_folder(path: str) -> None:
    """Name a folder of the caller's for single-machine sessions that leave `spark.checkpoint.dir` unset."""
    _local_folders.append(path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or on a single machine the one last offered."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if _local_folders and re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        return _local_folders[-1]
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, grouped by application ID so that old data can be expired."""
    return f"{get_shared_folder(spark)}/tallyline-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to a new Parquet folder and read them back using `reader` (default: their own session)."""
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path, registered for cleanup by the enclosing `discarding_intermediates`, if any."""
    path = new_folder_path(spark, "step")
    _intermediates.get([]).append(Folder(spark, path))
    return path


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to an intermediate table to compute them once and truncate their lineage.

    This also gives Spark accurate size statistics, so a later join broadcasts the table only if it is small.
    """
    return write_table(rows, new_intermediate_path(rows.sparkSession), reader)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with the row count observed during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, count("*").alias("rows")))
    return materialized, observation.get.get("rows", 0)


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote inside this context or decorated job.

    Use only for jobs that persist all results to a store. A lazy result would still need its intermediates.
    """
    folders = []
    token = _intermediates.set(folders)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session-wide config, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )
