"""Scratch storage that survives executor loss, and helpers for jobs with multiple outputs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_V1_SOURCES_SETTING = "spark.sql.sources.useV1SourceList"
_FOOTER_COUNTS_SETTING = "spark.sql.parquet.aggregatePushdown"

# The scratch folders registered for cleanup in the innermost tidy_scratch block.
_scratch_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("made")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in ``local`` mode, where tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder accessible to all executors.

    It must be configured on a cluster. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch folder."""
    return f"{shared_folder(spark)}/starloom/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a :func:`run_folder` that any enclosing :func:`tidy_scratch` block will delete."""
    path = run_folder(spark, label)
    _scratch_folders.get([]).append((spark, path))
    return path


@contextmanager
def tidy_scratch() -> Iterator[None]:
    """Delete the scratch folders created in a block or decorated function when it exits.

    Use this only for jobs that write their results, since a returned DataFrame still reads from
    its scratch folders.
    """
    created_folders: list[tuple[SparkSession, str]] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for spark, folder in created_folders:
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and return a DataFrame over those files.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also lets
    later steps prune columns and choose join strategies from the actual size. ``options`` are
    passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for file sources is their size on disk."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a block that runs multiple actions on them, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session config value for the duration of a block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def concurrent_output_writers(
    spark: SparkSession, max_writers: int
) -> AbstractContextManager[None]:
    """Let each task keep a writer open per output partition, sorting only at ``max_writers``."""
    return with_setting(spark, _OPEN_FILES_SETTING, max_writers)


@contextmanager
def counting_from_footers(spark: SparkSession) -> Iterator[None]:
    """Enable Parquet aggregate pushdown, so full-table counts read footers instead of rows.

    Only the V2 source supports this, so the table must be both read and counted within the block.
    """
    v1_sources = [
        name
        for name in spark.conf.get(_V1_SOURCES_SETTING).split(",")
        if name != "parquet"
    ]
    with (
        with_setting(spark, _V1_SOURCES_SETTING, ",".join(v1_sources)),
        with_setting(spark, _FOOTER_COUNTS_SETTING, "true"),
    ):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
