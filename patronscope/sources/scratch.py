"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from patronscope.sources import files
from patronscope.sources.outputs import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Paths written by ``materialize`` inside the current ``temporary_intermediates`` block.
_temp_table_paths: ContextVar[list[str]] = ContextVar("written")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="patronscope-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint root."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_root(spark)}/patronscope-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch path if none was given."""
    return str(output_dir) if output_dir else new_scratch_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary table and read it back, to avoid recomputing it on reuse.

    Unlike caching, this needs no ``unpersist``. It also gives downstream plans column pruning and
    accurate size statistics, which Spark uses to choose broadcast joins. The table is deleted when
    the enclosing ``temporary_intermediates`` block exits, or otherwise when the application ends.
    """
    with _temp_table_path(df.sparkSession) as path:
        return write_table(df, path)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    with _temp_table_path(spark) as path, temporary_intermediates(spark):
        return write_table(build_df(), path)


@contextmanager
def _temp_table_path(spark: SparkSession) -> Iterator[str]:
    path = new_scratch_path(spark, "table")
    try:
        yield path
    finally:
        if (cleanup_paths := _temp_table_paths.get(None)) is None:
            files.remove_at_exit(spark, path)
        else:
            cleanup_paths.append(path)


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that were materialized within this context.

    DataFrames built inside the block may depend on those tables, so write results before exiting.
    """
    paths: list[str] = []
    token = _temp_table_paths.set(paths)
    try:
        yield
    finally:
        _temp_table_paths.reset(token)
        for path in paths:
            files.remove(spark, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to truncate lineage, keeping partitions and row order."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()
