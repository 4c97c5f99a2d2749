"""Shared streaming utilities: restartable micro-batch execution and deduplication."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.sources.scratch import temporary_intermediates
from patronscope.sources.small import create_literal_df
from patronscope.sources.stores import VersionedTable

# State never expires, so store it on disk with RocksDB rather than in executor memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = Lock()


@contextmanager
def _default_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    stream_df: DataFrame, stream_dir: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all currently available input with ``write_batch``, checkpointing under ``stream_dir``.

    A restart can replay the last batch with the same ID, so ``write_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch exactly once, even with nothing left to write, to commit the stream's state.
        batch_df.persist()
        try:
            batch_df.count()
            with temporary_intermediates(stream_df.sparkSession):
                write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
    )
    # A streaming query copies the session settings on start, so they can be unset afterwards.
    with _QUERY_START_LOCK, _default_session_settings(
        stream_df.sparkSession, STATE_SETTINGS
    ):
        query = writer.start(checkpointLocation=f"{stream_dir}/checkpoint")
    query.awaitTermination()


def read_or_empty(table: VersionedTable, template_df: DataFrame) -> DataFrame:
    """Read the table, or return an empty DataFrame with ``template_df``'s schema if it doesn't exist."""
    return (
        table.read()
        if table.exists()
        else create_literal_df(table.spark, [], template_df.schema)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation combines them
    before the shuffle, but emits the row in every batch that contains it, so the batch timestamp
    is used to identify the first occurrence.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_in_one_batch"))
        .filter("_in_one_batch")
        .drop("_in_one_batch")
    )
