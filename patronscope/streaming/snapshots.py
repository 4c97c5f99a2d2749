"""Streaming jobs for the activity and demographics feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.concurrency import run_concurrently
from patronscope.operators.joins import broadcast_if_small
from patronscope.plans.snapshots import is_eligible, join_snapshots
from patronscope.sources import deliveries
from patronscope.sources.inputs import stream_table
from patronscope.sources.schemas import (
    ACTIVITY,
    DEMOGRAPHICS,
    EXPORT_LINES,
    SNAPSHOT_KEY,
)
from patronscope.sources.scratch import materialize, resolve_output_dir
from patronscope.sources.stores import VersionedTable, month_partition_filter, months_of
from patronscope.streaming.running import run_available_now, read_or_empty

MAX_BROADCAST_KEYS = 2_000_000


def stream_ingest_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse incoming activity lines, appending valid rows to a typed table and quarantining the rest.

    Lines are deduplicated within and across micro-batches; the state store holds only their keys.
    """
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/streams/activity"
    lines = stream_table(spark, input_dir, EXPORT_LINES, files_per_batch)
    new_lines = deliveries.filter_feed_lines(lines, ACTIVITY).dropDuplicates(
        deliveries.LINE_KEY
    )
    parsed = deliveries.parse_lines(new_lines, ACTIVITY)
    activity_table = VersionedTable(spark, f"{stream_dir}/rows")
    quarantine_table = VersionedTable(spark, f"{stream_dir}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity_table.append(deliveries.accepted_rows(batch_df), batch_id)
        quarantine_table.append(deliveries.rejected_lines(batch_df), batch_id)

    run_available_now(parsed, stream_dir, write_batch)
    return read_or_empty(activity_table, deliveries.accepted_rows(parsed))


def stream_snapshot_join(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally join activity with eligible demographics, emitting each match exactly once.

    A matching row can arrive arbitrarily late, so a stream-stream join would keep both feeds in its
    state store indefinitely and could not split a hot key. Instead, both are stored as Parquet
    partitioned by month. Each micro-batch reads only the partitions it needs and shuffles only the
    rows that match its join keys.
    """
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/streams/snapshots"
    month_col = "pk_partition"
    activity = stream_table(spark, input_dir, ACTIVITY, files_per_batch)
    demographics = stream_table(spark, input_dir, DEMOGRAPHICS, files_per_batch)
    combined_feeds = activity.withColumn("is_activity", F.lit(True)).unionByName(
        demographics.filter(is_eligible()).withColumn("is_activity", F.lit(False)),
        allowMissingColumns=True,
    )
    activity_table = VersionedTable(spark, f"{stream_dir}/activity", month_col)
    demographics_table = VersionedTable(spark, f"{stream_dir}/demographics", month_col)
    pairs_table = VersionedTable(spark, f"{stream_dir}/pairs")

    def read_matching_rows(
        table: VersionedTable, template_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        stored_df = read_or_empty(table, template_df)
        stored_months = table.months()
        if not stored_months:
            return stored_df
        # Most keys belong to a new month and cannot match any stored row.
        new_df = new_df.filter(month_partition_filter(month_col, stored_months))
        join_keys = materialize(new_df.select(*SNAPSHOT_KEY).distinct())
        stored_df = stored_df.filter(
            month_partition_filter(month_col, months_of(join_keys, month_col))
        )
        return stored_df.join(
            broadcast_if_small(join_keys, MAX_BROADCAST_KEYS), SNAPSHOT_KEY, "left_semi"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_activity = batch_df.filter("is_activity").select(*activity.columns)
        new_demographics = batch_df.filter("NOT is_activity").select(
            *demographics.columns
        )
        stored_activity, stored_demographics = run_concurrently(
            spark,
            lambda: read_matching_rows(activity_table, new_activity, new_demographics),
            lambda: read_matching_rows(
                demographics_table, new_demographics, new_activity
            ),
        )
        joined = join_snapshots(
            new_activity, stored_demographics.unionByName(new_demographics)
        )
        # Write pairs first, so a replayed batch has either written them or not yet stored its inputs.
        pairs_table.append(
            joined.unionByName(join_snapshots(stored_activity, new_demographics)),
            batch_id,
        )
        run_concurrently(
            spark,
            lambda: activity_table.append(new_activity, batch_id),
            lambda: demographics_table.append(new_demographics, batch_id),
        )

    run_available_now(combined_feeds, stream_dir, write_batch)
    return read_or_empty(pairs_table, join_snapshots(activity, demographics))
