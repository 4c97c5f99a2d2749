"""Test that streams match their batch queries regardless of arrival order, batching or restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from patronscope.jobs.ingest_sql import LINE_VERDICTS
from patronscope.sources.schemas import (
    ACTIVITY,
    DEMOGRAPHICS,
    EXPORT_LINES,
    HOLDINGS,
    INPUT_TABLES,
    SALES,
)
from patronscope.sources.scratch import materialize
from patronscope.sources.stores import VersionedTable
from patronscope.streaming import final_tables_sql, holdings, sales, snapshots
from tests.made_up import FEBRUARY, JANUARY, to_arrow
from tests.support import assert_same_rows, rows, run_sql

STREAMS = {
    snapshots.stream_ingest_activity: (
        [EXPORT_LINES],
        final_tables_sql.ACCEPTED_ACTIVITY_LINES,
    ),
    snapshots.stream_snapshot_join: (
        [ACTIVITY, DEMOGRAPHICS],
        final_tables_sql.SNAPSHOT_PAIRS,
    ),
    sales.stream_monthly_sales: ([SALES], final_tables_sql.PRODUCT_MONTH_TOTALS),
    sales.stream_sales_features: ([SALES], final_tables_sql.SALES_FEATURES),
    holdings.stream_holding_states: ([HOLDINGS], final_tables_sql.HOLDING_STATES),
}
parametrize_streams = pytest.mark.parametrize(
    "stream", STREAMS, ids=lambda stream: stream.__name__
)


class LandingZone:
    """An input directory where each streamed table arrives as three files in random row order."""

    def __init__(self, source: str, landing_dir: Path, streamed_tables):
        self.folder, self.waiting = str(landing_dir), {}
        rng = np.random.default_rng(0)
        for table in (*INPUT_TABLES, EXPORT_LINES):
            arrow_table = pq.read_table(f"{source}/{table.name}.parquet")
            table_dir = landing_dir / f"{table.name}.parquet"
            table_dir.mkdir(parents=True)
            if table in streamed_tables:
                index_splits = np.array_split(rng.permutation(arrow_table.num_rows), 3)
                self.waiting[table_dir] = [
                    arrow_table.take(indices) for indices in index_splits
                ]
            else:
                pq.write_table(arrow_table, table_dir / "all.parquet")

    def deliver(self, part_index: int) -> None:
        for table_dir, parts in self.waiting.items():
            pq.write_table(parts[part_index], table_dir / f"{part_index}.parquet")


@parametrize_streams
def test_single_micro_batch_matches_batch_query(spark, small_dir, empty_dir, stream):
    for input_dir in (small_dir, empty_dir):
        assert_same_rows(
            stream(spark, input_dir), run_sql(STREAMS[stream][1], input_dir)
        )


@parametrize_streams
def test_stream_is_exactly_once_across_failures_before_and_after_commit(
    spark, odd_dir, tmp_path, monkeypatch, stream
):
    tables, batch_sql = STREAMS[stream]
    landing = LandingZone(odd_dir, tmp_path / "input", tables)
    output_dir = str(tmp_path / "output")
    original_commit = VersionedTable._commit

    def fail_before_commit(table, version):
        raise InterruptedError

    def fail_after_second_commit(table, version):
        original_commit(table, version)
        if version == 1:
            raise InterruptedError

    assert stream(spark, landing.folder, output_dir).isEmpty()
    for part_index, failing_commit in enumerate(
        [fail_before_commit, fail_after_second_commit]
    ):
        landing.deliver(part_index)
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(VersionedTable, "_commit", failing_commit)
            stream(spark, landing.folder, output_dir, files_per_batch=1)
    landing.deliver(2)
    result = stream(spark, landing.folder, output_dir, files_per_batch=1)
    assert_same_rows(result, run_sql(batch_sql, odd_dir))


def test_snapshot_join_looks_up_only_keys_in_existing_partitions(
    spark, tmp_path, monkeypatch
):
    lookup_keys = []

    def materialize_spy(keys):
        lookup_keys.extend(rows(keys))
        return materialize(keys)

    def deliver_and_join(name, activity_keys, demographics_keys):
        for table, keys in (
            (ACTIVITY, activity_keys),
            (DEMOGRAPHICS, demographics_keys),
        ):
            table_dir = tmp_path / f"{table.name}.parquet"
            table_dir.mkdir(exist_ok=True)
            records = [
                {"pk_cid": customer_id, "pk_partition": month}
                for customer_id, month in keys
            ]
            pq.write_table(to_arrow(table, records), table_dir / f"{name}.parquet")
        joined = snapshots.stream_snapshot_join(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return rows(joined, "pk_cid", "pk_partition")

    monkeypatch.setattr(snapshots, "materialize", materialize_spy)
    null_keys = [(None, JANUARY), (1, None)]
    assert deliver_and_join("first", [(1, JANUARY), (1, JANUARY), *null_keys], []) == []
    assert lookup_keys == []

    matches = deliver_and_join(
        "second", [(2, FEBRUARY)], [(1, JANUARY), (2, FEBRUARY), *null_keys]
    )
    assert matches == [(1, JANUARY), (1, JANUARY), (2, FEBRUARY)]
    assert lookup_keys == [(None, JANUARY), (1, JANUARY)]


def test_rejected_activity_lines_are_quarantined_once(spark, odd_dir, tmp_path):
    snapshots.stream_ingest_activity(spark, odd_dir, str(tmp_path))
    quarantine = VersionedTable(spark, f"{tmp_path}/streams/activity/quarantine").read()
    sql = f"FROM ({LINE_VERDICTS}) WHERE feed = 'customer_activity' AND verdict <> 'ok'"
    assert_same_rows(quarantine.drop("line_text"), run_sql(sql, odd_dir))
