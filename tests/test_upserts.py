"""Test upserts across consecutive deliveries. All deliveries are synthetic."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.jobs import upserts
from patronscope.operators import joins
from patronscope.plans.snapshots import snapshot_spells
from patronscope.sources import deliveries
from patronscope.sources.delivery_store import DeliveryStore
from patronscope.sources.inputs import Inputs, read_table
from patronscope.sources.schemas import (
    ACTIVITY,
    DEMOGRAPHICS,
    HOLDINGS,
    INPUT_TABLES,
    SALES,
)
from patronscope.sources.stores import TableGroup
from tests import made_up
from tests.support import assert_same_rows, physical_plan, rows, table

THREE_PRODUCT_FLAGS = ",".join(["1"] * 3 + ["0"] * 12)


def write_delivery(delivery_dir: Path, **files: list[str]) -> str:
    delivery_dir.mkdir()
    for name, lines in files.items():
        (delivery_dir / f"{name}.csv").write_text("\n".join(["header", *lines]))
    return str(delivery_dir)


@pytest.mark.parametrize(
    ("job", "without_changes"),
    [
        (upserts.demographics_upsert, {"outcome": "kept"}),
        (upserts.sales_upsert, {"outcome": "kept", "previous_margin": None}),
        (upserts.holdings_month_store, {"rows_removed": 0, "rows_added": 0}),
        (upserts.incremental_holding_features, {}),
    ],
)
def test_applying_delivery_is_idempotent(
    spark, odd_dir, tmp_path, job, without_changes
):
    first = rows(job(spark, odd_dir, str(tmp_path)).drop(*without_changes))
    second = job(spark, odd_dir, str(tmp_path))
    assert rows(second.drop(*without_changes)) == first
    assert all(
        row.asDict().items() >= without_changes.items() for row in second.collect()
    )


def test_replayed_file_does_not_overwrite_newer_data_and_rejects_accumulate(
    spark, tmp_path
):
    old = ["0,1,1,2019-01-01,5,10", "broken"]
    new = ["0,1,1,2019-01-01,5,20", "also broken"]
    input_dirs = [
        made_up.write_tables(tmp_path / "history", {}),
        write_delivery(tmp_path / "first", sales=old),
        write_delivery(tmp_path / "second", sales=new),
        write_delivery(
            tmp_path / "third", sales=old, sales_2=["0,2,1,2019-02-01,5,30"]
        ),
    ]
    for input_dir in input_dirs:
        ledger = upserts.sales_upsert(spark, input_dir, str(tmp_path))
    assert rows(ledger, "net_margin", "outcome") == [(20.0, "kept"), (30.0, "inserted")]
    quarantine = DeliveryStore(spark, f"{tmp_path}/stores/{SALES.name}").quarantine(
        SALES
    )
    assert rows(quarantine.read(), "line_text") == [("also broken",), ("broken",)]


def test_future_date_does_not_block_new_months_and_months_are_counted_once(
    spark, tmp_path
):
    def write_holdings_delivery(name: str, *snapshot_dates: str) -> str:
        lines = [
            f"0,1,{snapshot_date},{THREE_PRODUCT_FLAGS}"
            for snapshot_date in snapshot_dates
        ]
        return write_delivery(tmp_path / name, customer_products=lines)

    input_dirs = [
        made_up.write_tables(tmp_path / "history", {HOLDINGS: [{"loans": 1}]}),
        write_holdings_delivery("first", "2019-02-28", "2091-08-28"),
        write_holdings_delivery("second", "2019-01-28", "2019-02-28", "2019-03-28"),
    ]
    for input_dir in input_dirs:
        features = upserts.incremental_holding_features(spark, input_dir, str(tmp_path))
    assert rows(features) == [(1, 2.5, 1.0, 3, 1, 4, 1)]
    skipped = TableGroup(
        spark, f"{tmp_path}/{upserts.HOLDING_FEATURE_STORE_PATH}"
    ).table("left_out")
    assert rows(skipped.read()) == [
        (1, date(2019, 1, 28), 1),
        (1, date(2019, 2, 28), 1),
    ]


def test_interrupted_refresh_leaves_all_tables_unchanged(spark, tmp_path, monkeypatch):
    def count_stored_rows() -> list[int]:
        inputs = DeliveryStore(spark, f"{tmp_path}/{upserts.INPUT_STORE_PATH}").inputs()
        return [inputs.load(table).count() for table in INPUT_TABLES]

    def write_customer_delivery(customer_id: int) -> str:
        return write_delivery(
            tmp_path / str(customer_id),
            customer_activity=[f"0,{customer_id},2019-01-28,,,,"],
            customer_demographics=[f"0,{customer_id},2019-01-28,ES,,,,N,"],
            customer_products=[f"0,{customer_id},2019-01-28,{THREE_PRODUCT_FLAGS}"] * 2,
            product_catalog=[f"0,{customer_id},fund"],
            product_sales=[f"0,{customer_id},{customer_id},2019-01-01,{customer_id},9"],
        )

    upserts.delivery_refresh_job(
        spark, made_up.write_tables(tmp_path / "empty", {}), str(tmp_path)
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(TableGroup, "_commit", Mock(side_effect=InterruptedError))
        upserts.delivery_refresh_job(spark, write_customer_delivery(1), str(tmp_path))
    assert count_stored_rows() == [0] * 5

    customers = upserts.delivery_refresh_job(
        spark, write_customer_delivery(2), str(tmp_path)
    )
    assert count_stored_rows() == [1, 1, 2, 1, 1]
    assert rows(customers, "pk_cid", "t_net_margin", "n_delivered") == [(2, 9.0, 5)]


def test_snapshot_spells_skips_reaggregation_for_stored_snapshots(
    spark, odd_dir, tmp_path, monkeypatch
):
    def add_duplicates_and_null_keys(df: DataFrame) -> DataFrame:
        return df.union(df).union(df.withColumn("pk_cid", F.lit(None).cast("bigint")))

    history = Inputs(
        lambda feed: add_duplicates_and_null_keys(read_table(spark, odd_dir, feed))
    )
    store = DeliveryStore(spark, str(tmp_path))
    store.create(history, [ACTIVITY, DEMOGRAPHICS])
    expected = snapshot_spells(store.inputs())

    find_hot_keys_spy = Mock(wraps=joins._find_hot_keys)
    monkeypatch.setattr(joins, "_find_hot_keys", find_hot_keys_spy)
    spells = snapshot_spells(store.inputs(), unique_keys=True)
    assert list(find_hot_keys_spy.call_args.args[0]) == ["demographics"]
    assert physical_plan(spells).count("HashAggregate") == 2
    assert_same_rows(spells, expected)


def test_lines_are_joined_to_files_only_when_a_file_was_already_ingested(
    spark, tmp_path
):
    store = DeliveryStore(spark, str(tmp_path))

    def ingest_files(*file_names: str | None) -> tuple[list[tuple], bool]:
        data = [(name, 2, SALES.name, "0,1,1,2019-01-01,5,10") for name in file_names]
        lines = table(
            spark,
            "file_name string, line_no long, feed string, line_text string",
            *data,
        )
        with store.change():
            ingested = store.take(SALES, deliveries.parse_feed(lines, SALES))
        return rows(ingested, "file_name"), "Join" in physical_plan(ingested)

    assert ingest_files("a", "a", None) == ([("a",)], False)
    assert ingest_files("b") == ([("b",)], False)
    assert ingest_files("a", "c", None) == ([("c",)], True)
