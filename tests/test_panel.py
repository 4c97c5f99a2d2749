from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from patronscope.jobs.exploration import exploration_job
from patronscope.operators.categories import top_values
from patronscope.plans.panel import WEIGHT, exploration_panel, join_snapshot_tables
from patronscope.sources.inputs import read_inputs
from patronscope.sources.outputs import read_csv_export
from patronscope.sources.schemas import ACTIVITY, DEMOGRAPHICS, HOLDINGS
from tests.made_up import FEBRUARY, JANUARY, make_inputs, write_tables
from tests.support import physical_plan, rows, settings


def test_seniority_is_per_customer_without_shuffling_rows_with_entry_date(spark):
    old, new = date(2017, 12, 31), date(2018, 1, 1)
    entry_dates = {
        1: (new, new),
        2: (new, old),
        3: (None, new),
        4: (old, None),
        5: (None, None),
    }
    snapshots = [
        {"pk_cid": customer, "pk_partition": month, "entry_date": entry_date}
        for customer, customer_dates in entry_dates.items()
        for month, entry_date in zip((JANUARY, FEBRUARY), customer_dates, strict=True)
    ]
    inputs = make_inputs(
        spark, dict.fromkeys([ACTIVITY, DEMOGRAPHICS, HOLDINGS], snapshots)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        panel = exploration_panel(inputs)
        plan = physical_plan(panel.filter("entry_date IS NOT NULL"))
    expected = [(1, "New"), (2, "Old"), (3, "New"), (4, "Old"), (5, "Old")]
    assert rows(panel, "pk_cid", "customer_seniority") == sorted(2 * expected)
    assert "hashpartitioning(pk_cid" not in plan


@pytest.mark.usefixtures("many_partitions")
def test_customer_snapshots_are_colocated_in_one_file(spark, small_dir):
    joined = join_snapshot_tables(read_inputs(spark, small_dir))
    customer_files = joined.select("pk_cid", F.input_file_name()).distinct()
    assert customer_files.count() == joined.select("pk_cid").distinct().count()


def test_exploration_job_fits_cleaning_once_weighted_by_duplicate_count(
    spark, tmp_path, monkeypatch
):
    defaults = {"age": 30, "region_code": 28.0, "gender": "V", "salary": 10.0}
    demographics = [
        *[{"pk_cid": 1, **defaults}] * 4,
        {"pk_cid": 2, **defaults, "gender": "H", "salary": 40.0},
        {"pk_cid": 3, **defaults, "gender": "H", "salary": 40.0},
        {"pk_cid": 4, "age": 30},
        {"pk_cid": None, **defaults, "salary": 1000.0},
    ]
    key_rows = [{"pk_cid": customer} for customer in (1, 2, 3, 4, None)]
    tables = {ACTIVITY: key_rows, DEMOGRAPHICS: demographics, HOLDINGS: key_rows}
    input_dir = write_tables(tmp_path / "input", tables)
    expected = exploration_panel(read_inputs(spark, input_dir))

    top_values_spy = Mock(wraps=top_values)
    monkeypatch.setattr("patronscope.plans.panel.top_values", top_values_spy)
    counts = dict(rows(exploration_job(spark, input_dir, str(tmp_path))))
    assert [call.args[2] for call in top_values_spy.call_args_list] == [WEIGHT]
    assert (len(counts), counts["exploration_panel"], counts["entries_by_date"]) == (
        17,
        7,
        0,
    )

    export = read_csv_export(
        spark, f"{tmp_path}/exploration/exploration_panel", expected.schema
    )
    assert rows(export.filter("pk_cid = 4"), "gender", "salary_imp") == [("V", 20.0)]
    assert rows(export, "demographics_row", "salary_imp", "customer_seniority") == rows(
        expected, "demographics_row", "salary_imp", "customer_seniority"
    )
