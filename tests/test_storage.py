import math
from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from patronscope.concurrency import map_concurrently, run_concurrently
from patronscope.sources import files, scratch
from patronscope.sources.outputs import export_csv
from patronscope.sources.small import collect_at_most
from patronscope.sources.stores import VersionedTable, months_of
from tests.made_up import FEBRUARY, JANUARY, MARCH
from tests.support import rows, settings, table

LEDGER_SCHEMA = "id int, month date, amount int"


def test_csv_export_round_trips(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "#x",
        "NA",
        "null",
        "\t",
    ]
    texts += ["a\nb", "a\r\nb", "a\r", "\n", "café", "x" * 30_000]
    numbers = [0.1 + 0.2, 1e-300, math.inf, None]
    values = [
        (text, n, numbers[n % 4], date(2019, 1, n + 1), text)
        for n, text in enumerate(texts)
    ]
    df = table(spark, "first string, n long, x double, day date, last string", *values)
    assert rows(export_csv(df, str(tmp_path / "export"))) == rows(df)


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than 3 ids"):
        collect_at_most(spark.range(4), 3, "ids")


def test_concurrent_jobs_inherit_job_description(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly")
    try:
        descriptions = map_concurrently(
            spark, sc.getLocalProperty, ["spark.job.description"] * 3
        )
    finally:
        sc.setJobDescription(None)
    assert descriptions == ["nightly"] * 3


def test_intermediates_use_checkpoint_root_and_cleanup_is_scoped(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.temporary_intermediates(spark):
        (temp_file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
        assert files.exists(spark, temp_file)
    assert scratch.get_checkpoint_root(spark).removeprefix("file:") in temp_file
    assert not files.exists(spark, temp_file)
    assert existing_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(mock_spark)


@pytest.fixture
def ledger(spark, tmp_path):
    history = table(
        spark, LEDGER_SCHEMA, (1, JANUARY, 10), (2, FEBRUARY, 20), (3, FEBRUARY, 30)
    )
    store = VersionedTable(spark, str(tmp_path / "ledger"), "month")
    store.replace(history)
    return store


def test_replace_keys_moves_key_between_partitions_without_rewriting_others(
    spark, ledger
):
    february_files = [
        path for path in ledger.read().inputFiles() if str(FEBRUARY) in path
    ]
    replaced = ledger.replace_keys(
        table(spark, LEDGER_SCHEMA, (1, MARCH, None)), ["id"]
    )
    assert rows(replaced) == [(1, JANUARY, 10)]
    assert rows(ledger.read()) == [
        (1, MARCH, None),
        (2, FEBRUARY, 20),
        (3, FEBRUARY, 30),
    ]
    assert set(february_files) < set(ledger.read().inputFiles())


def test_replace_keys_handles_partition_with_two_digit_year(spark, ledger):
    for amount in (40, 41):
        ledger.replace_keys(
            table(spark, LEDGER_SCHEMA, (4, date(19, 7, 28), amount)), ["id"]
        )
    assert rows(ledger.read().filter("id = 4")) == [(4, date(19, 7, 28), 41)]


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, ledger, monkeypatch
):
    before = rows(ledger.read())
    updates = table(spark, LEDGER_SCHEMA, (2, FEBRUARY, 21))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(ledger, "_commit", Mock(side_effect=InterruptedError))
        ledger.replace_keys(updates.withColumn("month", F.lit(MARCH)), ["id"])
    assert Path(ledger.path, "version=1").exists() and rows(ledger.read()) == before

    ledger.replace_keys(updates, ["id"])
    assert rows(ledger.read(), "id", "amount") == [(1, 10), (2, 21), (3, 30)]


def test_replayed_batch_is_written_once(spark, tmp_path):
    first, second = (
        table(spark, LEDGER_SCHEMA, (1, JANUARY, amount)) for amount in (10, 11)
    )
    log, current = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("log", "current")
    )
    assert not log.exists()
    for batch, batch_id in [(first, 0), (second, 1), (second, 1)]:
        log.append(batch, batch_id)
        current.upsert(batch, ["id"], batch_id)
    assert rows(log.read(), "amount") == [(10,), (11,)]
    assert rows(current.read()) == [(1, JANUARY, 11)]


def test_compaction_limits_directories_read_after_many_batches(spark, tmp_path):
    log = VersionedTable(spark, str(tmp_path / "log"), "month")
    current = VersionedTable(spark, str(tmp_path / "current"))
    for i in range(50):
        batch = table(spark, LEDGER_SCHEMA, (i % 20, JANUARY, i))
        run_concurrently(
            spark, partial(log.append, batch), partial(current.upsert, batch, ["id"])
        )
    for store, amounts in [(log, range(50)), (current, range(30, 50))]:
        df = VersionedTable(spark, store.path).read()
        assert rows(df, "amount") == [(amount,) for amount in amounts]
        assert len({Path(path).parent for path in df.inputFiles()}) == 5
        assert len(store.superseded_folders()) == 45


def test_many_tasks_write_one_file_per_small_partition(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path), "month")
    history = spark.range(0, 5000, 1, 200).selectExpr(
        "id", "make_date(2019, id % 3 + 1, 1)"
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200"}
    ):
        store.replace(history.toDF("id", "month"))
    assert len(store.read().inputFiles()) == 3


@pytest.mark.parametrize(("max_keys", "shuffled"), [(1, False), (0, True)])
def test_new_partition_keys_do_not_force_shuffle_of_existing_rows(
    spark, tmp_path, monkeypatch, max_keys, shuffled
):
    ledger = VersionedTable(spark, str(tmp_path), "month")
    ledger.replace(table(spark, LEDGER_SCHEMA, (1, JANUARY, 1), (2, JANUARY, 2)))
    updates = [(1, JANUARY, 9), *((i, MARCH, 0) for i in range(5))]
    monkeypatch.setattr("patronscope.sources.stores.MAX_BROADCAST_KEYS", max_keys)
    monkeypatch.setattr(ledger, "_by_month", Mock(wraps=ledger._by_month))
    removed = ledger.replace_keys(
        table(spark, LEDGER_SCHEMA, *updates), ["id", "month"]
    )
    assert rows(removed) == [(1, JANUARY, 1)]
    assert rows(ledger.read()) == sorted([*updates, (2, JANUARY, 2)])
    assert ((2, JANUARY, 2) in rows(ledger._by_month.call_args.args[0])) == shuffled


def test_partitions_to_rewrite_are_derived_from_distinct_keys(
    spark, ledger, monkeypatch
):
    months_of_spy = Mock(wraps=months_of)
    monkeypatch.setattr("patronscope.sources.stores.months_of", months_of_spy)
    updates = [(1, JANUARY, 11), (1, JANUARY, 12), (None, JANUARY, 13), (4, MARCH, 40)]
    ledger.replace_keys(table(spark, LEDGER_SCHEMA, *updates), ["id", "month"])
    assert rows(months_of_spy.call_args.args[0]) == [(None, JANUARY), (1, JANUARY)]
    assert rows(ledger.read(), "amount") == [(11,), (12,), (13,), (20,), (30,), (40,)]
