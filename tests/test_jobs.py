"""End-to-end job tests, covering initial runs and reruns."""

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronscope import cli
from patronscope.jobs import (
    exploration,
    exploration_sql,
    propensity,
    propensity_sql,
    refresh,
    segmentation,
)
from patronscope.jobs.runs import Run
from patronscope.ml.classifiers import BoostedTrees
from patronscope.plans.models import DEFAULT_TRAINING
from patronscope.queries import customers_sql, panel_sql, sales_sql
from patronscope.sources.inputs import read_table
from patronscope.sources.outputs import read_csv_export
from patronscope.sources.schemas import CATALOG, HOLDINGS
from tests import made_up
from tests.kmeans_by_hand import best_sse, load_segmentation_points, squared_distances
from tests.support import QUICK_TRAINING, assert_same_rows, rows, run_sql, to_pandas


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_exploration_reports_match_reference_sql(spark, odd_dir, tmp_path):
    exploration.sales_with_products(spark, odd_dir, str(tmp_path))
    row_counts = dict(rows(exploration.exploration_job(spark, odd_dir, str(tmp_path))))
    queries = vars(panel_sql) | vars(sales_sql) | vars(exploration_sql)
    assert len(row_counts) == 17
    for name, row_count in row_counts.items():
        expected = run_sql(queries[name.upper()], odd_dir)
        output = tmp_path / "exploration" / name
        assert row_count == expected.num_rows
        if name in ("exploration_panel", "sales_with_products"):
            schema = spark.createDataFrame(expected).schema
            assert_same_rows(read_csv_export(spark, str(output), schema), expected)
        else:
            assert_same_rows(spark.read.parquet(str(output)), expected)


def test_sampled_prep_matches_full_prep_on_sampled_inputs(spark, small_dir, tmp_path):
    labelled = propensity.propensity_prep_sampled_job(spark, small_dir, str(tmp_path))
    customers = segmentation.segmentation_prep_sampled_job(
        spark, small_dir, str(tmp_path)
    )
    sample_dir = tmp_path / propensity.LABELLED_SAMPLE_PATH / "inputs"
    read_table(spark, small_dir, CATALOG).write.parquet(
        f"{sample_dir}/product_catalog.parquet"
    )
    assert_same_rows(labelled, run_sql(propensity_sql.LABELLED_ROWS, str(sample_dir)))
    assert_same_rows(
        customers, run_sql(customers_sql.SEGMENTATION_FEATURES, str(sample_dir))
    )
    sampled, full = (
        run_sql(customers_sql.SNAPSHOT_PAIRS, d) for d in (str(sample_dir), small_dir)
    )
    assert sampled.num_rows > 0.07 * full.num_rows
    assert not (tmp_path / propensity.LABELLED_PATH).exists()


def test_segmentation_reuses_prepared_tables_and_converges_to_low_sse(
    spark, odd_dir, tmp_path
):
    segmentation.segmentation_prep_job(spark, odd_dir, str(tmp_path))
    prepared_files = list_data_files(tmp_path)
    result = segmentation.segmentation_job(spark, odd_dir, str(tmp_path))
    assert prepared_files < list_data_files(tmp_path)

    points = load_segmentation_points(odd_dir)
    cluster = to_pandas(result).set_index("pk_cid")["cluster"][points.index]
    sizes = list(np.bincount(cluster))
    assert len(sizes) == 4 and sizes == sorted(sizes, reverse=True)
    distances = squared_distances(
        points.to_numpy(), points.groupby(cluster).mean().to_numpy()
    )
    assert (distances.argmin(axis=1) == cluster).all()
    assert distances.min(axis=1).sum() < 1.1 * best_sse(points.to_numpy(), 4)

    summary = spark.read.parquet(f"{tmp_path}/{segmentation.SUMMARY_PATH}")
    assert rows(summary, "cluster", "n_customers") == list(enumerate(sizes))
    for job in (segmentation.segment_assignment_job, segmentation.segment_update_job):
        reassigned = job(spark, odd_dir, str(tmp_path))
        assert rows(reassigned, "pk_cid", "cluster") == rows(
            result, "pk_cid", "cluster"
        )


def test_prospects_forecast_and_scoring_reuse_saved_models(spark, small_dir, tmp_path):
    job_args = (spark, small_dir, str(tmp_path))
    prospects = propensity.propensity_job(*job_args, QUICK_TRAINING).toArrow()
    model_files = list_data_files(tmp_path / propensity.MODELS_PATH)
    assert prospects.num_rows > 0

    scores = propensity.saved_model_scoring(*job_args, QUICK_TRAINING)
    non_holders = scores.where("label = 0")
    mean_scores = non_holders.groupBy("product", "pk_cid").agg(
        F.avg("score").alias("propensity")
    )
    assert_same_rows(prospects, mean_scores.where("propensity > 0.8"))
    assert scores.where("predicted != int(score >= 0.5)").isEmpty()

    expanded_prospects = propensity.propensity_job(
        *job_args, QUICK_TRAINING, cut=0.3
    ).toArrow()
    assert_same_rows(expanded_prospects, mean_scores.where("propensity > 0.3"))
    assert expanded_prospects.num_rows > prospects.num_rows

    forecast = propensity.profit_forecast_job(*job_args, QUICK_TRAINING)
    assert (
        sum(n for _, n in rows(forecast, "product", "n_future_customers"))
        == prospects.num_rows
    )
    assert list_data_files(tmp_path / propensity.MODELS_PATH) == model_files
    auc = spark.read.parquet(f"{tmp_path}/{propensity.EVALUATION_PATH}/auc")
    assert auc.where("train_auc > 0.9").count() == 3


def test_interrupted_refresh_resumes_and_matches_uninterrupted_run(
    spark, small_dir, tmp_path, monkeypatch
):
    uninterrupted = refresh.full_refresh_job(spark, small_dir, None, QUICK_TRAINING)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(propensity, "export_csv", Mock(side_effect=InterruptedError))
        refresh.full_refresh_job(spark, small_dir, str(tmp_path), QUICK_TRAINING)
    partial_files = list_data_files(tmp_path / propensity.PROSPECTS_PATH)
    completed_files = list_data_files(tmp_path / "segmentation") | list_data_files(
        tmp_path / propensity.MODELS_PATH
    )

    resumed = refresh.full_refresh_job(spark, small_dir, str(tmp_path), QUICK_TRAINING)
    assert rows(resumed) == rows(uninterrupted)
    assert completed_files < list_data_files(tmp_path)
    assert partial_files and partial_files.isdisjoint(list_data_files(tmp_path))

    campaign = refresh.campaign_reports_job(
        spark, small_dir, str(tmp_path), QUICK_TRAINING
    )
    expected = resumed.groupBy("cluster").agg(
        F.count("*"), F.count("debit_card_propensity")
    )
    debit_card = campaign.where("product = 'debit_card'")
    assert rows(debit_card, "cluster", "n_customers", "n_prospects") == rows(expected)


def test_refresh_returns_no_rows_for_empty_inputs(spark, empty_dir):
    assert refresh.full_refresh_job(spark, empty_dir).isEmpty()


def test_refresh_fails_before_writing_when_column_is_missing(spark, tmp_path):
    input_dir = made_up.write_tables(
        tmp_path / "inputs", made_up.make_null_customer_tables()
    )
    path = f"{input_dir}/customer_demographics.parquet"
    pq.write_table(pq.read_table(path).drop_columns("salary"), path)
    with pytest.raises(ValueError, match="customer_demographics.salary"):
        refresh.full_refresh_job(spark, input_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_stage_reruns_when_inputs_or_settings_change(spark, tmp_path):
    calls = []

    def stage(run, setting):
        calls.append(setting)

    for tables, setting in [
        ({}, 1),
        (None, 1),
        (None, 2),
        (made_up.make_null_customer_tables(), 2),
    ]:
        if tables is not None:
            made_up.write_tables(tmp_path / "inputs", tables)
        Run(spark, str(tmp_path / "inputs"), str(tmp_path / "output")).resume(
            stage, setting
        )
    assert calls == [1, 2, 2]


def test_cli_options_override_job_defaults(spark, monkeypatch):
    calls = []

    def job(spark, input_dir, output_dir, training=DEFAULT_TRAINING, cut=0.8):
        """Record the settings passed by the CLI."""
        calls.append((training, cut))

    monkeypatch.setitem(cli.JOBS, "job", job)
    options = "--cut .6 --model max_depth=6 --keep segment=3 --new-from 2019-01-01 --leak-free"
    cli.main(["job", "in", "out", *options.split()])
    ((training, threshold),) = calls
    assert (threshold, training.leak_free, training.family) == (
        0.6,
        True,
        BoostedTrees(max_depth=6),
    )
    assert (
        training.profile.pooling["segment"].keep,
        training.profile.new_from.year,
    ) == (3, 2019)


def test_cli_rejects_option_unsupported_by_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["exploration_job", "in", "out", "-k", "3"])
    assert "has no setting for k" in capsys.readouterr().err


def test_cli_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in [*cli.JOBS, *cli.QUERIES])
