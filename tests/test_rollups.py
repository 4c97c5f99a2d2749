"""Tests that scoring reuses saved rollups only when they were built from the same inputs."""

from datetime import date

from patronscope.jobs import refresh, rollups
from patronscope.jobs.propensity import saved_model_scoring
from patronscope.jobs.rollups import (
    load_or_compute_rollups,
    roll_up_inputs,
    ensure_saved_rollups,
)
from patronscope.jobs.runs import Run
from patronscope.plans.features import ROLLUP_PLANS, build_rollups
from patronscope.plans.holdings import (
    holding_features,
    label_states,
    explode_product_labels,
)
from patronscope.plans.labels import LABELLED_PRODUCTS, build_product_views
from patronscope.plans.segment_reports import segment_product_holding
from patronscope.plans.snapshots import snapshot_spells
from patronscope.sources.inputs import read_inputs
from tests.support import QUICK_TRAINING, rows


def test_training_and_scoring_join_the_snapshots_once(
    spark, small_dir, tmp_path, monkeypatch
):
    calls = []

    def snapshot_spells_spy(inputs):
        calls.append(inputs)
        return snapshot_spells(inputs)

    monkeypatch.setitem(ROLLUP_PLANS, "spells", snapshot_spells_spy)
    assert not saved_model_scoring(
        spark, small_dir, str(tmp_path), QUICK_TRAINING
    ).isEmpty()
    assert len(calls) == 1


def test_rollups_from_different_inputs_are_not_reused_or_overwritten(
    spark, small_dir, tmp_path
):
    cutoff_run = Run(spark, small_dir, str(tmp_path), before=date(2019, 1, 1))
    full_run = Run(spark, small_dir, str(tmp_path))
    saved = rows(ensure_saved_rollups(cutoff_run).spells)
    assert (
        rows(load_or_compute_rollups(full_run).spells)
        == rows(snapshot_spells(full_run.inputs))
        != saved
    )
    assert cutoff_run.is_up_to_date(roll_up_inputs)


def test_features_and_labels_share_one_holdings_scan(spark, odd_dir):
    inputs = read_inputs(spark, odd_dir)
    (view,) = build_product_views(
        inputs, build_rollups(inputs), LABELLED_PRODUCTS
    ).values()
    scanned_files = {*view.states.inputFiles(), *view.rollups.holdings.inputFiles()}
    assert scanned_files.isdisjoint(inputs.holdings.inputFiles())
    assert rows(view.rollups.holdings) == rows(holding_features(inputs.holdings))
    states = label_states(inputs.holdings, LABELLED_PRODUCTS)
    assert rows(explode_product_labels(view.states)) == rows(
        explode_product_labels(states)
    )


def test_completed_stage_reruns_when_table_is_missing(
    spark, small_dir, tmp_path, monkeypatch
):
    run = Run(spark, small_dir, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(rollups, "write_table", lambda table, path: table)
        run.execute(roll_up_inputs)
    for result in (load_or_compute_rollups(run), ensure_saved_rollups(run)):
        assert rows(result.states.groupBy().sum("n_rows")) == [
            (run.inputs.holdings.count(),)
        ]


def test_holding_report_reuses_saved_states(spark, small_dir, tmp_path, monkeypatch):
    call_args = []

    def holding_report_spy(segmented, holdings):
        call_args.extend([segmented, holdings])
        return segment_product_holding(segmented, holdings)

    monkeypatch.setattr(refresh, "segment_product_holding", holding_report_spy)
    refresh.campaign_reports_job(spark, small_dir, str(tmp_path), QUICK_TRAINING)
    (segmented, states), holdings = call_args, read_inputs(spark, small_dir).holdings
    assert set(states.inputFiles()).isdisjoint(holdings.inputFiles())
    report = spark.read.parquet(
        f"{tmp_path}/{refresh.CAMPAIGN_PATH}/segment_product_holding"
    )
    assert rows(report) == rows(segment_product_holding(segmented, holdings))
