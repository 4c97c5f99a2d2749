"""End-to-end tests for the model queries. Boosting uses few trees to keep the tests fast."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from patronscope.concurrency import map_concurrently
from patronscope.jobs.propensity import FAMILY_ROC_CURVES_PATH, compare_models
from patronscope.ml.classifiers import DecisionTree
from patronscope.plans import models
from patronscope.plans.labels import build_labelled_rows
from patronscope.queries.labels import holdout_split
from patronscope.sources.inputs import Inputs, read_inputs
from patronscope.sources.schemas import HOLDINGS, SALES
from tests.support import QUICK_TRAINING, data_dir, pairwise_auc, rows, to_pandas


def auc(pdf, score_col="score") -> float:
    return pairwise_auc(pdf["label"], pdf[score_col])


def test_leak_free_features_are_independent_of_target_flag_and_sales(spark, small_dir):
    inputs = read_inputs(spark, small_dir)
    overrides = {
        HOLDINGS: inputs.holdings.withColumn("debit_card", 1 - F.col("debit_card")),
        SALES: inputs.sales.union(inputs.sales.withColumn("product_id", F.lit(3819))),
    }
    modified = Inputs(
        lambda table: overrides[table] if table in overrides else inputs.load(table)
    )
    before, after = (
        build_labelled_rows(source, ["debit_card"], leak_free=True)
        .drop("label")
        .distinct()
        for source in (inputs, modified)
    )
    assert rows(before) == rows(after)


def test_random_target_is_predictable_only_with_target_leakage(spark):
    inputs = read_inputs(spark, data_dir("sf0.01"))
    random_holdings = inputs.holdings.withColumn(
        "debit_card", F.pmod(F.hash("pk_cid"), 2)
    )
    randomised = Inputs(
        lambda table: random_holdings if table == HOLDINGS else inputs.load(table)
    )

    def compute_holdout_auc(leak_free: bool) -> float:
        training = replace(QUICK_TRAINING, leak_free=leak_free)
        labelled = build_labelled_rows(randomised, ["debit_card"], leak_free=leak_free)
        split_df = models.mark_training_rows(labelled, training)
        (model,) = models.fit_product_models(
            split_df, ["debit_card"], training
        ).values()
        scored = to_pandas(models.apply_model(model, split_df))
        assert (scored.groupby("pk_cid")["split"].nunique().max() == 1) == leak_free
        return auc(scored.query("split != 'train'"))

    leaky_auc, leak_free_auc = map_concurrently(
        spark, compute_holdout_auc, [False, True]
    )
    assert leaky_auc > 0.7 and leak_free_auc == pytest.approx(0.5, abs=0.06)


def test_model_families_are_compared_on_same_rows(spark, small_dir, tmp_path):
    families = {
        "tree": DecisionTree(min_leaf_rows=10),
        "boosted": QUICK_TRAINING.family,
    }
    result = to_pandas(
        compare_models(spark, small_dir, str(tmp_path), families)
    ).set_index("model")
    curves = to_pandas(spark.read.parquet(f"{tmp_path}/{FAMILY_ROC_CURVES_PATH}"))
    assert (
        set(result.index) == set(families)
        and result.eval("true_pos + false_neg").nunique() == 1
    )
    for name, row in result.iterrows():
        curve = curves[curves["model"] == name].sort_values("point_no")
        errors = row.false_pos + row.false_neg
        assert row.n_test == row.true_pos + row.true_neg + errors
        assert row.accuracy_test == round(1 - errors / row.n_test, 3)
        assert row.f1 == round(2 * row.true_pos / (2 * row.true_pos + errors), 3)
        trapezoid_areas = curve["fpr"].diff() * curve["tpr"].rolling(2).mean()
        assert row.auc == pytest.approx(trapezoid_areas.sum(), abs=0.0005)


def test_boosting_search_uses_production_tree_count():
    assert (
        models.BOOSTING_SEARCH.family.n_trees
        == models.DEFAULT_TRAINING.family.n_trees
        == 65
    )
