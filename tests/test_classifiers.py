from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from patronscope.ml.classifiers import (
    BoostedTrees,
    DecisionTree,
    Logistic,
    RandomForest,
    TrainingSet,
    fit_classifier,
    load_model,
    save_model,
    score_rows,
    staged_margins,
)
from patronscope.operators.sampling import assign_folds
from tests.support import assert_same_rows, pairwise_auc, physical_plan, rows, to_pandas

FEATURES = ["x", "y", "noise"]
SMALL_BOOSTER = BoostedTrees(n_trees=4, max_depth=3)
CLASSIFIERS = [
    DecisionTree(),
    RandomForest(n_trees=10, max_depth=5),
    Logistic(),
    SMALL_BOOSTER,
]


@pytest.fixture(scope="module")
def planted(spark):
    """Return imbalanced synthetic data whose label log-odds increase with ``x`` and ``y``."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.random((3000, 3)) * [1, 40, 1], columns=FEATURES)
    odds = np.exp(7 * pdf["x"] + pdf["y"] / 10 - 8)
    pdf["label"] = (rng.random(3000) < odds / (1 + odds)).astype("int32")
    return spark.createDataFrame(pa.Table.from_pandas(pdf.reset_index(names="id")))


@pytest.fixture(scope="module")
def training(planted):
    return TrainingSet.prepare(planted.where("id < 2000"), FEATURES, ["id"])


@pytest.mark.parametrize(
    "family", CLASSIFIERS, ids=lambda family: type(family).__name__
)
def test_classifier_learns_and_scores_identically_after_reload(
    family, planted, training, tmp_path
):
    model = fit_classifier(family, training)
    holdout_df = planted.where("id >= 2000")
    scored_pdf = to_pandas(score_rows(model, holdout_df))
    assert scored_pdf["score"].between(0, 1).all()
    assert pairwise_auc(scored_pdf["label"], scored_pdf["score"]) > 0.85
    assert scored_pdf.sort_values("margin")["score"].is_monotonic_increasing

    save_model(model, str(tmp_path / "model"))
    loaded_model = load_model(str(tmp_path / "model"))
    assert rows(score_rows(loaded_model, holdout_df)) == rows(
        score_rows(model, holdout_df)
    )


def test_tree_scores_by_leaf_positive_rate_without_merging_low_rate_leaves(
    planted, training
):
    model = fit_classifier(DecisionTree(), training)
    leaves = to_pandas(score_rows(model, planted.where("id < 2000"))).groupby("score")[
        "label"
    ]
    np.testing.assert_allclose(leaves.mean(), leaves.mean().index)
    assert leaves.size().min() >= 100 and (leaves.mean() < 0.5).sum() > 5


def test_logistic_regression_converges_to_regularized_optimum(planted, training):
    model = fit_classifier(Logistic(), training)
    scored_pdf = to_pandas(score_rows(model, planted.where("id < 2000")))
    x = np.column_stack([scored_pdf[FEATURES], np.ones(2000)])
    penalty = np.diag([1, 1, 1, 0])
    weights = np.zeros(4)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - scored_pdf["label"]) + penalty @ weights
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, gradient)
    np.testing.assert_allclose(scored_pdf["score"], p, atol=1e-3)


def test_fit_is_independent_of_input_partitioning(planted, training):
    shuffled = TrainingSet.prepare(
        planted.where("id < 2000").repartition(7), FEATURES, ["id"]
    )
    forest = RandomForest(n_trees=5, max_depth=4)
    first_df, second_df = (
        score_rows(fit_classifier(forest, t), planted) for t in (training, shuffled)
    )
    assert rows(first_df) == rows(second_df)


@pytest.mark.parametrize(
    ("kept", "score"), [("label = 1", 1), ("label = 0", 0), ("false", 0)]
)
def test_score_is_constant_for_single_class_or_empty_training_set(
    planted, kept, score, tmp_path
):
    training_set = TrainingSet.prepare(planted.where(kept), FEATURES, ["id"])
    model = fit_classifier(SMALL_BOOSTER, training_set)
    save_model(model, str(tmp_path / "model"))
    scored_df = score_rows(load_model(str(tmp_path / "model")), planted)
    assert rows(scored_df.select("score").distinct()) == [(score,)]
    assert staged_margins(model, planted, ["id"], 4).count() == 4 * 3000


def test_staged_margins_match_models_with_fewer_trees(planted, training):
    staged_df = staged_margins(
        fit_classifier(SMALL_BOOSTER, training), planted, ["id"], 4
    )
    for n_trees in (2, 4):
        reference_model = fit_classifier(
            replace(SMALL_BOOSTER, n_trees=n_trees), training
        )
        expected_df = score_rows(reference_model, planted).selectExpr(
            "id", "margin AS score"
        )
        assert_same_rows(
            staged_df.where(f"round_no = {n_trees}").drop("round_no"), expected_df
        )


def test_staged_margins_avoid_per_tree_array_copies(planted, training):
    staged_df = staged_margins(
        fit_classifier(SMALL_BOOSTER, training), planted, ["id"], 4
    )
    assert "lambdafunction" not in physical_plan(staged_df)
    assert rows(staged_df.groupBy("round_no").count()) == [
        (n, 3000) for n in range(1, 5)
    ]


def test_deep_forest_caches_node_ids_without_changing_scores(training):
    cached_estimator = RandomForest(max_depth=12, n_trees=3).estimator(training.n_rows)
    assert cached_estimator.getCacheNodeIds()
    assert not RandomForest().estimator(training.n_rows).getCacheNodeIds()
    uncached_estimator = cached_estimator.copy({cached_estimator.cacheNodeIds: False})
    forests = [
        estimator.fit(training.rows)
        for estimator in (cached_estimator, uncached_estimator)
    ]
    first_df, second_df = (score_rows(forest, training.rows) for forest in forests)
    assert rows(first_df, "id", "score") == rows(second_df, "id", "score")
