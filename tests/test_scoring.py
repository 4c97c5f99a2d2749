"""Tests that scoring minimises feature scans and materialisation, and matches MLlib's scores."""

import pytest
from pyspark.ml.linalg import DenseVector, SparseVector

from patronscope.ml.classifiers import (
    BoostedTrees,
    DecisionTree,
    Logistic,
    RandomForest,
    TrainingSet,
    fit_classifier,
    score_rows,
)
from patronscope.plans import models
from patronscope.plans.labels import ROW_KEY
from tests.support import physical_plan, rows

ONE_HOT_COLUMNS = [f"encoder__kind_{category}" for category in range(12)]
FEATURES = [*ONE_HOT_COLUMNS, "products_holding_sum"]
CLASSIFIERS = {
    "tree": DecisionTree(max_depth=2, min_leaf_rows=5),
    "forest": RandomForest(max_depth=3, n_trees=3),
    "logistic": Logistic(),
    "boosted": BoostedTrees(max_depth=2, n_trees=2, min_leaf_rows=5),
}


@pytest.fixture(scope="module")
def split(spark):
    return spark.range(600).selectExpr(
        "id AS pk_cid",
        "int(id % 5) AS products_holding_sum",
        "int(id % 5 + id % 12 + id % 7 > 12) AS label",
        "if(id < 400, 'train', 'test') AS split",
        *(f"double(id % 12 = {i}) AS {name}" for i, name in enumerate(ONE_HOT_COLUMNS)),
    )


@pytest.fixture(scope="module")
def fitted(split):
    training = TrainingSet.prepare(split.filter("split = 'train'"), FEATURES, ROW_KEY)
    return {
        name: fit_classifier(family, training) for name, family in CLASSIFIERS.items()
    }


def test_all_model_families_score_rows_in_one_pass(split, fitted):
    scored = models.compare_model_families(split, CLASSIFIERS)
    assert physical_plan(scored).count("Range (") == 1
    assert rows(scored) == sorted(
        (name, *row)
        for name, model in fitted.items()
        for row in rows(score_rows(model, split), *ROW_KEY, "split", "score")
    )


@pytest.mark.parametrize("name", ["forest", "boosted"])
def test_ensemble_scoring_uses_dense_vectors_and_matches_mllib(
    name, split, fitted, monkeypatch
):
    model, vector_types = fitted[name], set()
    mllib_rows = model.transform(split).orderBy("pk_cid").collect()
    assert {type(row.features) for row in mllib_rows} == {SparseVector}
    model_class = type(model.stages[-1])
    original_transform = model_class._transform

    def transform_spy(ensemble, df):
        vector_types.update(
            type(vector) for (vector,) in df.select(ensemble.getFeaturesCol()).collect()
        )
        return original_transform(ensemble, df)

    monkeypatch.setattr(model_class, "_transform", transform_spy)
    scored = score_rows(model, split)
    assert vector_types == {DenseVector} and scored.columns == [
        *split.columns,
        "score",
        "margin",
    ]
    expected = [
        row.probability[1] if name == "boosted" else row.prediction
        for row in mllib_rows
    ]
    assert rows(scored, "pk_cid", "score") == list(enumerate(expected))
