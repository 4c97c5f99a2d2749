"""Concurrent model fits use few partitions each, because every task shuffles its own histograms."""

import pytest
from patronscope.ml.classifiers import DecisionTree, fit_classifier
from patronscope.ml.layout import MAX_ROWS_PER_TASK, num_classifier_partitions
from patronscope.plans import models

STUMP = DecisionTree(max_depth=1)


@pytest.fixture
def labelled(spark):
    return spark.range(30_000).selectExpr(
        "id AS pk_cid",
        "int(id % 5) AS products_holding_sum",
        "int(id % 5 > 2) AS label",
    )


def spy_on_partition_counts(monkeypatch, module) -> list[int]:
    partition_counts = []

    def fit_spy(family, training):
        partition_counts.append(training.rows.rdd.getNumPartitions())
        return fit_classifier(family, training)

    monkeypatch.setattr(module, "fit_classifier", fit_spy)
    return partition_counts


def test_classifier_partitions_exceed_twelve_only_above_row_limit():
    row_counts = [0, 200_000, 2_000_000, 12 * MAX_ROWS_PER_TASK, 50 * MAX_ROWS_PER_TASK]
    assert [num_classifier_partitions(n_rows) for n_rows in row_counts] == [
        1,
        5,
        12,
        12,
        50,
    ]


def test_product_models_share_partition_budget(spark, monkeypatch):
    partition_counts = spy_on_partition_counts(monkeypatch, models)
    products = ["loans", "funds"]
    training_df = spark.range(130_000).selectExpr(
        "explode(array('loans', 'funds')) AS product",
        "id AS pk_cid",
        "int(id % 5) AS products_holding_sum",
        "int(id % 5 > 2) AS label",
        "true AS trained_on",
    )
    models.fit_product_models(training_df, products, models.TrainingConfig(STUMP))
    assert partition_counts == [2, 2] and num_classifier_partitions(130_000) == 3
