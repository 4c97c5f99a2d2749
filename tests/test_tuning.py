"""Test the fold assignment and fit concurrency that limit data copies in hyperparameter search."""

import pytest

from patronscope.ml import layout
from patronscope.operators import sampling
from tests.support import physical_plan, rows


@pytest.fixture
def labelled(spark):
    return spark.range(400).selectExpr(
        "id", "int(id % 5) AS part", "int(id % 5 > 2) AS label"
    )


def test_fold_columns_match_assigned_folds_without_shuffle(labelled):
    df = labelled.selectExpr("nullif(id % 350, 7) AS id", "label")
    folds_df = sampling.with_fold_columns(df, ["id"], 4, 2)
    assert folds_df.columns == ["id", "label", "fold_0", "fold_1"]
    assert "Exchange" not in physical_plan(folds_df)
    exploded_df = folds_df.selectExpr(
        "id", "label", "posexplode(array(fold_0, fold_1))"
    )
    assert rows(exploded_df) == rows(sampling.assign_folds(df, ["id"], 4, 2))


def test_large_datasets_reduce_fit_concurrency_but_use_all_cores():
    sizes = [2_000_000, 11_000_000, 13_000_000, 100_000_000]
    assert [layout.max_concurrent_fits(n_rows, 12) for n_rows in sizes] == [12, 2, 1, 1]
    assert all(
        layout.max_concurrent_fits(n, 12) * layout.num_classifier_partitions(n, 8) >= 12
        for n in sizes
    )
