import math
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronscope.jobs.propensity_sql import LABELLED_ROWS
from patronscope.operators import sampling
from patronscope.queries import labels
from tests.support import assert_same_rows, rows, run_sql, table, to_pandas


def count_by(df, *columns):
    return {row[:-1]: row[-1] for row in rows(df.groupBy(*columns).count())}


def expected_split_sizes(n: int) -> dict[str, int]:
    n_validation = -(-n // 5)
    n_test = -(-(n - n_validation) // 5)
    sizes = {
        "validation": n_validation,
        "test": n_test,
        "train": n - n_validation - n_test,
    }
    return {name: size for name, size in sizes.items() if size}


@pytest.mark.parametrize(
    ("n", "drawn"), [(0, 0), (9, 0), (19, 1), (30, 3), (12_345, 1234)]
)
def test_sample_has_exact_size(spark, n, drawn):
    assert (
        sampling.sample_exact(spark.range(n), ["id"], 0.1).distinct().count() == drawn
    )


def test_sample_selects_lowest_hashes_regardless_of_pass_count(spark, monkeypatch):
    df = spark.range(20_000)
    expected = df.orderBy(F.xxhash64(F.lit(42), "id")).limit(2000)
    assert_same_rows(sampling.sample_exact(df.repartition(5), ["id"], 0.1), expected)
    monkeypatch.setattr(sampling, "_RESOLVE_ROWS", 0)
    assert_same_rows(sampling.sample_exact(df, ["id"], 0.1), expected)


def test_sample_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="at most 1"):
        sampling.sample_exact(spark.range(10), ["id"], 2)


def test_different_seeds_sample_different_rows(spark):
    first, second = (
        sampling.sample_exact(spark.range(1000), ["id"], 0.1, seed) for seed in (1, 2)
    )
    assert first.intersect(second).count() < 30


def test_coordinated_sampling_selects_same_keys_across_tables(spark):
    left = spark.range(2000).selectExpr("id AS key", "id AS row_no")
    right = spark.range(2000).selectExpr("id AS key", "9000 - id AS row_no")
    samples = [
        sampling.sample_exact(df, ["row_no"], 0.1, together=["key"])
        for df in (left, right)
    ]
    assert (
        rows(samples[0], "key") == rows(samples[1], "key") and samples[0].count() == 200
    )


def test_duplicates_are_numbered_consecutively_across_tasks(spark):
    df = table(spark, "x string", *[("a",)] * 11, *[(None,)] * 4, ("b",))
    expected = [
        (x, n + 1) for x, size in [(None, 4), ("a", 11), ("b", 1)] for n in range(size)
    ]
    assert rows(sampling.number_duplicates(df, copies_per_task=4)) == expected


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(sizes=st.lists(st.integers(1, 300), min_size=1, max_size=3))
def test_every_group_is_split_64_16_20(spark, sizes):
    df = table(
        spark, "g int, id int", *((g, i) for g, n in enumerate(sizes) for i in range(n))
    )
    expected = {
        (g, name): m
        for g, n in enumerate(sizes)
        for name, m in expected_split_sizes(n).items()
    }
    assert count_by(sampling.holdout_split(df, ["id"], ["g"]), "g", "split") == expected


def test_undersampling_drops_only_majority_class_candidates(spark):
    groups = {
        "rare": (200, 10),
        "even": (20, 10),
        "one label": (50, 0),
        "reversed": (3, 100),
    }
    values = [
        (group, label, row_id, candidate)
        for group, sizes in groups.items()
        for label, size in enumerate(sizes)
        for row_id in range(size)
        for candidate in (True, False)
    ]
    df = table(spark, "g string, label int, id int, candidate boolean", *values)
    dropped = sampling.undersample(df, ["id"], F.col("candidate"), ["g"]).where(
        "NOT kept"
    )
    expected = {("rare", 0, True): 200 - 66, ("reversed", 1, True): 100 - 20}
    assert count_by(dropped, "g", "label", "candidate") == expected


@pytest.fixture(scope="module")
def labelled(odd_dir):
    columns = "product, pk_cid, products_holding_sum, label"
    return to_pandas(run_sql(f"SELECT {columns} FROM ({LABELLED_ROWS})", odd_dir))


def keys(pdf, products=None) -> list[tuple]:
    pdf = pdf[pdf["product"].isin(products)] if products else pdf
    return sorted(
        pdf[["product", "pk_cid", "products_holding_sum", "label"]].itertuples(False)
    )


def test_labelled_rows_are_split_per_product(spark, odd_dir, labelled):
    split = to_pandas(labels.holdout_split(spark, odd_dir))
    assert keys(split) == keys(labelled, ["debit_card", "pension_plan", "emc_account"])
    for _, group in split.groupby("product"):
        assert group["split"].value_counts().to_dict() == expected_split_sizes(
            len(group)
        )


def test_customer_split_is_consistent_across_products(spark, odd_dir, labelled):
    split = to_pandas(labels.holdout_split_by_customer(spark, odd_dir))
    assert keys(split) == keys(labelled, ["debit_card", "pension_plan", "emc_account"])
    customers = split[["pk_cid", "split"]].drop_duplicates()
    assert customers["pk_cid"].is_unique
    assert customers["split"].value_counts().to_dict() == expected_split_sizes(
        len(customers)
    )


def test_only_training_rows_of_rare_products_are_undersampled(spark, small_dir):
    flagged = to_pandas(labels.undersample_training(spark, small_dir))
    assert set(flagged["product"]) == {"pension_plan", "emc_account"}
    assert flagged.query("split != 'train' or label == 1")["kept"].all()
    for _, train in flagged.query("split == 'train'").groupby("product"):
        assert train.query("label == 0")["kept"].sum() == 20 * train["label"].sum() // 3


def test_kfold_sizes_are_balanced_and_repeats_are_independent(spark, odd_dir, labelled):
    assignments = to_pandas(labels.kfold_assignment(spark, odd_dir))
    folds = assignments.pivot(
        index=list(assignments.columns[:3]), columns="repeat_no", values="fold"
    )
    n = len(keys(labelled, ["debit_card"]))
    assert folds.shape == (n, 10)
    for repeat in folds:
        sizes = folds[repeat].value_counts()
        assert sorted(sizes.index) == [0, 1, 2, 3, 4] and sizes.max() - sizes.min() <= 1
    for pair in combinations(folds, 2):
        assert (folds.value_counts(list(pair)) - n / 25).abs().max() <= math.sqrt(n)
