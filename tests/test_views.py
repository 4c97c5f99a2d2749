"""Test that leak-free product views reuse product-independent computations."""

from pyspark.sql import functions as F

from patronscope.functions.products import product_flags_except
from patronscope.operators.sampling import holdout_split
from patronscope.plans.features import build_rollups
from patronscope.plans.holdings import (
    holding_features,
    label_states,
    explode_product_labels,
)
from patronscope.plans.labels import (
    fit_and_label,
    build_label_keys,
    build_labelled_rows,
    split_customers,
    build_product_views,
)
from patronscope.sources.inputs import read_inputs
from tests.support import physical_plan, rows


def test_split_customers_matches_holdout_split_without_shuffle(spark):
    labelled = spark.range(900).selectExpr("id", "id % 250 AS pk_cid")
    customers = holdout_split(spark.range(250).toDF("pk_cid"), ["pk_cid"])
    split_df = split_customers(labelled)
    assert rows(split_df) == rows(
        labelled.join(customers, "pk_cid"), "id", "pk_cid", "split"
    )
    assert "Exchange" not in physical_plan(split_df)


def test_views_read_holdings_and_clean_snapshots_once(spark, odd_dir):
    inputs = read_inputs(spark, odd_dir)
    views = build_product_views(
        inputs, build_rollups(inputs), ["debit_card", "pension_plan"], leak_free=True
    )
    for product, view in views.items():
        scanned_files = {*view.states.inputFiles(), *view.rollups.holdings.inputFiles()}
        assert scanned_files.isdisjoint(inputs.holdings.inputFiles())
        features = holding_features(inputs.holdings.withColumn(product, F.lit(0)))
        assert rows(view.rollups.holdings) == rows(features)
        states = label_states(inputs.holdings, [product], product_flags_except(product))
        assert rows(explode_product_labels(view.states)) == rows(
            explode_product_labels(states)
        )
    first, second = fit_and_label(views)[0].values()
    assert first.cleaning is second.cleaning


def test_labelled_rows_store_features_once_for_all_products(spark, odd_dir):
    inputs = read_inputs(spark, odd_dir)
    products = ["debit_card", "pension_plan"]
    labelled = build_labelled_rows(inputs, products)
    keys = build_label_keys(inputs, products)
    stored = spark.read.parquet(*labelled.inputFiles())
    key_cols = ["pk_cid", "products_holding_sum"]
    assert rows(stored, *key_cols) == rows(keys.select(key_cols).distinct())
    assert rows(labelled, *keys.columns) == rows(keys)
