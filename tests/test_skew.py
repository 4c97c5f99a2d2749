"""Test that a hot key with a third of the rows is split across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronscope.jobs.exploration_sql import EXPLORATION_PANEL
from patronscope.operators.joins import (
    broadcast_if_small,
    run_with_single_shuffle,
    salted_join,
    skew_join,
)
from patronscope.operators.ordering import latest_per_key, running_totals
from patronscope.plans.features import build_rollups
from patronscope.plans.holdings import holding_features
from patronscope.plans.labels import (
    LABELLED_PRODUCTS,
    fit_and_label,
    build_product_views,
)
from patronscope.plans.panel import exploration_panel, panel_counts
from patronscope.plans.snapshots import (
    join_snapshots,
    matched_customer_months,
    snapshot_spells,
)
from patronscope.queries.customers import propensity_features
from patronscope.queries.customers_sql import PROPENSITY_FEATURES
from patronscope.sources.inputs import read_inputs
from patronscope.sources.schemas import ACTIVITY, DEMOGRAPHICS, HOLDINGS
from tests.made_up import (
    POOLED_ACCOUNT_ID,
    make_inputs,
    make_edge_case_tables,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    rows,
    run_sql,
    settings,
    table,
)

# Thresholds that make Spark treat a few thousand rows as it would treat gigabytes.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def make_skewed_df(spark, id_col: str, n_rows: int, hot_key: int | None = None):
    key = F.col("id") % 1000
    if hot_key is not None:
        key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(key)
    return spark.range(n_rows).select(key.alias("key"), F.col("id").alias(id_col))


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_distributes_hot_key_from_any_table(spark):
    tables = {
        "a": make_skewed_df(spark, "a", 1000).hint("merge"),
        "b": make_skewed_df(spark, "b", 30_000, hot_key=7).hint("merge"),
        "c": make_skewed_df(spark, "c", 900).hint("merge"),
    }
    unsalted = tables["a"].join(tables["b"], "key").join(tables["c"], "key")
    salted = salted_join(tables, ["key"], min_hot_rows=100, fraction=0.5)
    assert_same_rows(salted, unsalted)
    assert (
        largest_partition_share(salted) < 0.2 < 0.33 < largest_partition_share(unsalted)
    )


def test_salted_join_keeps_all_matches_when_both_sides_are_skewed(spark):
    tables = {
        "a": make_skewed_df(spark, "a", 300, hot_key=7),
        "b": make_skewed_df(spark, "b", 600, hot_key=7),
    }
    salted = salted_join(tables, ["key"], min_hot_rows=10, fraction=1.0)
    assert_same_rows(salted, tables["a"].join(tables["b"], "key"))


@pytest.mark.usefixtures("many_partitions")
def test_skew_join_distributes_hot_key_using_key_counts(spark):
    skewed = make_skewed_df(spark, "a", 30_000, hot_key=7)
    lookup = make_skewed_df(spark, "b", 1800).hint("merge")
    key_counts = skewed.groupBy("key").agg(F.count("*").alias("n_rows"))
    joined = skew_join(skewed, lookup, key_counts, "a")
    assert_same_rows(joined, skewed.join(lookup, "key"))
    assert largest_partition_share(joined) < 0.2
    assert (
        skew_join(skewed, lookup, key_counts, "a", one_per_key=True).count() == 30_000
    )


def test_key_duplicated_in_all_tables_is_counted_without_join_explosion(spark):
    n = 100_000
    inputs = make_inputs(
        spark, dict.fromkeys([ACTIVITY, DEMOGRAPHICS, HOLDINGS], [{}] * n)
    )
    assert rows(snapshot_spells(inputs), "n_rows") == [(n**2,)]
    assert rows(panel_counts(inputs, ["age", "entry_date"]), "weight") == [(n**3,)]
    assert matched_customer_months(inputs).count() == 1


def test_snapshot_spells_shuffles_each_table_once(spark, small_dir):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = physical_plan(snapshot_spells(read_inputs(spark, small_dir)))
    assert plan.count("Exchange") == 2


def test_unskewed_snapshots_use_shuffled_hash_join_without_sort(spark, small_dir):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = physical_plan(snapshot_spells(read_inputs(spark, small_dir)))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_single_shuffle_excludes_hot_key_from_buckets_without_losing_rows(spark):
    df = make_skewed_df(spark, "a", 30_000, hot_key=7).withColumn(
        "key", F.nullifzero("key")
    )

    def sum_by_key(key, numbers):
        return (
            numbers.groupBy(*key).sum("a").withColumn("bucketed", F.lit(len(key) > 1))
        )

    result = run_with_single_shuffle(
        sum_by_key, {"numbers": df}, ["key"], min_hot_rows=100, fraction=0.5
    )
    assert rows(result.drop("bucketed")) == rows(df.groupBy("key").sum("a"))
    assert rows(result.filter("NOT bucketed"), "key") == [(7,)]


def test_features_are_joined_once_for_all_products(spark, small_dir):
    inputs = read_inputs(spark, small_dir)
    with settings(spark, LARGE_TABLE_SETTINGS):
        _, labelled = fit_and_label(
            build_product_views(inputs, build_rollups(inputs), LABELLED_PRODUCTS)
        )
        plan = physical_plan(labelled)
    assert (plan.count("Join"), plan.count("Exchange")) == (1, 3)


def test_panel_with_pooled_account_is_salted_and_matches_sql(spark, tmp_path):
    tables = make_edge_case_tables()
    pooled_rows = [{"pk_cid": POOLED_ACCOUNT_ID, "loans": i % 2} for i in range(30_000)]
    input_dir = write_tables(
        tmp_path, {**tables, HOLDINGS: tables[HOLDINGS] + pooled_rows}
    )
    panel = exploration_panel(read_inputs(spark, input_dir))
    assert_same_rows(panel, run_sql(EXPLORATION_PANEL, input_dir))
    assert "_salt" in physical_plan(panel.select("customer_seniority").distinct())


def test_aqe_splits_skewed_partition_in_snapshot_join(spark):
    customers = [{"pk_cid": customer_id} for customer_id in range(4000)]
    hot_key_rows = [{"pk_cid": 7, "entry_channel": str(i**5)} for i in range(2000)]
    inputs = make_inputs(
        spark, {ACTIVITY: customers + hot_key_rows, DEMOGRAPHICS: customers}
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = physical_plan(join_snapshots(inputs.activity, inputs.demographics))
    assert "SortMergeJoin(skew=true)" in plan


@pytest.mark.usefixtures("many_partitions")
def test_running_totals_match_window_aggregation(spark):
    df = spark.range(5000).selectExpr(
        "int(id % 10 = 0) AS g", "hash(id) AS x", "id % 7 AS n"
    )
    window = Window.partitionBy("g")
    running = F.sum("n").over(window.orderBy(F.desc("x")))
    total = F.sum("n").over(window)
    expected = df.withColumns({"n_running": running, "n_total": total})
    assert_same_rows(running_totals(df, ["g"], [F.desc("x")], ["n"]), expected)


def test_latest_per_key_keeps_nulls_and_uses_partial_aggregation(spark):
    df = table(
        spark, "k int, seq int, x int", (1, 1, 5), (1, 2, None), (2, 1, 6), (2, 1, 6)
    )
    latest = latest_per_key(df, ["k"], ["seq"])
    assert rows(latest) == [(1, None), (2, 6)]
    assert "partial_max_by" in physical_plan(latest)


def test_holdings_are_partially_aggregated_before_single_shuffle(spark, small_dir):
    plan = physical_plan(holding_features(read_inputs(spark, small_dir).holdings))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "row_no" not in plan and "pk_partition" not in plan


def test_eligibility_filters_are_pushed_down_to_scan(spark, small_dir):
    inputs = read_inputs(spark, small_dir)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(join_snapshots(inputs.activity, inputs.demographics))
    assert "EqualTo(deceased,N), EqualTo(country_id,ES)" in plan


@pytest.mark.parametrize(
    ("max_rows", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, max_rows, join):
    with settings(spark, LARGE_TABLE_SETTINGS):
        lookup = broadcast_if_small(spark.range(10), max_rows)
        assert join in physical_plan(spark.range(100).join(lookup, "id"))


def test_propensity_features_do_not_broadcast_customer_level_tables(spark, small_dir):
    with settings(spark, LARGE_TABLE_SETTINGS):
        features = propensity_features(spark, small_dir)
        plan = physical_plan(features)
        assert_same_rows(features, run_sql(PROPENSITY_FEATURES, small_dir))
    broadcasts = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert len(broadcasts) == 2 and not any("cid" in line for line in broadcasts)
    for operator in ("NestedLoop", "Cartesian", "Window", "Python"):
        assert operator not in plan
