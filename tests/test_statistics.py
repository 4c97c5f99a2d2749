"""Test distributions, confidence intervals, sketches and time series against NumPy."""

from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronscope.operators import distributions, timeseries
from patronscope.operators.intervals import bootstrap_intervals
from patronscope.operators.trends import RankRangeMean, trend
from patronscope.plans.sales import approx_distinct_buyers
from patronscope.queries import sales, sales_sql
from tests.support import assert_same_rows, rows, run_sql, table, to_pandas


def make_grouped_values_df(spark, groups):
    pairs = ((name, value) for name, values in groups.items() for value in values)
    return table(spark, "g string, x double", *pairs)


def test_histogram_bins_are_right_open_except_last(spark):
    df = make_grouped_values_df(spark, {"a": [0.0, 5.0, 10.0, None]})
    assert rows(distributions.histogram(df, "x", 2)) == [
        (0, 0.0, 5.0, 1),
        (1, 5.0, 10.0, 2),
    ]


def test_constant_values_yield_unit_range_histogram_and_empty_density(spark):
    df = make_grouped_values_df(spark, {"a": [3.0, 3.0]})
    assert rows(distributions.histogram(df, "x", 2)) == [
        (0, 2.5, 3.0, 0),
        (1, 3.0, 3.5, 2),
    ]
    assert distributions.density_curve(df, "x").isEmpty()


def test_density_with_truncated_kernel_matches_full_kde(spark):
    values = np.append(np.random.default_rng(0).normal(size=3000).round(1), 500.0)
    curve = to_pandas(
        distributions.density_curve(make_grouped_values_df(spark, {"a": values}), "x")
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    z = (curve["x"].to_numpy()[:, None] - values) / bandwidth
    expected = np.exp(-z * z / 2).mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
    assert len(curve) == 200
    np.testing.assert_allclose(curve["density"], expected, atol=1e-15)


@pytest.mark.usefixtures("many_partitions")
def test_describe_exact_interpolates_like_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "ties": rng.integers(0, 9, 1001).astype(float),
        "narrow": 1e6 + rng.random(500) / 100,
        "four": np.array([1.0, 2.0, 3.0, 4.0]),
    }
    df = make_grouped_values_df(spark, groups | {"one": [7.0, None]})
    stats = {
        row[0]: row[2:] for row in rows(distributions.describe_exact(df, ["g"], ["x"]))
    }
    assert stats["one"] == (1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0)
    for name, x in groups.items():
        expected = (
            len(x),
            x.mean(),
            x.std(ddof=1),
            *np.percentile(x, [0, 25, 50, 75, 100]),
        )
        assert stats[name] == pytest.approx(expected, rel=1e-9)


def test_approximate_quartiles_stay_within_rank_error(spark):
    df = spark.range(100_000).selectExpr("0 AS g", "id * 7919 % 100000 AS x")
    (row,) = distributions.describe_approx(df, ["g"], ["x"]).collect()
    assert (row.n_values, row.min_value, row.max_value) == (100_000, 0, 99_999)
    assert (row.q25, row.q50, row.q75) == pytest.approx(
        (25_000, 50_000, 75_000), abs=101
    )


@pytest.mark.parametrize("values_per_block", [2, 2000])
def test_bootstrap_of_small_groups_matches_exact_distribution(spark, values_per_block):
    groups = {
        "skewed": [1.0, 2.0, 2.0, 5.0, 90.0],
        "pair": [1.0, 3.0],
        "constant": [0.1] * 3,
    }
    df = make_grouped_values_df(spark, groups | {"none": [None]})
    result = rows(
        bootstrap_intervals(df, ["g"], "x", values_per_block=values_per_block)
    )
    assert [row[0] for row in result] == sorted(groups)
    for name, n, mean, ci_low, ci_high in result:
        means = np.mean(list(product(groups[name], repeat=n)), axis=1).round(9)
        bounds = np.percentile(means, [0.5, 6, 94, 99.5], method="inverted_cdf")
        assert (n, mean) == (len(groups[name]), pytest.approx(np.mean(groups[name])))
        assert bounds[0] <= ci_low <= bounds[1] and bounds[2] <= ci_high <= bounds[3]


def test_bootstrap_of_multi_block_group_matches_numpy_resampling(spark):
    rng = np.random.default_rng(0)
    values = np.append(rng.lognormal(size=1500), [1.0] * 700)
    df = make_grouped_values_df(spark, {"large": values})
    result = bootstrap_intervals(df, ["g"], "x", values_per_block=100)
    means = rng.choice(values, (4000, len(values))).mean(axis=1)
    bounds = np.percentile(means, [0.5, 6, 94, 99.5])
    ((_, _, _, ci_low, ci_high),) = rows(result)
    assert bounds[0] <= ci_low <= bounds[1] and bounds[2] <= ci_high <= bounds[3]
    repartitioned_result = bootstrap_intervals(
        df.repartition(3), ["g"], "x", values_per_block=100
    )
    assert_same_rows(repartitioned_result, result)


@pytest.mark.parametrize(
    ("aggregate", "expected"),
    [
        ("median", 3.0),
        ("sum", 60.0),
        (lambda value: F.max(value) - F.min(value), 44.0),
        (RankRangeMean(lambda n: (n - 2, n)), 25.5),
    ],
)
def test_trend_accepts_named_or_custom_aggregate(spark, aggregate, expected):
    groups = {
        "a": [2.0, 45.0, 1.0, np.nan, 2.0, 4.0, 6.0],
        "b": [None, np.inf],
        None: [1.0],
    }
    df = make_grouped_values_df(spark, groups).withColumn("month", F.lit(1))
    result = trend(df, "g", "month", "x", aggregate)
    assert rows(result) == [("a", 1, 6, expected), ("b", 1, 0, None)]


def test_margin_intervals_cover_every_product_month_with_a_margin(spark, odd_dir):
    intervals = sales.bootstrap_margin_intervals(spark, odd_dir)
    exact_columns = "product_desc, month_sale, n_margins, mean_margin"
    sql = f"SELECT {exact_columns} FROM ({sales_sql.PRODUCT_MONTH_TREND}) WHERE n_margins > 0"
    valid_intervals = intervals.where("mean_margin BETWEEN ci_low AND ci_high")
    assert_same_rows(valid_intervals.drop("ci_low", "ci_high"), run_sql(sql, odd_dir))


def test_approx_distinct_buyers_is_exact_at_low_cardinality(spark, odd_dir):
    sql = """
    SELECT *, (SELECT count(DISTINCT cid) FROM product_sales s
               WHERE s.product_id = m.product_id AND month_sale <= month_end) AS buyers_to_date
    FROM (SELECT product_id, last_day(month_sale) AS month_end, count(*) AS n_rows,
                 count(DISTINCT cid) AS buyers FROM product_sales GROUP BY ALL) m
    """
    assert_same_rows(
        sales.approx_distinct_buyers(spark, odd_dir), run_sql(sql, odd_dir)
    )


def test_approx_distinct_buyers_is_close_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    sales_df = spark.range(200_000).selectExpr(
        "1 AS product_id",
        "make_date(2019, 1 + int(id >= 100000), 1) AS month_sale",
        "id % 150000 AS cid",
    )
    duplicated_df = sales_df.union(sales_df.where("cid % 3 = 0")).repartition(3)
    columns = ["month_end", "buyers", "buyers_to_date"]
    estimates = rows(approx_distinct_buyers(sales_df), *columns)
    assert estimates == rows(approx_distinct_buyers(duplicated_df), *columns)
    assert estimates[1][1:] == pytest.approx((100_000, 150_000), rel=0.03)


def test_monthly_series_are_zero_filled_over_global_month_range(spark):
    events = [
        ("a", date(2018, 11, 5)),
        ("a", date(2018, 11, 30)),
        ("b", date(2019, 2, 1)),
    ]
    series = timeseries.monthly_series(
        table(spark, "g string, day date", *events), ["g"], "day"
    )
    assert rows(series) == [("a", [2, 0, 0, 0]), ("b", [0, 0, 0, 1])]


def yule_walker_pacf(acf: np.ndarray, order: int) -> float:
    lag_matrix = np.abs(np.subtract.outer(np.arange(order), np.arange(order)))
    return np.linalg.solve(acf[lag_matrix], acf[1 : order + 1])[-1]


def test_partial_autocorrelation_solves_yule_walker_equations(spark, odd_dir):
    acf = to_pandas(run_sql(sales_sql.SALES_AUTOCORRELATION, odd_dir)).sort_values(
        "lag_months"
    )
    series = {
        name: group["acf"].to_numpy() for name, group in acf.groupby("product_desc")
    }
    result = rows(sales.sales_partial_autocorrelation(spark, odd_dir))
    assert [row[:2] for row in result] == sorted(product(series, range(1, 8)))
    for name, lag, pacf, band in result:
        assert (pacf, band) == pytest.approx(
            (yule_walker_pacf(series[name], lag), 1.96 / 12**0.5)
        )


def test_autocorrelation_limits_lags_for_short_series_and_skips_constant_series(spark):
    values = [(1, [1.0, 3.0]), (2, [4.0] * 9), (3, [5.0])]
    series = table(spark, "g int, series array<double>", *values)
    assert rows(timeseries.autocorrelation(series, ["g"]).drop("band")) == [
        (1, 0, 1),
        (1, 1, -0.5),
    ]
    assert rows(timeseries.partial_autocorrelation(series, ["g"]).drop("band")) == [
        (1, 1, -0.5)
    ]
