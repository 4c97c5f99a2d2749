"""Monthly time series and their autocorrelation.

Rows are first aggregated to monthly counts. Each series is then a single array whose length is
bounded by the date range, so any number of series can be processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.operators.intervals import Z_95
from patronscope.sources.scratch import materialize


def fill_missing_months(totals_df: DataFrame, month_end_col: str) -> DataFrame:
    """Add a zero-filled row for each missing month between the min and max ``month_end_col``."""
    totals_df = materialize(totals_df)
    first_month, last_month = (
        F.trunc(agg_fn(month_end_col), "month") for agg_fn in (F.min, F.max)
    )
    calendar_df = totals_df.select(
        F.explode(
            F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
        ).alias("month")
    ).select(F.last_day("month").alias(month_end_col))
    return calendar_df.join(totals_df, month_end_col, "left").fillna(0)


def monthly_series(df: DataFrame, by: Sequence[str], date_col: str) -> DataFrame:
    """Return each group's monthly row counts as a ``series`` spanning the overall date range."""
    month_index = F.year(date_col) * 12 + F.month(date_col)
    counts_df = materialize(df.groupBy(*by, month_index.alias("month")).count())
    months = counts_df.select(F.sequence(F.min("month"), F.max("month"))).scalar()
    series = F.transform(
        "months", lambda month: F.coalesce(F.col("counts")[month], F.lit(0.0))
    )
    return (
        counts_df.groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "counts"
            )
        )
        .withColumn("months", months)
        .select(*by, series.alias("series"))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _dot(left: Column, right: Column) -> Column:
    return _array_sum(F.zip_with(left, right, lambda a, b: a * b))


def _compute_acf(series_df: DataFrame, by: Sequence[str], max_lag: Column) -> DataFrame:
    """Return each non-constant series' length ``n`` and ``acf`` array, indexed by lag from 0."""
    n, centred = F.col("n"), F.col("centred")

    def sum_lagged_products(lag: Column) -> Column:
        return _dot(F.slice(centred, 1, n - lag), F.slice(centred, lag + 1, n - lag))

    means = F.array_repeat(_array_sum(F.col("series")) / n, n)
    lags = F.sequence(F.lit(0), F.least(max_lag.cast("int"), n - 1))
    return (
        series_df.filter(F.array_min("series") < F.array_max("series"))
        .withColumn("n", F.size("series"))
        .withColumn(
            "centred", F.zip_with("series", means, lambda value, mean: value - mean)
        )
        .withColumn("products", F.transform(lags, sum_lagged_products))
        .select(
            *by,
            n,
            F.transform("products", lambda p: p / F.col("products")[0]).alias("acf")
        )
    )


def autocorrelation(series_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``acf`` and Bartlett's 95% confidence ``band`` for lags 0 to 10 log10(n).

    Constant series are excluded.
    """
    lag, n = F.col("lag"), F.col("n")
    prior_acf = F.slice("all_lags", 2, lag - 1)
    band = F.when(lag == 0, 0.0).otherwise(
        Z_95 * F.sqrt((1 + 2 * _dot(prior_acf, prior_acf)) / n)
    )
    # posexplode_outer stops Spark from recomputing the arrays just to check they are non-empty.
    return (
        _compute_acf(series_df, by, F.ceil(10 * F.log10(n)))
        .withColumnRenamed("acf", "all_lags")
        .select("*", F.posexplode_outer("all_lags").alias("lag", "acf"))
        .select(*by, lag, "acf", band.alias("band"))
    )


def partial_autocorrelation(
    series_df: DataFrame, by: Sequence[str], max_lag: int = 7
) -> DataFrame:
    """Compute the Yule-Walker ``pacf`` and its 95% confidence ``band`` for lags 1 to ``max_lag``.

    The equations are solved order by order with the Durbin-Levinson recursion. Constant series
    are excluded.
    """
    acf = F.col("acf")

    def solve_next_order(acc: Column, order: Column) -> Column:
        ar_coeffs = acc["weights"]
        prior_acf = F.slice(acf, 2, order - 1)
        reflection_coeff = (acf[order] - _dot(ar_coeffs, F.reverse(prior_acf))) / (
            1 - _dot(ar_coeffs, prior_acf)
        )
        updated_coeffs = F.zip_with(
            ar_coeffs, F.reverse(ar_coeffs), lambda a, b: a - reflection_coeff * b
        )
        return F.struct(
            F.array_append(updated_coeffs, reflection_coeff).alias("weights"),
            F.array_append(acc["pacf"], reflection_coeff).alias("pacf"),
        )

    empty_array = F.array().cast("array<double>")
    initial_state = F.struct(empty_array.alias("weights"), empty_array.alias("pacf"))
    pacf = F.aggregate(
        F.sequence(F.lit(1), F.size(acf) - 1), initial_state, solve_next_order
    )["pacf"]
    return (
        _compute_acf(series_df, by, F.lit(max_lag))
        .select(*by, "n", F.posexplode(pacf).alias("place", "pacf"))
        .select(
            *by,
            (F.col("place") + 1).alias("lag"),
            "pacf",
            (Z_95 / F.sqrt("n")).alias("band")
        )
    )
