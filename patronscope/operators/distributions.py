"""Histograms, density curves and quartiles. All operators ignore null values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.functions.numeric import count_rows, stable_mean
from patronscope.operators.ordering import running_totals
from patronscope.sources.scratch import materialize
from patronscope.sources.small import create_literal_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Beyond ten bandwidths a Gaussian kernel is below 2e-22 of its peak.
_KERNEL_CUTOFF_BANDWIDTHS = 10


def histogram(
    df: DataFrame, column: str, bins: int, weight: str | None = None
) -> DataFrame:
    """Count values in ``bins`` equal-width bins between the column's minimum and maximum.

    Bins include their lower edge, and the last bin also includes its upper edge. Empty bins are
    returned. A constant column uses the range value +/- 0.5. Returns no rows if there are no
    non-null values.
    """
    value = F.col(column).cast("double")
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None:
        schema = "bin int, bin_start double, bin_end double, n_rows bigint"
        return create_literal_df(df.sparkSession, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5

    def bin_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(low + index * (high - low) / bins)

    # Multiply before dividing to keep integers exact, so one on an edge goes to the upper bin.
    bin_index = F.least(F.floor((value - low) * bins / (high - low)), F.lit(bins - 1))
    counts_df = (
        df.filter(value.isNotNull())
        .groupBy(bin_index.alias("id"))
        .agg(count_rows(weight).alias("n_rows"))
    )
    return (
        df.sparkSession.range(bins, numPartitions=1)
        .join(counts_df, "id", "left")
        .select(
            F.col("id").cast("int").alias("bin"),
            bin_edge(F.col("id")).alias("bin_start"),
            bin_edge(F.col("id") + 1).alias("bin_end"),
            F.zeroifnull("n_rows").alias("n_rows"),
        )
    )


def density_curve(
    df: DataFrame, column: str, n_points: int = 200, weight: str | None = None
) -> DataFrame:
    """Estimate the Gaussian kernel density at ``n_points`` evenly spaced points from min to max.

    The bandwidth follows Scott's rule. Each distinct value is evaluated once, and only at grid
    points within the kernel cutoff. Returns no rows if there are fewer than two distinct values.
    """
    spark, value = df.sparkSession, F.col("value")
    counts_df = materialize(
        df.filter(F.isnotnull(column))
        .groupBy(F.col(column).cast("double").alias("value"))
        .agg(count_rows(weight).alias("n_rows"))
    )
    n, low, high, mean = counts_df.agg(
        F.sum("n_rows"), F.min(value), F.max(value), stable_mean(value, "n_rows")
    ).first()
    if low == high:
        return create_literal_df(
            spark, [], "point_no int, x double, density double, bandwidth double"
        )
    (sum_squares,) = counts_df.agg(
        F.sum(F.pow(value - mean, 2) * F.col("n_rows"))
    ).first()
    bandwidth = math.sqrt(sum_squares / (n - 1)) * n**-0.2

    step = (high - low) / (n_points - 1)
    cutoff = _KERNEL_CUTOFF_BANDWIDTHS * bandwidth
    first_point = F.greatest(F.floor((value - cutoff - low) / step), F.lit(0))
    last_point = F.least(F.ceil((value + cutoff - low) / step), F.lit(n_points - 1))
    x = F.when(F.col("id") == n_points - 1, high).otherwise(low + F.col("id") * step)
    z = (x - value) / bandwidth
    kernel_sums_df = (
        counts_df.withColumn("id", F.explode(F.sequence(first_point, last_point)))
        .groupBy("id")
        .agg(F.sum(F.exp(-0.5 * z * z) * F.col("n_rows")).alias("mass"))
    )
    return (
        spark.range(n_points, numPartitions=1)
        .join(kernel_sums_df, "id", "left")
        .select(
            F.col("id").cast("int").alias("point_no"),
            x.alias("x"),
            (F.zeroifnull("mass") / (n * bandwidth * math.sqrt(2 * math.pi))).alias(
                "density"
            ),
            F.lit(bandwidth).alias("bandwidth"),
        )
    )


def _unpivot_non_null(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    value_cols = [F.col(name).cast("double").alias(name) for name in columns]
    long_df = df.select(*by, *value_cols).unpivot(
        list(by), list(columns), "column_name", "value"
    )
    return long_df.filter(F.isnotnull("value"))


def describe_exact(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles per group and column.

    Spark's ``percentile`` holds a group's values in a single task's memory. Quartiles are derived
    from cumulative counts instead, which scales to groups of any size.
    """
    group_cols = [*by, "column_name"]
    value = F.col("value")
    counts_df = (
        _unpivot_non_null(df, by, columns)
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("n"))
    )
    cumulative_df = running_totals(
        counts_df.withColumn("amount", value * F.col("n")),
        group_cols,
        ["value"],
        ["n", "amount"],
    )
    n = F.max("n_total")

    def quantile(fraction: float) -> Column:
        position = (F.col("n_total") - 1) * fraction
        lower = F.min(F.when(F.col("n_running") > F.floor(position), value))
        upper = F.min(F.when(F.col("n_running") > F.ceil(position), value))
        return lower + (upper - lower) * ((n - 1) * fraction % 1)

    sum_squares = F.sum(
        F.pow(value - F.col("amount_total") / F.col("n_total"), 2) * F.col("n")
    )
    variance_numerator = F.when(F.count("*") > 1, sum_squares).otherwise(0.0)
    return cumulative_df.groupBy(*group_cols).agg(
        n.alias("n_values"),
        stable_mean(value, "n").alias("mean_value"),
        F.sqrt(F.try_divide(variance_numerator, n - 1)).alias("deviation"),
        F.min(value).alias("min_value"),
        *(quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
        F.max(value).alias("max_value"),
    )


def describe_approx(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute exact count, min and max, and approximate quartiles per group and column.

    Runs in a single pass and shuffles only mergeable sketches. A quartile's rank is off by at most
    ``rank_error`` times the count.
    """
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        _unpivot_non_null(df, by, columns)
        .groupBy(*by, "column_name")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max("value").alias("max_value"),
        )
    )
