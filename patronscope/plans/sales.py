"""Build per-buyer features and monthly and product reports from the sales ledger.

Duplicate rows and restated sales are all counted. Null and non-finite margins are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronscope.functions.dates import date_key
from patronscope.functions.numeric import finite_or_null, stable_sum
from patronscope.operators.intervals import bootstrap_intervals, mean_intervals
from patronscope.operators.joins import broadcast_if_small
from patronscope.operators.ordering import top_rows
from patronscope.operators.timeseries import fill_missing_months

_MARGIN_COLUMN_RENAMES = {
    "n_rows": "n_sales",
    "n_values": "n_margins",
    "mean_value": "mean_margin",
}

# Theta sketches with 2^14 entries are exact up to that many buyers, with about 0.8% error beyond.
_SKETCH_BITS = 14


def join_product_names(
    sales: DataFrame, catalog: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add product names to sales. The default inner join drops sales of unknown products."""
    products_df = broadcast_if_small(
        catalog.withColumnRenamed("pk_product_id", "product_id")
    )
    return sales.join(products_df, "product_id", how).select(
        "pk_sale",
        "cid",
        "month_sale",
        "product_id",
        finite_or_null("net_margin").alias("net_margin"),
        "product_desc",
    )


def sales_aggregates() -> list[Column]:
    """Return the aggregates over ``join_product_names`` output used by ``features_from_totals``."""
    return [
        F.count("*").alias("n_sales"),
        F.count("net_margin").alias("n_margins"),
        stable_sum("net_margin").alias("margin"),
        F.min("month_sale").alias("first_month"),
        F.max("month_sale").alias("last_month"),
    ]


def features_from_totals(totals_df: DataFrame) -> DataFrame:
    """Derive sales features from ``cid``, the ``sales_aggregates`` columns and ``product_moda``."""
    return totals_df.select(
        F.col("cid").alias("pk_cid"),
        F.col("n_sales").alias("t_sales"),
        F.col("n_sales").alias("n_product"),
        F.col("margin").alias("t_net_margin"),
        F.try_divide("margin", "n_margins").alias("mean_net_margin"),
        date_key("first_month").alias("first_sale"),
        date_key("last_month").alias("last_sale"),
        "product_moda",
    )


def sales_features(named: DataFrame) -> DataFrame:
    """Compute each buyer's sales count, margin, first and last month, and most frequent product.

    Months are encoded as yyyymmdd. ``n_product`` counts items sold, not distinct products.
    """
    top_product = F.min(F.struct(F.negative("n_sales"), "product_id"))["product_id"]
    return features_from_totals(
        named.groupBy("cid", "product_id")
        .agg(*sales_aggregates())
        .groupBy("cid")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.sum("n_margins").alias("n_margins"),
            stable_sum("margin").alias("margin"),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
            top_product.alias("product_moda"),
        )
    )


def sales_overview(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize the whole ledger in one row, including sales of unknown products."""
    return join_product_names(sales, catalog, "left").agg(
        F.count("*").alias("n_rows"),
        F.count("product_desc").alias("n_named_rows"),
        F.count_distinct("cid").alias("n_buyers"),
        F.min("month_sale").alias("first_month"),
        F.max("month_sale").alias("last_month"),
    )


def month_totals(named: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate sales count and margin by month-end date and ``group_cols``."""
    return named.groupBy(F.last_day("month_sale").alias("month_end"), *group_cols).agg(
        F.count("*").alias("t_month_sales"),
        stable_sum("net_margin").alias("t_month_netmargin"),
    )


def monthly_sales(named: DataFrame) -> DataFrame:
    """Return monthly totals from the first sale to the last, filling missing months with zeros."""
    filled_df = fill_missing_months(month_totals(named), "month_end")
    return filled_df.withColumn("t_month_product_sales", F.col("t_month_sales"))


def _top_products(
    named: DataFrame, metric: Column, metric_name: str, n: int
) -> DataFrame:
    totals_df = named.groupBy("product_desc").agg(metric.alias(metric_name))
    return top_rows(totals_df, [F.desc(metric_name), "product_desc"], n).select(
        "product_desc", "place", metric_name
    )


def top_products_by_sales(named: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` product names by sales count, breaking ties by ascending name."""
    return _top_products(named, F.count("*"), "n_sales", n)


def top_products_by_margin(named: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` product names by total margin, breaking ties by ascending name."""
    return _top_products(named, stable_sum("net_margin"), "total_margin", n)


def product_month_trend(named: DataFrame) -> DataFrame:
    """Compute sales count, mean margin and its 95% confidence interval per product name and month.

    Months without sales are omitted.
    """
    trend_df = mean_intervals(named, ["product_desc", "month_sale"], "net_margin")
    return trend_df.withColumnsRenamed(_MARGIN_COLUMN_RENAMES)


def bootstrap_margin_intervals(named: DataFrame) -> DataFrame:
    """Compute ``product_month_trend`` with bootstrap intervals, which allow for skewed margins."""
    intervals_df = bootstrap_intervals(
        named, ["product_desc", "month_sale"], "net_margin"
    )
    return intervals_df.withColumnsRenamed(_MARGIN_COLUMN_RENAMES)


def approx_distinct_buyers(sales: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per product.

    A single scan builds one theta sketch per product and month. Merging a product's sketches gives
    the cumulative count. Sketches are unaffected by duplicates and row order.
    """
    cumulative_window = Window.partitionBy("product_id").orderBy("month_end")
    return (
        sales.groupBy("product_id", F.last_day("month_sale").alias("month_end"))
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg("cid", _SKETCH_BITS).alias("month"),
        )
        .withColumn(
            "to_date", F.theta_union_agg("month", _SKETCH_BITS).over(cumulative_window)
        )
        .select(
            "product_id",
            "month_end",
            "n_rows",
            F.theta_sketch_estimate("month").alias("buyers"),
            F.theta_sketch_estimate("to_date").alias("buyers_to_date"),
        )
    )
