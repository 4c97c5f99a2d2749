"""Build prospect lists and profit forecasts from purchase scores.

``scored_df`` has the columns ``product``, ``pk_cid``, ``label`` and ``score``. A customer's
*propensity* for a product is the mean score of the rows in which they don't hold it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronscope.functions.numeric import (
    finite_or_null,
    round_half_even,
    stable_mean,
    stable_sum,
)
from patronscope.operators.joins import broadcast_if_small
from patronscope.sources.small import create_literal_df

# Maps each campaign product to its catalog ID.
CAMPAIGN_PRODUCTS = {"debit_card": 3819, "pension_plan": 1364, "emc_account": 8871}

PROSPECT_THRESHOLD = 0.8


def campaign_products(spark: SparkSession) -> DataFrame:
    return create_literal_df(
        spark, CAMPAIGN_PRODUCTS.items(), "product string, product_id bigint"
    )


def _propensity() -> Column:
    return F.avg(F.when(F.col("label") == 0, F.col("score")))


def propensities(scored_df: DataFrame) -> DataFrame:
    """Compute ``propensity``, its row count and a ``never_held`` flag per product and customer."""
    not_held = F.col("label") == 0
    return scored_df.groupBy("product", "pk_cid").agg(
        _propensity().alias("propensity"),
        F.count_if(not_held).alias("n_rows"),
        F.bool_and(not_held).alias("never_held"),
    )


def select_prospects(
    scored_df: DataFrame, threshold: float = PROSPECT_THRESHOLD
) -> DataFrame:
    """Return the ``propensities`` strictly above ``threshold``."""
    return propensities(scored_df).filter(F.col("propensity") > threshold)


def mark_prospects(
    scored_df: DataFrame, threshold: float = PROSPECT_THRESHOLD
) -> DataFrame:
    """Add ``propensity`` and ``prospect`` to labelled rows. Assumes few rows per customer."""
    customer_window = Window.partitionBy("product", "pk_cid").orderBy("score")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return scored_df.withColumn(
        "propensity", _propensity().over(unbounded_window)
    ).withColumn("prospect", F.coalesce(F.col("propensity") > threshold, F.lit(False)))


def mean_margins(sales_df: DataFrame) -> DataFrame:
    """Return one row per campaign product, with its mean sales margin as ``average_profit``."""
    means_df = (
        sales_df.filter(F.col("product_id").isin(*CAMPAIGN_PRODUCTS.values()))
        .groupBy("product_id")
        .agg(stable_mean(finite_or_null("net_margin")).alias("average_profit"))
    )
    return campaign_products(sales_df.sparkSession).join(means_df, "product_id", "left")


def profit_forecast(prospects_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Forecast profit per campaign product, assuming every prospect converts.

    ``total_profit`` uses the mean margin rounded to cents; ``precise_total_profit`` rounds only
    the final total.
    """
    n_prospects = F.zeroifnull("count")
    margin = F.col("average_profit")
    return (
        mean_margins(sales_df)
        .join(prospects_df.groupBy("product").count(), "product", "left")
        .select(
            "product",
            "product_id",
            round_half_even(margin, 2).alias("average_profit"),
            n_prospects.alias("n_future_customers"),
            (round_half_even(margin, 2) * n_prospects).alias("total_profit"),
            round_half_even(margin * n_prospects, 2).alias("precise_total_profit"),
        )
    )


def profit_by_threshold(
    scored_df: DataFrame,
    sales_df: DataFrame,
    percents: Sequence[int] = range(50, 100, 5),
) -> DataFrame:
    """Compute prospect counts and profit per campaign product and threshold in a single pass."""
    count_exprs = [
        F.count_if(F.col("propensity") > percent / 100) for percent in percents
    ]
    counts_df = (
        propensities(scored_df)
        .groupBy("product")
        .agg(F.array(*count_exprs).alias("counts"))
    )
    n_prospects = F.zeroifnull(F.col("counts")[F.col("place")])
    return (
        mean_margins(sales_df)
        .join(counts_df, "product", "left")
        .select("*", F.posexplode(F.lit(list(percents))).alias("place", "cut_percent"))
        .select(
            "product",
            "cut_percent",
            n_prospects.alias("n_future_customers"),
            "average_profit",
            (F.col("average_profit") * n_prospects).alias("total_profit"),
        )
    )


def prospects_by_segment(
    segmented_df: DataFrame, prospects_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Compute prospect count, mean propensity and profit per cluster and campaign product."""
    summary_exprs = [
        F.struct(
            F.lit(product).alias("product"),
            F.count(f"{product}_propensity").alias("n_prospects"),
            F.avg(f"{product}_propensity").alias("mean_propensity"),
        )
        for product in CAMPAIGN_PRODUCTS
    ]
    return (
        with_propensities(segmented_df.select("pk_cid", "cluster"), prospects_df)
        .groupBy("cluster")
        .agg(
            F.count("*").alias("n_customers"),
            F.array(*summary_exprs).alias("summaries"),
        )
        .select("cluster", "n_customers", F.inline("summaries"))
        .join(mean_margins(sales_df), "product")
        .select(
            "cluster",
            "product",
            "n_customers",
            "n_prospects",
            "mean_propensity",
            "average_profit",
            (F.col("average_profit") * F.col("n_prospects")).alias("total_profit"),
        )
    )


def join_later_sales(
    scored_df: DataFrame,
    forecast_df: DataFrame,
    later_sales_df: DataFrame,
    threshold: float,
) -> DataFrame:
    """Join forecasts to subsequent sales for each product and customer with a propensity."""
    purchases_df = later_sales_df.groupBy(
        "product_id", F.col("cid").alias("pk_cid")
    ).agg(
        F.count("*").alias("n_later_sales"),
        stable_sum(finite_or_null("net_margin")).alias("later_margin"),
    )
    return (
        propensities(scored_df)
        .filter(F.isnotnull("propensity"))
        .join(broadcast_if_small(forecast_df), "product")
        .join(purchases_df, ["product_id", "pk_cid"], "left")
        .select(
            "product",
            "pk_cid",
            "propensity",
            (F.col("propensity") > threshold).alias("prospect"),
            "average_profit",
            *(
                F.zeroifnull(name).alias(name)
                for name in ("n_later_sales", "later_margin")
            ),
        )
    )


def backtest_summary(forecast_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Summarize prospect count, conversions, forecast profit and actual margin per product."""
    actuals_df = (
        outcomes_df.filter("prospect")
        .groupBy("product")
        .agg(
            F.count_if(F.col("n_later_sales") > 0).alias("n_buyers"),
            stable_sum("later_margin").alias("later_margin"),
        )
    )
    return forecast_df.join(actuals_df, "product", "left").select(
        "product",
        F.col("n_future_customers").alias("n_prospects"),
        F.zeroifnull("n_buyers").alias("n_buyers"),
        F.col("total_profit").alias("forecast_profit"),
        F.zeroifnull("later_margin").alias("later_margin"),
    )


def with_propensities(customers_df: DataFrame, prospects_df: DataFrame) -> DataFrame:
    """Add a ``<product>_propensity`` column per campaign product, null for non-prospects."""
    pivoted_df = prospects_df.groupBy("pk_cid").agg(
        *(
            F.max(F.when(F.col("product") == name, F.col("propensity"))).alias(
                f"{name}_propensity"
            )
            for name in CAMPAIGN_PRODUCTS
        )
    )
    return customers_df.join(pivoted_df, "pk_cid", "left")
