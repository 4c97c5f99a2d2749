"""Segment profiling reports.

``segmented_df`` is the customer table with a ``cluster`` column, from k-means or any other rule.
``cluster`` has low cardinality and each value covers a large share of the customers, so no step
shuffles all of a cluster's rows into a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronscope.functions.numeric import (
    round_half_even,
    round_to_bigint,
    stable_mean,
    stable_sum,
)
from patronscope.operators.categories import group_modes
from patronscope.operators.distributions import describe_approx, describe_exact
from patronscope.plans.holdings import ever_held_flags
from patronscope.plans.segments import N_SEGMENTS
from patronscope.sources.schemas import PRODUCT_FLAGS
from patronscope.sources.small import create_literal_df

# Segment report labels. Dashboards depend on these exact spellings.
INDICATORS = {
    "age": "Age",
    "salary": "Salary",
    "t_net_margin": "Net margin",
    "t_sales": "Number of sales",
    "afiliation_days": "Affiliation days",
}
STATISTICS = {
    "mean_value": "Mean",
    "deviation": "St desviation",
    "min_value": "Min",
    "q25": "Perc. 25",
    "q50": "Perc. 50",
    "q75": "Perc. 75",
    "max_value": "Max",
}

CATEGORIES = ["entry_channel_most_freq", "segment", "customer_seniority"]


def segment_kpis(segmented_df: DataFrame) -> DataFrame:
    """Compute each cluster's size and five indicator means in a single aggregation."""
    return segmented_df.groupBy("cluster").agg(
        F.count("*").alias("n_customers"),
        *(
            stable_mean(name).alias(f"average_{name.removeprefix('t_')}")
            for name in INDICATORS
        ),
    )


def segment_summary(segmented_df: DataFrame) -> DataFrame:
    """Return each cluster's KPIs and its most frequent channel, segment and seniority."""
    modes_df = group_modes(segmented_df, ["cluster"], CATEGORIES).select(
        "cluster", *CATEGORIES
    )
    summary_df = segment_kpis(segmented_df).join(modes_df, "cluster")
    return summary_df.withColumnRenamed("entry_channel_most_freq", "entry_channel")


def segment_categorical_profile(segmented_df: DataFrame) -> DataFrame:
    """Return the distinct count, mode and mode frequency per cluster and categorical column."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}_nunique").alias("n_distinct"),
            F.col(name).alias("top_value"),
            F.col(f"{name}_count").alias("top_count"),
        )
        for name in CATEGORIES
    ]
    modes_df = group_modes(segmented_df, ["cluster"], CATEGORIES)
    return modes_df.select("cluster", F.inline(F.array(*profiles)))


def segment_report(segmented_df: DataFrame, k: int = N_SEGMENTS) -> DataFrame:
    """Report cluster size and seven exact statistics for five indicators, pivoted by cluster.

    An empty cluster has size 0 and null statistics.
    """
    report_rows = [
        (column, statistic, indicator, label)
        for column, indicator in INDICATORS.items()
        for statistic, label in STATISTICS.items()
    ]
    report_rows.append(("age", "n_values", "Cluster", "Size"))
    layout_df = create_literal_df(
        segmented_df.sparkSession,
        [(line_no, *row) for line_no, row in enumerate(report_rows)],
        "line_no int, column_name string, statistic string, indicator string, statistical string",
    )
    stats_df = (
        describe_exact(segmented_df, ["cluster"], list(INDICATORS))
        .unpivot(
            ["cluster", "column_name"], [*STATISTICS, "n_values"], "statistic", "value"
        )
        .groupBy("column_name", "statistic")
        .pivot("cluster", list(range(k)))
        .max("value")
    )
    empty_default = F.when(F.col("statistic") == "n_values", 0.0)
    cluster_cols = [
        F.coalesce(str(c), empty_default).alias(f"cluster_{c}") for c in range(k)
    ]
    return (
        layout_df.join(stats_df, ["column_name", "statistic"], "left")
        .repartition(1)
        .sortWithinPartitions("line_no")
        .select("indicator", "statistical", *cluster_cols)
    )


def rename_cluster_columns(
    report_df: DataFrame, names: Sequence[str] | None
) -> DataFrame:
    """Rename the segment report's cluster columns to ``names``, if provided."""
    return report_df.toDF("indicator", "statistical", *names) if names else report_df


def approx_segment_quartiles(segmented_df: DataFrame) -> DataFrame:
    """Compute exact min/max and single-pass approximate quartiles per cluster and indicator."""
    quartiles_df = describe_approx(segmented_df, ["cluster"], list(INDICATORS))
    return quartiles_df.withColumnRenamed("n_values", "n_customers")


def round_for_dashboard(segmented_df: DataFrame) -> DataFrame:
    """Round activity and salary to two decimal places and margins to whole euros."""
    two_decimal_cols = ["act_cust_most_freq", "act_cust_std", "salary"]
    return segmented_df.withColumns(
        {name: round_half_even(name, 2) for name in two_decimal_cols}
        | {name: round_to_bigint(name) for name in ["t_net_margin", "mean_net_margin"]}
    )


def segment_monthly_sales(segmented_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Aggregate sales, buyers and margin per cluster and month.

    Sales are pre-aggregated by buyer and month, which reduces a pooled account to one row per month.
    """
    buyer_months_df = sales_df.groupBy(
        F.col("cid").alias("pk_cid"), F.last_day("month_sale").alias("month_end")
    ).agg(F.count("*").alias("n_sales"), stable_sum("net_margin").alias("margin"))
    return (
        buyer_months_df.join(segmented_df.select("pk_cid", "cluster"), "pk_cid")
        .groupBy("cluster", "month_end")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.count("*").alias("n_buyers"),
            stable_sum("margin").alias("total_margin"),
        )
    )


def segment_product_holding(
    segmented_df: DataFrame, holdings_df: DataFrame
) -> DataFrame:
    """Return each cluster's share that ever held each product, with ``lift`` over all customers."""
    product_window = Window.partitionBy("product")
    overall_share = F.sum("n_holders").over(product_window) / F.sum("n_customers").over(
        product_window
    )
    return (
        segmented_df.select("pk_cid", "cluster")
        .join(ever_held_flags(holdings_df), "pk_cid", "left")
        .groupBy("cluster")
        .agg(
            F.count("*").alias("n_customers"),
            *(F.expr(f"count_if({flag} = 1) AS {flag}") for flag in PRODUCT_FLAGS),
        )
        .unpivot(
            ["cluster", "n_customers"], list(PRODUCT_FLAGS), "product", "n_holders"
        )
        .select("cluster", "product", "n_customers", "n_holders")
        .withColumn("holder_share", F.col("n_holders") / F.col("n_customers"))
        .withColumn("lift", F.try_divide("holder_share", overall_share))
    )
