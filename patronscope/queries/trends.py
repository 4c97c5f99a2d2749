"""Trend queries using aggregates that are robust to outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.concurrency import map_concurrently
from patronscope.operators.joins import union_all
from patronscope.operators.trends import RankRangeMean, trend
from patronscope.plans.sales import join_product_names
from patronscope.plans.snapshots import join_snapshots
from patronscope.sources.inputs import read_inputs

TRIMMED_MEAN = RankRangeMean(lambda n: (F.floor(n / 10), n - F.floor(n / 10)))


def custom_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the monthly median margin per product and trimmed mean salary per segment."""
    inputs = read_inputs(spark, input_dir)
    sales = join_product_names(inputs.sales, inputs.catalog)
    snapshots = join_snapshots(inputs.activity, inputs.demographics)
    trend_args = {
        "median_margin": (sales, "product_desc", "month_sale", "net_margin", "median"),
        "trimmed_salary": (
            snapshots,
            "segment",
            "pk_partition",
            "salary",
            TRIMMED_MEAN,
        ),
    }

    def compute_trend(name: str) -> DataFrame:
        return trend(*trend_args[name]).select(F.lit(name).alias("trend"), "*")

    return union_all(map_concurrently(spark, compute_trend, trend_args))
