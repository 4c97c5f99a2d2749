"""Streaming jobs for the sales feed. The catalog is read as a static table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.functions.numeric import stable_sum
from patronscope.plans.sales import (
    features_from_totals,
    month_totals,
    join_product_names,
    sales_aggregates,
)
from patronscope.sources.inputs import read_table, stream_table
from patronscope.sources.schemas import CATALOG, SALES
from patronscope.sources.scratch import resolve_output_dir
from patronscope.sources.stores import VersionedTable
from patronscope.streaming.running import (
    run_available_now,
    deduplicate_stream,
    read_or_empty,
)


def stream_monthly_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate sales and margin by month and product, counting duplicate rows once."""
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/streams/monthly_sales"
    sales = deduplicate_stream(stream_table(spark, input_dir, SALES, files_per_batch))
    catalog = read_table(spark, input_dir, CATALOG)
    totals_table = VersionedTable(spark, f"{stream_dir}/totals")

    def compute_totals(df: DataFrame) -> DataFrame:
        return month_totals(join_product_names(df, catalog), "product_desc")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = compute_totals(batch_df)
        updated_totals = (
            batch_totals.unionByName(read_or_empty(totals_table, batch_totals))
            .groupBy("month_end", "product_desc")
            .agg(
                F.sum("t_month_sales").alias("t_month_sales"),
                stable_sum("t_month_netmargin").alias("t_month_netmargin"),
            )
        )
        totals_table.replace(updated_totals, batch_id)

    run_available_now(sales, stream_dir, write_batch)
    return read_or_empty(totals_table, compute_totals(sales))


def stream_sales_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert sales features for the customers with purchases in each micro-batch.

    State per customer is bounded: a few sums and a count per catalog product, regardless of volume.
    """
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/streams/sales_features"
    sales = stream_table(spark, input_dir, SALES, files_per_batch)
    features = features_from_totals(
        join_product_names(sales, read_table(spark, input_dir, CATALOG))
        .groupBy("cid")
        .agg(
            *sales_aggregates(),
            F.mode("product_id", deterministic=True).alias("product_moda"),
        )
    )
    features_table = VersionedTable(spark, f"{stream_dir}/features")
    run_available_now(
        features,
        stream_dir,
        lambda batch_df, batch_id: features_table.upsert(
            batch_df, ["pk_cid"], batch_id
        ),
    )
    return read_or_empty(features_table, features)
