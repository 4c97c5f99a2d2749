"""Reports on the sales table."""

from pyspark.sql import DataFrame, SparkSession

from patronscope.operators import timeseries
from patronscope.plans import sales
from patronscope.sources.inputs import read_inputs


def _load_named_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = read_inputs(spark, input_dir)
    return sales.join_product_names(inputs.sales, inputs.catalog)


def sales_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the sales table's row count, date range, buyers and catalog coverage."""
    inputs = read_inputs(spark, input_dir)
    return sales.sales_overview(inputs.sales, inputs.catalog)


def monthly_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate sales and net margin per calendar month, including months with no sales."""
    return sales.monthly_sales(_load_named_sales(spark, input_dir))


def top_products_by_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top five products by sales count."""
    return sales.top_products_by_sales(_load_named_sales(spark, input_dir))


def top_products_by_margin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top five products by net margin."""
    return sales.top_products_by_margin(_load_named_sales(spark, input_dir))


def product_month_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute sales and mean margin per product and month, with a 95% confidence interval."""
    return sales.product_month_trend(_load_named_sales(spark, input_dir))


def bootstrap_margin_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals of each product's monthly mean margin, for skewed data."""
    return sales.bootstrap_margin_intervals(_load_named_sales(spark, input_dir))


def approx_distinct_buyers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per product."""
    return sales.approx_distinct_buyers(read_inputs(spark, input_dir).sales)


def _load_product_series(spark: SparkSession, input_dir: str) -> DataFrame:
    return timeseries.monthly_series(
        _load_named_sales(spark, input_dir), ["product_desc"], "month_sale"
    )


def sales_autocorrelation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the autocorrelation of each product's monthly sales."""
    acf_df = timeseries.autocorrelation(
        _load_product_series(spark, input_dir), ["product_desc"]
    )
    return acf_df.withColumnRenamed("lag", "lag_months")


def sales_partial_autocorrelation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the partial autocorrelation of each product's monthly sales, up to lag 7."""
    pacf_df = timeseries.partial_autocorrelation(
        _load_product_series(spark, input_dir), ["product_desc"]
    )
    return pacf_df.withColumnRenamed("lag", "lag_months")
