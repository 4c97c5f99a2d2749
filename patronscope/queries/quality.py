"""Data quality reports for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from patronscope.plans import quality
from patronscope.sources.inputs import read_inputs


def table_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the size, column types and completeness of the five input tables."""
    return quality.table_profile(read_inputs(spark, input_dir))


def join_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count customers per month retained by the snapshot joins and the eligibility filter."""
    return quality.join_coverage(read_inputs(spark, input_dir))
