"""Cleaned snapshots and per-customer features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.ml.encoding import unpivot_features
from patronscope.operators.joins import union_all
from patronscope.operators.profiling import collapse_duplicates, count_duplicates
from patronscope.plans import holdings, sales, snapshots
from patronscope.plans.features import (
    PROPENSITY,
    SEGMENTATION,
    build_customer_table,
    feature_matrix,
    preview_features,
    build_rollups,
)
from patronscope.sources.inputs import read_inputs
from patronscope.sources.scratch import materialize


def clean_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join activity and demographics of living domestic customers; add tenure and imputed salary."""
    return snapshots.clean_snapshots(read_inputs(spark, input_dir))


def customer_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate snapshots into one profile per customer, pooling rare channels and regions."""
    spells_df = materialize(snapshots.snapshot_spells(read_inputs(spark, input_dir)))
    return snapshots.customer_features(
        spells_df, snapshots.Cleaning.fit(spells_df, SEGMENTATION.pooling)
    )


def holding_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the number of products each customer has held over time."""
    return holdings.holding_features(read_inputs(spark, input_dir).holdings)


def holding_states(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct product combinations each customer has held."""
    return holdings.holding_states(read_inputs(spark, input_dir).holdings)


def sales_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each buyer's sales, margin, first and last purchase and most purchased product."""
    inputs = read_inputs(spark, input_dir)
    return sales.sales_features(sales.join_product_names(inputs.sales, inputs.catalog))


def propensity_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the unscaled per-customer features for the propensity models."""
    return build_customer_table(
        build_rollups(read_inputs(spark, input_dir)), PROPENSITY
    )


def segmentation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the encoded segmentation features, one row per customer and feature."""
    return unpivot_features(
        feature_matrix(read_inputs(spark, input_dir), SEGMENTATION), ["pk_cid"]
    )


def propensity_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the encoded propensity features, one row per customer and feature."""
    return unpivot_features(
        feature_matrix(read_inputs(spark, input_dir), PROPENSITY), ["pk_cid"]
    )


def feature_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview segmentation features for the five lowest customer IDs, one column per customer."""
    return preview_features(feature_matrix(read_inputs(spark, input_dir), SEGMENTATION))


def distinct_feature_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate customers by propensity features, returning each group's lowest ID and size."""
    deduplicated_df = collapse_duplicates(
        propensity_features(spark, input_dir), "pk_cid"
    )
    return deduplicated_df.withColumnRenamed("n_rows", "n_customers")


def duplicate_feature_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count duplicate rows in the sales and customer feature tables, ignoring customer ID."""
    return union_all(
        [
            count_duplicates(query(spark, input_dir), "pk_cid").select(
                F.lit(query.__name__).alias("table_name"), "*"
            )
            for query in (sales_features, customer_features)
        ]
    )
