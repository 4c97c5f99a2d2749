"""Class balance and training splits of the labelled rows. These queries compute no features."""

from pyspark.sql import DataFrame, SparkSession

from patronscope.operators.sampling import assign_folds
from patronscope.plans import labels
from patronscope.plans.labels import (
    LABELLED_PRODUCTS,
    RARE_PRODUCTS,
    ROW_KEY,
    build_label_keys,
)
from patronscope.plans.models import TRIAL_PRODUCT
from patronscope.plans.prospects import CAMPAIGN_PRODUCTS
from patronscope.sources.inputs import read_inputs


def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the class distribution of holders and non-holders in each product's labelled rows."""
    return labels.class_balance(
        build_label_keys(read_inputs(spark, input_dir), LABELLED_PRODUCTS)
    )


def holdout_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each campaign product's rows 64/16/20 into train, test and validation sets."""
    return labels.split_rows(
        build_label_keys(read_inputs(spark, input_dir), list(CAMPAIGN_PRODUCTS))
    )


def holdout_split_by_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each campaign product's rows, keeping each customer's rows in the same split."""
    keys_df = build_label_keys(read_inputs(spark, input_dir), list(CAMPAIGN_PRODUCTS))
    return labels.split_customers(keys_df)


def undersample_training(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split the rare products' rows and flag those retained by undersampling."""
    keys_df = build_label_keys(read_inputs(spark, input_dir), RARE_PRODUCTS)
    return labels.undersample_rare_products(labels.split_rows(keys_df))


def kfold_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign the trial product's rows to five cross-validation folds, with ten repeats."""
    keys_df = build_label_keys(read_inputs(spark, input_dir), [TRIAL_PRODUCT])
    return assign_folds(keys_df.drop("product"), ROW_KEY, folds=5, repeats=10)
