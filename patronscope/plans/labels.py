"""Build labelled data for the propensity models and split it into training and holdout sets.

Each labelled row represents a customer in one holding state: the number of products they held and
a ``label`` indicating whether the target ``product`` was among them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.functions.products import product_flags_except
from patronscope.ml.encoding import encode, feature_columns
from patronscope.operators.joins import union_all
from patronscope.operators.profiling import share_within_group
from patronscope.operators.sampling import (
    build_holdout_assigner,
    holdout_split,
    undersample,
)
from patronscope.plans.features import (
    PROPENSITY,
    Profile,
    CustomerRollups,
    build_rollups,
)
from patronscope.plans.holdings import (
    holding_features,
    label_states,
    explode_product_labels,
)
from patronscope.plans.preparation import Preparation
from patronscope.plans.prospects import CAMPAIGN_PRODUCTS
from patronscope.plans.sales import join_product_names, sales_features
from patronscope.plans.snapshots import matched_customer_months
from patronscope.sources.inputs import Inputs
from patronscope.sources.scratch import materialize

LABELLED_PRODUCTS = (*CAMPAIGN_PRODUCTS, "long_term_deposit")
RARE_PRODUCTS = ("pension_plan", "emc_account")

# Uniquely identifies a row within a product.
ROW_KEY = ["pk_cid", "products_holding_sum", "label"]

SHARED_VIEW = "shared"


@dataclass(frozen=True)
class ProductView:
    """The rollups and label states used to model one or more products."""

    rollups: CustomerRollups
    states: DataFrame


def build_product_views(
    inputs: Inputs,
    rollups: CustomerRollups,
    products: Sequence[str],
    leak_free: bool = False,
) -> dict[str, ProductView]:
    """Build one shared view for all ``products``, or one view per product if ``leak_free``.

    To prevent target leakage, a per-product view excludes that product's flag and its sales
    (matched by catalog ID or name) from all features.
    """
    state_counts_df = rollups.states
    if not leak_free:
        return {
            SHARED_VIEW: ProductView(rollups, label_states(state_counts_df, products))
        }
    enriched_sales_df = join_product_names(inputs.sales, inputs.catalog)

    def build_leak_free_view(product: str) -> ProductView:
        is_target_id = F.col("product_id").eqNullSafe(CAMPAIGN_PRODUCTS.get(product))
        sales_df = sales_features(
            enriched_sales_df.filter(~is_target_id & (F.col("product_desc") != product))
        )
        holdings_df = holding_features(
            state_counts_df.withColumn(product, F.lit(0)), "n_rows"
        )
        states_df = label_states(
            state_counts_df, [product], product_flags_except(product)
        )
        return ProductView(
            replace(rollups, holdings=holdings_df, sales=sales_df), states_df
        )

    return {product: build_leak_free_view(product) for product in products}


def label_customers(
    view: ProductView, features_df: DataFrame, stored: bool = False
) -> DataFrame:
    """Return labelled rows for the customers in ``features_df``, using one join for all products.

    If ``stored``, the join result is materialized for reuse before it is exploded by product.
    """
    joined_df = view.states.join(features_df, "pk_cid")
    return explode_product_labels(materialize(joined_df) if stored else joined_df)


def fit_and_label(
    views: Mapping[str, ProductView],
    profile: Profile = PROPENSITY,
    complete_only: bool = False,
    stored: bool = False,
) -> tuple[dict[str, Preparation], DataFrame]:
    """Return a fitted ``Preparation`` per view and all views' labelled rows with their features."""
    fit_results = Preparation.fit_each(
        [view.rollups for view in views.values()], profile, complete_only
    )
    preparations, labelled_dfs = {}, []
    for (name, view), (preparation, customers_df) in zip(
        views.items(), fit_results, strict=True
    ):
        preparations[name] = preparation
        features_df = encode(preparation.encoder, customers_df, ["pk_cid"])
        labelled_dfs.append(label_customers(view, features_df, stored))
    return preparations, union_views(labelled_dfs)


def union_views(labelled_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the views' labelled rows, filling any one-hot column missing from a view with 0."""
    feature_cols = dict.fromkeys(
        name for df in labelled_dfs for name in feature_columns(df)
    )
    return union_all(
        [
            df.withColumns(
                {name: F.lit(0.0) for name in feature_cols if name not in df.columns}
            )
            for df in labelled_dfs
        ]
    )


def build_labelled_rows(
    inputs: Inputs,
    products: Sequence[str],
    profile: Profile = PROPENSITY,
    leak_free: bool = False,
) -> DataFrame:
    """Build the labelled rows with all features, materialized for reuse."""
    views = build_product_views(inputs, build_rollups(inputs), products, leak_free)
    return fit_and_label(views, profile, stored=True)[1]


def build_label_keys(inputs: Inputs, products: Sequence[str]) -> DataFrame:
    """Build the labelled rows without features, materialized for reuse."""
    customers_df = matched_customer_months(inputs).select("pk_cid").distinct()
    states_df = label_states(inputs.holdings, products).join(customers_df, "pk_cid")
    return materialize(explode_product_labels(states_df))


def class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return the row count and share of each observed label within each product."""
    counts_df = labelled_df.groupBy("product", "label").agg(
        F.count("*").alias("n_rows")
    )
    return counts_df.withColumn("share", share_within_group("n_rows", ["product"]))


def split_rows(labelled_df: DataFrame) -> DataFrame:
    """Add a row-level 64/16/20 ``split`` per product. A customer may appear in several splits."""
    return holdout_split(labelled_df, ROW_KEY, by=["product"])


def split_customers(labelled_df: DataFrame) -> DataFrame:
    """Add a customer-level 64/16/20 ``split``, so held-out customers never appear in training."""
    assign_split = build_holdout_assigner(
        materialize(labelled_df.select("pk_cid").distinct()), ["pk_cid"]
    )
    return assign_split(labelled_df.filter(F.isnotnull("pk_cid")))


def undersample_rare_products(split_df: DataFrame) -> DataFrame:
    """Add a ``kept`` flag that undersamples only the training rows of rare products."""
    is_candidate = (F.col("split") == "train") & F.col("product").isin(*RARE_PRODUCTS)
    return undersample(split_df, ROW_KEY, is_candidate, by=["product"])
