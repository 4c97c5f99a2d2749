"""Build the customer table and encoded feature matrix for segmentation and propensity models.

The two use cases differ only in configuration, which is defined by a ``Profile``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from patronscope.concurrency import map_concurrently
from patronscope.functions.dates import NEW_CUSTOMER_START_DATE, date_key
from patronscope.ml.encoding import (
    FeatureEncoder,
    FeatureEncoderModel,
    encode,
    unpivot_features,
)
from patronscope.operators.categories import Pooling
from patronscope.operators.ordering import top_rows
from patronscope.operators.profiling import columns_of_type
from patronscope.plans.holdings import (
    UNDEFINED_STDDEV,
    holding_state_counts,
    holding_features,
)
from patronscope.plans.sales import join_product_names, sales_features
from patronscope.plans.snapshots import Cleaning, customer_features, snapshot_spells
from patronscope.sources.inputs import Inputs
from patronscope.sources.scratch import materialize


@dataclass(frozen=True)
class Profile:
    """Customer table configuration for one use case.

    ``with_history`` adds the entry date, the first and last sale and the most purchased product.
    Customers who first joined on or after ``new_from`` are classified as 'New'.
    """

    pooling: Mapping[str, Pooling]
    undefined_activity_deviation: float
    with_history: bool
    one_hot: tuple[str, ...]
    ordinal: tuple[str, ...] = ("region_code", "customer_seniority")
    new_from: date = NEW_CUSTOMER_START_DATE

    def keeping(self, category_limits: Mapping[str, int]) -> "Profile":
        """Return a copy that overrides how many categories the given pooled columns retain."""
        if unknown_cols := category_limits.keys() - self.pooling.keys():
            raise ValueError(f"Not a pooled column: {', '.join(sorted(unknown_cols))}")
        overrides = {
            name: replace(self.pooling[name], keep=limit)
            for name, limit in category_limits.items()
        }
        return replace(self, pooling={**self.pooling, **overrides})


# Each profile sets how many categories to retain per column and the replacement for the rest.
SEGMENTATION = Profile(
    pooling={"entry_channel": Pooling(10, "Others"), "region_code": Pooling(40, 99.0)},
    undefined_activity_deviation=0.0,
    with_history=False,
    one_hot=("entry_channel_most_freq", "segment"),
)
PROPENSITY = Profile(
    pooling={
        "entry_channel": Pooling(10, "ZZZ"),
        "region_code": Pooling(45, 99.0),
        "segment": Pooling(2, "03 - Other"),
    },
    undefined_activity_deviation=UNDEFINED_STDDEV,
    with_history=True,
    one_hot=("entry_channel_most_freq", "segment", "product_moda"),
)


@dataclass(frozen=True)
class CustomerRollups:
    """Input tables aggregated to a few rows per customer, shared by all profiles."""

    spells: DataFrame
    holdings: DataFrame
    sales: DataFrame
    states: DataFrame


# Rollups computed directly from the inputs. Holding features are derived from the states rollup.
ROLLUP_PLANS: dict[str, Callable[[Inputs], DataFrame]] = {
    "spells": snapshot_spells,
    "states": lambda inputs: holding_state_counts(inputs.holdings),
    "sales": lambda inputs: sales_features(
        join_product_names(inputs.sales, inputs.catalog)
    ),
}
# The same rollups for inputs whose activity and demographics are unique by customer and month.
UNIQUE_KEY_PLANS = ROLLUP_PLANS | {"spells": partial(snapshot_spells, unique_keys=True)}


def _materialize_if_reused(name: str, table: DataFrame) -> DataFrame:
    return materialize(table) if name in ("spells", "states") else table


def build_rollups(
    inputs: Inputs,
    persist_fn: Callable[[str, DataFrame], DataFrame] = _materialize_if_reused,
    plans: Mapping[str, Callable[[Inputs], DataFrame]] = ROLLUP_PLANS,
) -> CustomerRollups:
    """Build each rollup and pass it to ``persist_fn`` with its name.

    The default ``persist_fn`` assumes that the rollups have a single consumer.
    """

    def build_rollup(name: str) -> tuple[str, DataFrame]:
        return name, persist_fn(name, plans[name](inputs))

    tables = dict(map_concurrently(inputs.activity.sparkSession, build_rollup, plans))
    holdings_df = persist_fn("holdings", holding_features(tables["states"], "n_rows"))
    return CustomerRollups(holdings=holdings_df, **tables)


def build_customer_table(
    rollups: CustomerRollups,
    profile: Profile,
    complete_only: bool = False,
    cleaning: Cleaning | None = None,
) -> DataFrame:
    """Build profile, holding and sales features per customer with eligible snapshots and holdings.

    Numeric nulls are filled with 0, so non-buyers have zero sales. ``complete_only`` drops rows
    with nulls instead, leaving only past buyers. All three feature sets have one row per customer
    before joining, so there are no hot keys. If omitted, ``cleaning`` is fitted on the spells.
    """
    cleaning = cleaning or Cleaning.fit(rollups.spells, profile.pooling)
    features_df = customer_features(rollups.spells, cleaning, profile.new_from)
    return join_holdings_and_sales(features_df, rollups, profile, complete_only)


def join_holdings_and_sales(
    features_df: DataFrame,
    rollups: CustomerRollups,
    profile: Profile,
    complete_only: bool = False,
) -> DataFrame:
    """Build the customer table from precomputed ``customer_features`` of ``rollups.spells``."""
    customers_df = (
        features_df.join(rollups.holdings, "pk_cid")
        .join(rollups.sales, "pk_cid", "left")
        .fillna(profile.undefined_activity_deviation, "act_cust_std")
    )
    if profile.with_history:
        customers_df = customers_df.withColumn("entry_date_int", date_key("entry_date"))
    else:
        customers_df = customers_df.drop("first_sale", "last_sale", "product_moda")
    customers_df = customers_df.drop("entry_date")
    return customers_df.dropna() if complete_only else customers_df.fillna(0)


def fit_encoder(customers_df: DataFrame, profile: Profile) -> FeatureEncoderModel:
    """Fit categorical encoding and numeric scaling. The ID, cluster and region are not scaled."""
    numeric_cols = columns_of_type(
        customers_df, NumericType, exclude=["pk_cid", "cluster", "region_code"]
    )
    return FeatureEncoder(numeric_cols, profile.one_hot, profile.ordinal).fit(
        customers_df
    )


def feature_matrix(inputs: Inputs, profile: Profile) -> DataFrame:
    """Return ``pk_cid`` and one column per feature, using an encoder fitted on all customers."""
    customers_df = materialize(build_customer_table(build_rollups(inputs), profile))
    return encode(fit_encoder(customers_df, profile), customers_df, ["pk_cid"])


def preview_features(features_df: DataFrame, n: int = 5) -> DataFrame:
    """Return one row per feature, with values for the ``n`` customers with the lowest IDs."""
    unpivoted_df = unpivot_features(top_rows(features_df, ["pk_cid"], n), ["place"])
    ranks = list(range(1, n + 1))
    pivoted_df = unpivoted_df.groupBy("feature").pivot("place", ranks).max("value")
    return pivoted_df.toDF("feature", *(f"customer_{rank}" for rank in ranks))
