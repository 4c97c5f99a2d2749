"""Customer product holdings across all months, with no filter on country or deceased status.

A pooled account can be a hot key with a large share of the rows. Every aggregation here keeps a
small buffer per key, so such an account is reduced map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.functions.numeric import count_rows, stddev_from_sums
from patronscope.functions.products import is_held, holding_count
from patronscope.sources.schemas import PRODUCT_FLAGS, SNAPSHOT_KEY

# Sentinel for the standard deviation of a customer with only one row.
UNDEFINED_STDDEV = -1.0

# Aggregation state stored alongside the features to support incremental monthly updates.
_STATE_COLUMNS = [
    "n_rows",
    "products",
    "squares",
    "most",
    "fewest",
    "last_month",
    "added",
    "n_new_rows",
]


def holding_totals(
    holdings_df: DataFrame, *by: str, weight: str | None = None
) -> DataFrame:
    """Compute mergeable aggregates of product counts, grouped by customer and ``by``."""
    count = F.col("count")
    weighted_count = count if weight is None else count * F.col(weight)
    return (
        holdings_df.withColumn("count", holding_count())
        .groupBy("pk_cid", *by)
        .agg(
            count_rows(weight).alias("n_rows"),
            F.sum(weighted_count).alias("products"),
            F.sum(weighted_count * count).alias("squares"),
            F.max(count).alias("most"),
            F.min(count).alias("fewest"),
            F.max("pk_partition").alias("last_month"),
        )
    )


def init_incremental_features(history_df: DataFrame) -> DataFrame:
    """Return ``holding_features`` with totals, the history's ``last_month`` and empty ``added``."""
    initial_state = {
        "added": F.array().cast("array<date>"),
        "n_new_rows": F.lit(0).cast("bigint"),
    }
    return features_from_totals(
        holding_totals(history_df).withColumns(initial_state), _STATE_COLUMNS
    )


def filter_unprocessed_months(
    monthly_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return customer-months after the initial history that are not yet recorded in ``added``."""
    history_end = existing_df.select(F.max("last_month")).scalar()
    processed_df = existing_df.select(
        "pk_cid", F.explode("added").alias("pk_partition")
    )
    recent_df = monthly_df.filter(
        F.coalesce(F.col("pk_partition") > history_end, F.lit(True))
    )
    return recent_df.join(processed_df, SNAPSHOT_KEY, "left_anti")


def merge_monthly_totals(existing_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Merge monthly ``holding_totals`` into the state created by ``init_incremental_features``.

    ``n_new_rows`` counts the source rows added by this merge.
    """
    updates_df = monthly_df.withColumns(
        {"added": F.array("pk_partition"), "n_new_rows": F.col("n_rows")}
    )
    combined_df = existing_df.drop("n_new_rows").unionByName(
        updates_df.drop("last_month"), allowMissingColumns=True
    )
    merged_df = combined_df.groupBy("pk_cid").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "products", "squares")),
        F.max("most").alias("most"),
        F.min("fewest").alias("fewest"),
        F.max("last_month").alias("last_month"),
        F.flatten(F.collect_list("added")).alias("added"),
        F.zeroifnull(F.sum("n_new_rows")).alias("n_new_rows"),
    )
    return features_from_totals(merged_df, _STATE_COLUMNS)


def features_from_totals(
    totals_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Derive the holding features from the totals and append ``passthrough_cols``."""
    stddev = stddev_from_sums(F.col("n_rows"), F.col("products"), F.col("squares"))
    return totals_df.select(
        "pk_cid",
        (F.col("products") / F.col("n_rows")).alias("mean_products_contracted"),
        F.coalesce(stddev, F.lit(UNDEFINED_STDDEV)).alias("std_products_contracted"),
        F.col("most").alias("max_products_contracted"),
        F.col("fewest").alias("min_products_contracted"),
        *passthrough_cols,
    )


def holding_features(holdings_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the mean, sample standard deviation, max and min of each customer's product count."""
    return features_from_totals(holding_totals(holdings_df, weight=weight))


def pack_states(holdings_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each row's customer ID with its product flags packed into a ``state`` bitmask.

    The packed form takes an eighth of the bytes in a shuffle or in streaming state.
    """
    bit_exprs = (
        f"int({flag} <=> 1) * {1 << bit}" for bit, flag in enumerate(PRODUCT_FLAGS)
    )
    return holdings_df.selectExpr(
        "pk_cid", f"{' + '.join(bit_exprs)} AS state", *passthrough_cols
    )


def unpack_states(states_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpack the bitmask from ``pack_states`` into one 0/1 column per flag, plus their sum."""
    flag_exprs = (
        f"int(bit_get(state, {bit})) AS {flag}"
        for bit, flag in enumerate(PRODUCT_FLAGS)
    )
    return states_df.selectExpr(
        "pk_cid",
        *flag_exprs,
        "bit_count(state) AS products_holding_sum",
        *passthrough_cols,
    )


def holding_state_counts(holdings_df: DataFrame) -> DataFrame:
    """Return ``holding_states`` with each state's latest month and its ``n_rows`` as a weight."""
    counts_df = (
        pack_states(holdings_df, "pk_partition")
        .groupBy("pk_cid", "state")
        .agg(F.max("pk_partition").alias("pk_partition"), F.count("*").alias("n_rows"))
    )
    return unpack_states(counts_df, "pk_partition", "n_rows")


def holding_states(holdings_df: DataFrame) -> DataFrame:
    """Return the distinct product combinations each customer has held, including the empty one."""
    return unpack_states(pack_states(holdings_df).distinct())


def ever_held_flags(holdings_df: DataFrame) -> DataFrame:
    """Return product flags per customer: 1 if they held the product in any month, else 0."""
    ever_held_df = (
        pack_states(holdings_df).groupBy("pk_cid").agg(F.bit_or("state").alias("state"))
    )
    return unpack_states(ever_held_df).drop("products_holding_sum")


def label_states(
    holdings_df: DataFrame,
    products: Sequence[str],
    flag_cols: Sequence[str] = PRODUCT_FLAGS,
) -> DataFrame:
    """Per customer and ``products_holding_sum`` of the ``counted`` flags, the labels ``seen``.

    One aggregate serves all products, and it leaves a customer at most 16 rows.
    """
    observed_labels = [
        F.sequence(F.min(is_held(product)), F.max(is_held(product)))
        for product in products
    ]
    return holdings_df.groupBy(
        "pk_cid", holding_count(flag_cols).alias("products_holding_sum")
    ).agg(
        F.map_from_arrays(F.lit(list(products)), F.array(*observed_labels)).alias(
            "seen"
        )
    )


def explode_product_labels(states_df: DataFrame) -> DataFrame:
    """Explode ``label_states`` to one row per ``product`` and ``label``, keeping other columns."""
    key_cols = ["product", "pk_cid", "products_holding_sum"]
    exploded_df = states_df.select("*", F.explode("seen").alias("product", "labels"))
    passthrough_cols = exploded_df.drop(*key_cols, "seen", "labels").columns
    return exploded_df.select(
        *key_cols, F.explode("labels").alias("label"), *passthrough_cols
    )
