"""Jobs that upsert a monthly delivery, including corrections to earlier months, into stored tables.

On its first run, a job initializes its ``DeliveryStore`` under ``stores/`` from the input tables;
later runs need only the delivery. Applying a delivery is idempotent, and an interrupted run leaves
the previous state readable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.concurrency import map_concurrently, run_concurrently
from patronscope.functions.products import holding_count
from patronscope.jobs.runs import Run
from patronscope.operators.joins import union_all
from patronscope.plans import holdings
from patronscope.plans.features import (
    PROPENSITY,
    UNIQUE_KEY_PLANS,
    Profile,
    build_customer_table,
    build_rollups,
)
from patronscope.sources import deliveries
from patronscope.sources.delivery_store import MERGE_RULES, DeliveryStore
from patronscope.sources.outputs import write_table
from patronscope.sources.schemas import (
    CATALOG,
    DEMOGRAPHICS,
    HOLDINGS,
    INPUT_TABLES,
    SALES,
    SNAPSHOT_KEY,
    TableSpec,
)
from patronscope.sources.scratch import materialize

# Output paths, relative to the output directory. A single-table store is named after its table.
STORES_PATH = "stores"
INPUT_STORE_PATH = "stores/inputs"
HOLDING_FEATURE_STORE_PATH = "stores/holding_features"
REFRESHED_FEATURES_PATH = "refreshed_features"


def _open_store_and_parse_feeds(
    run: Run, store_path: str, tables: Sequence[TableSpec]
) -> tuple[DeliveryStore, dict[TableSpec, DataFrame]]:
    """Return the store, created from the run's inputs if missing, and each table's parsed feed."""
    store = DeliveryStore(run.spark, run.path(store_path))
    lines = deliveries.read_delivery(run.spark, run.input_dir)
    parsed_feeds, _ = run_concurrently(
        run.spark,
        lambda: map_concurrently(
            run.spark, lambda t: deliveries.parse_feed(lines, t), tables
        ),
        lambda: store.create(run.inputs, tables),
    )
    return store, dict(zip(tables, parsed_feeds, strict=True))


def _upsert(run: Run, table: TableSpec) -> DataFrame:
    """Upsert the feed; return the current row per key with its ``outcome`` and ``previous`` row."""
    store, feeds = _open_store_and_parse_feeds(
        run, f"{STORES_PATH}/{table.name}", [table]
    )
    merge_result = store.merge(feeds)[table]
    merge_key = MERGE_RULES[table].key
    replaced = merge_result.removed.select(*merge_key, F.struct("*").alias("previous"))
    outcome = F.when(F.isnull("previous"), "inserted").otherwise("updated")
    changes = (
        merge_result.added.select(*merge_key)
        .join(replaced, merge_key, "left")
        .withColumn("outcome", outcome)
    )
    return (
        store.rows(table)
        .read()
        .join(changes, merge_key, "left")
        .fillna("kept", "outcome")
    )


def demographics_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert demographics by customer and month, marking each row as inserted, updated or kept."""
    return _upsert(Run(spark, input_dir, output_dir), DEMOGRAPHICS).drop("previous")


def sales_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert sales; return the latest row per sale with its outcome and any pre-update margin."""
    merged = _upsert(Run(spark, input_dir, output_dir), SALES)
    return merged.withColumn("previous_margin", F.col("previous.net_margin")).drop(
        "previous"
    )


def holdings_month_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the stored holdings of every delivered customer and month, and summarise each month.

    A key may have multiple rows, e.g. a pooled account. Files for other months are not rewritten.
    """
    run = Run(spark, input_dir, output_dir)
    month_column = "pk_partition"
    store, feeds = _open_store_and_parse_feeds(
        run, f"{STORES_PATH}/{HOLDINGS.name}", [HOLDINGS]
    )
    merge_result = store.merge(feeds)[HOLDINGS]
    return (
        store.inputs()
        .holdings.groupBy(month_column)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("pk_cid").alias("n_customers"),
            F.sum(holding_count()).alias("products_held"),
        )
        .join(
            merge_result.removed.groupBy(month_column).agg(
                F.count("*").alias("rows_removed")
            ),
            month_column,
            "left",
        )
        .join(
            merge_result.added.groupBy(month_column).agg(
                F.count("*").alias("rows_added")
            ),
            month_column,
            "left",
        )
        .fillna(0)
    )


def delivery_refresh_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    profile: Profile = PROPENSITY,
) -> DataFrame:
    """Merge a delivery into all five stored inputs at once, and rebuild the customer features.

    ``n_delivered`` counts each customer's valid lines in the delivery, including superseded ones.
    """
    run = Run(spark, input_dir, output_dir)
    store, feeds = _open_store_and_parse_feeds(run, INPUT_STORE_PATH, INPUT_TABLES)
    store.merge(feeds)
    customer_id_dfs = [
        deliveries.accepted_rows(parsed_feed)
        .withColumnRenamed("cid", "pk_cid")
        .select("pk_cid")
        for table, parsed_feed in feeds.items()
        if table != CATALOG
    ]
    delivered_counts = (
        union_all(customer_id_dfs)
        .groupBy("pk_cid")
        .agg(F.count("*").alias("n_delivered"))
    )
    # The store keeps one activity row and one demographics row per customer and month.
    rollups = build_rollups(store.inputs(), plans=UNIQUE_KEY_PLANS)
    customers = build_customer_table(rollups, profile).join(
        delivered_counts, "pk_cid", "left"
    )
    return write_table(
        customers.fillna(0, "n_delivered"), run.path(REFRESHED_FEATURES_PATH)
    )


def incremental_holding_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the delivery's new months to the stored holding features without reading the history.

    The store holds running totals, which can't be corrected retroactively. A month that is covered
    by the history or was already processed for the customer is therefore skipped and recorded in
    the ``left_out`` table. ``n_new_rows`` refers to the last delivery that contained a new month.
    """
    run = Run(spark, input_dir, output_dir)
    store = DeliveryStore(spark, run.path(HOLDING_FEATURE_STORE_PATH))
    parsed_feed = deliveries.parse_feed(
        deliveries.read_delivery(spark, input_dir), HOLDINGS
    )
    with store.change():
        features = store.table("features")
        if not features.exists():
            features.replace(holdings.init_incremental_features(run.inputs.holdings))
        if (delivered := store.take(HOLDINGS, parsed_feed)) is not None:
            monthly_totals = holdings.holding_totals(delivered, "pk_partition")
            saved_totals = features.read()
            new_totals = materialize(
                holdings.filter_unprocessed_months(monthly_totals, saved_totals)
            )
            skipped = monthly_totals.join(new_totals, SNAPSHOT_KEY, "anti").select(
                *SNAPSHOT_KEY, "n_rows"
            )
            store.table("left_out").append(skipped)
            if not new_totals.isEmpty():
                features.replace(
                    holdings.merge_monthly_totals(saved_totals, new_totals)
                )
    return holdings.features_from_totals(features.read(), ["n_rows", "n_new_rows"])
