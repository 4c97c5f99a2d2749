"""Data quality reports on the input tables, for review before a pipeline run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.functions.numeric import count_rows
from patronscope.operators.joins import broadcast_if_small, union_all
from patronscope.operators.profiling import profile_columns
from patronscope.plans.snapshots import is_eligible
from patronscope.sources import schemas
from patronscope.sources.inputs import Inputs
from patronscope.sources.schemas import PRODUCT_FLAGS, SNAPSHOT_KEY, TableSpec
from patronscope.sources.scratch import materialize


def table_profile(inputs: Inputs) -> DataFrame:
    """Profile each input table, returning one row per data column."""
    return union_all(
        [
            profile_columns(inputs.load(table).select(*table.data_columns)).select(
                F.lit(table.name).alias("table_name"), "*"
            )
            for table in schemas.INPUT_TABLES
        ]
    )


def _unpivot_violations(table: TableSpec, counts_df: DataFrame) -> DataFrame:
    """Unpivot violation counts from one column per rule to one row per rule."""
    violations_df = counts_df.unpivot([], counts_df.columns, "rule", "violations")
    return violations_df.select(F.lit(table.name).alias("table_name"), "*")


def _count_row_violations(
    inputs: Inputs,
    table: TableSpec,
    key_cols: Sequence[str],
    rules: Mapping[str, Column],
) -> DataFrame:
    """Count duplicate keys, duplicate rows and violations of ``rules``.

    Duplicate rows always share a key, so full rows are compared only for duplicate keys.
    """
    df = inputs.load(table)
    row_count = F.count("*").alias("copies")
    duplicate_count = F.zeroifnull(F.sum(F.col("copies") - 1))
    duplicate_keys_df = materialize(
        df.groupBy(*key_cols).agg(row_count).filter("copies > 1")
    )
    # Joining on hashes is null-safe. Collisions only add unique rows, which don't affect the count.
    key_hashes_df = broadcast_if_small(
        duplicate_keys_df.select(F.xxhash64(*key_cols).alias("_key"))
    )
    candidates_df = df.withColumn("_key", F.xxhash64(*key_cols)).join(
        key_hashes_df, "_key", "semi"
    )
    count_dfs = [
        duplicate_keys_df.agg(duplicate_count.alias("repeated_key")),
        candidates_df.groupBy(*table.data_columns)
        .agg(row_count)
        .agg(duplicate_count.alias("repeated_row")),
    ]
    if rules:
        count_dfs.append(
            df.agg(
                *(
                    F.count_if(is_violation).alias(name)
                    for name, is_violation in rules.items()
                )
            )
        )
    return union_all([_unpivot_violations(table, counts_df) for counts_df in count_dfs])


def _count_orphan_sales(
    sales_df: DataFrame, key_col: str, reference_df: DataFrame, rule: str
) -> DataFrame:
    """Count sales whose key is not in ``reference_df``, reducing both sides to unique keys first."""
    unmatched_df = (
        sales_df.groupBy(key_col)
        .count()
        .join(reference_df.toDF(key_col).distinct(), key_col, "left_anti")
    )
    return _unpivot_violations(
        schemas.SALES, unmatched_df.agg(count_rows("count").alias(rule))
    )


def _any_invalid_flag(flags: Sequence[str]) -> Column:
    return F.expr(
        " OR ".join(f"{flag} IS NULL OR {flag} NOT IN (0, 1)" for flag in flags)
    )


def validate_inputs(inputs: Inputs) -> DataFrame:
    """Count data quality violations per input table and rule."""
    activity_rules = {
        "bad_flag": _any_invalid_flag(["active_customer"]),
        "entry_after_snapshot": F.col("entry_date") > F.col("pk_partition"),
    }
    holding_rules = {"bad_flag": _any_invalid_flag(PRODUCT_FLAGS)}
    product_ids_df = inputs.catalog.select("pk_product_id")
    customer_ids_df = inputs.activity.select("pk_cid")
    return union_all(
        [
            _count_row_violations(
                inputs, schemas.ACTIVITY, SNAPSHOT_KEY, activity_rules
            ),
            _count_row_violations(inputs, schemas.DEMOGRAPHICS, SNAPSHOT_KEY, {}),
            _count_row_violations(
                inputs, schemas.HOLDINGS, SNAPSHOT_KEY, holding_rules
            ),
            _count_row_violations(inputs, schemas.SALES, ["pk_sale"], {}),
            _count_orphan_sales(
                inputs.sales, "product_id", product_ids_df, "unknown_product"
            ),
            _count_orphan_sales(
                inputs.sales, "cid", customer_ids_df, "unknown_customer"
            ),
        ]
    )


def join_coverage(inputs: Inputs) -> DataFrame:
    """Count customers per month in each snapshot table, in all three, and eligible among those.

    The tables are unioned rather than joined, so duplicate keys don't cause fan-out.
    """
    activity_bit = 1
    demographics_bit = 2
    holdings_bit = 4
    eligible_bit = 8
    bitmasks = {
        "in_activity": activity_bit,
        "in_demographics": demographics_bit,
        "in_products": holdings_bit,
        "in_all": activity_bit | demographics_bit | holdings_bit,
        "eligible": activity_bit | eligible_bit | holdings_bit,
    }
    demographics_mask = F.when(
        is_eligible(), demographics_bit | eligible_bit
    ).otherwise(demographics_bit)
    presence_df = union_all(
        [
            inputs.activity.select(*SNAPSHOT_KEY, F.lit(activity_bit).alias("mark")),
            inputs.demographics.select(*SNAPSHOT_KEY, demographics_mask.alias("mark")),
            inputs.holdings.select(*SNAPSHOT_KEY, F.lit(holdings_bit).alias("mark")),
        ]
    )
    return (
        presence_df.groupBy(*SNAPSHOT_KEY)
        .agg(F.bit_or("mark").alias("marks"))
        .groupBy("pk_partition")
        .agg(
            F.count("*").alias("in_any"),
            *(
                F.count_if(F.col("marks").bitwiseAND(mask) == mask).alias(name)
                for name, mask in bitmasks.items()
            ),
        )
    )
