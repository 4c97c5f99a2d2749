"""Build the exploration panel: one cleaned row per customer and month, with product holdings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.functions.dates import seniority
from patronscope.functions.numeric import count_rows
from patronscope.functions.products import (
    product_flags_except,
    holding_category,
    holding_count,
)
from patronscope.operators.categories import Pooling, top_values
from patronscope.operators.imputation import impute_mode
from patronscope.operators.joins import (
    broadcast_if_small,
    run_with_single_shuffle,
    join_all,
    salted_join,
    skew_join,
)
from patronscope.plans.snapshots import (
    activity_rows,
    eligible_rows,
    fit_salary_means,
    impute_salary,
)
from patronscope.sources.inputs import Inputs
from patronscope.sources.schemas import PRODUCT_FLAGS, SNAPSHOT_KEY
from patronscope.sources.scratch import materialize

_ROW_NUMBERS = ["activity_row", "demographics_row", "products_row"]
PANEL_COLUMNS = [
    *_ROW_NUMBERS,
    *SNAPSHOT_KEY,
    "entry_date",
    "entry_channel",
    "active_customer",
    "segment",
    "region_code",
    "gender",
    "age",
    "salary",
    *PRODUCT_FLAGS,
    "salary_imp",
    "total_products",
    "customer_category",
    "customer_seniority",
]

# Cleaning rules: mode imputation for nulls and pooling for rare categories.
IMPUTED_FLAGS = ("payroll", "pension_plan")
MODE_IMPUTED_COLUMNS = ("region_code", "gender", *IMPUTED_FLAGS)
POOLING = {"entry_channel": Pooling(10, "Others"), "region_code": Pooling(40, 99.0)}
UNKNOWN_SEGMENT = "Others"

# Frequency weight: the number of panel rows represented by a row of ``panel_counts``.
WEIGHT = "weight"

# Maps each derived column to its raw source columns.
_SOURCE_COLUMNS = {
    "salary_imp": ("salary", "age", "region_code"),
    "total_products": ("other_products", *IMPUTED_FLAGS),
    "customer_category": ("other_products", *IMPUTED_FLAGS),
    "customer_seniority": ("pk_cid", "entry_date"),
}


@dataclass(frozen=True)
class PanelCleaning:
    """Cleaning statistics fitted on the full panel, applicable to its rows or aggregated counts."""

    rankings: Mapping[str, Sequence]
    salary_means: DataFrame | None
    in_doubt: DataFrame | None

    @classmethod
    def fit(
        cls, df: DataFrame, output_cols: Sequence[str], weight_col: str | None = None
    ) -> "PanelCleaning":
        """Fit the statistics needed for ``output_cols`` on raw rows or aggregated counts."""
        impute_cols = [name for name in MODE_IMPUTED_COLUMNS if name in df.columns]
        category_limits = {
            name: rule.keep for name, rule in POOLING.items() if name in output_cols
        }
        # Imputation only makes the mode more frequent, so pooling can reuse the same ranking.
        rankings = top_values(
            df, dict.fromkeys(impute_cols, 1) | category_limits, weight_col
        )
        return cls(
            rankings,
            (
                fit_salary_means(_impute_modes(df, rankings), weight_col)
                if "salary_imp" in output_cols
                else None
            ),
            (
                _resolve_ambiguous_seniority(df, weight_col)
                if "customer_seniority" in output_cols
                else None
            ),
        )


def join_snapshot_tables(inputs: Inputs) -> DataFrame:
    """Join and materialize activity, demographics and holdings for eligible customers.

    Duplicate keys produce every matching combination. Each customer's months are co-located, so
    they compress well and can be partially aggregated before any later shuffle.
    """

    def join_unsalted(customer_key: Sequence[str], **dfs: DataFrame) -> DataFrame:
        return join_all(list(dfs.values()), [*customer_key, "pk_partition"])

    def join_salted(customer_key: Sequence[str], **dfs: DataFrame) -> DataFrame:
        return salted_join(dfs, [*customer_key, "pk_partition"])

    tables = {
        name: table.hint("merge")
        for name, table in _prepare_join_inputs(inputs).items()
    }
    return materialize(
        run_with_single_shuffle(join_unsalted, tables, ["pk_cid"], join_salted)
    )


def clean_panel(joined: DataFrame, cleaning: PanelCleaning | None = None) -> DataFrame:
    """Clean the output of ``join_snapshot_tables``, fitting ``cleaning`` on it if not provided."""
    cleaning = cleaning or PanelCleaning.fit(joined, PANEL_COLUMNS)
    return _clean(joined, PANEL_COLUMNS, cleaning).select(*PANEL_COLUMNS)


def exploration_panel(inputs: Inputs) -> DataFrame:
    """Build the cleaned panel from the input tables."""
    return clean_panel(join_snapshot_tables(inputs))


def count_joined_rows(joined: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group by the source columns of ``columns`` and materialize the row counts as ``weight``."""
    return materialize(
        joined.groupBy(*_resolve_source_columns(columns)).agg(
            F.count("*").alias(WEIGHT)
        )
    )


def clean_counts(
    counts_df: DataFrame, columns: Sequence[str], cleaning: PanelCleaning
) -> DataFrame:
    """Return the cleaned ``columns`` and their ``weight``.

    ``counts_df`` is the output of ``count_joined_rows`` and must include their source columns.
    """
    source_df = counts_df.select(*_resolve_source_columns(columns), WEIGHT)
    return _clean(source_df, columns, cleaning).select(*columns, WEIGHT)


def panel_counts(inputs: Inputs, columns: Sequence[str]) -> DataFrame:
    """Compute ``clean_counts`` for a single report without building the full panel.

    Only the required source columns are read. Each table is aggregated before the join, so pooled
    accounts are reduced map-side and duplicate keys don't cause join fan-out.
    """
    source_cols = _resolve_source_columns(columns)
    aggregated_dfs = [
        table.groupBy(
            *(
                column
                for column in table.columns
                if column in (*SNAPSHOT_KEY, *source_cols)
            )
        )
        .agg(F.count("*").alias(f"n_{name}"))
        .hint("merge")
        for name, table in _prepare_join_inputs(inputs).items()
    ]
    joined_row_count = F.sum(F.expr(" * ".join(f"n_{name}" for name in _ROW_NUMBERS)))
    counts_df = materialize(
        join_all(aggregated_dfs, SNAPSHOT_KEY)
        .groupBy(*source_cols)
        .agg(joined_row_count.alias(WEIGHT))
    )
    return clean_counts(
        counts_df, columns, PanelCleaning.fit(counts_df, columns, WEIGHT)
    )


def _resolve_source_columns(columns: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(
            source for name in columns for source in _SOURCE_COLUMNS.get(name, [name])
        )
    )


def _prepare_join_inputs(inputs: Inputs) -> dict[str, DataFrame]:
    other_product_count = holding_count(product_flags_except(*IMPUTED_FLAGS))
    holdings_df = inputs.holdings.withColumn("other_products", other_product_count)
    return {
        "activity_row": activity_rows(inputs.activity),
        "demographics_row": eligible_rows(inputs.demographics),
        "products_row": holdings_df.withColumnRenamed("row_no", "products_row"),
    }


def _impute_modes(df: DataFrame, rankings: Mapping[str, Sequence]) -> DataFrame:
    impute_cols = [name for name in MODE_IMPUTED_COLUMNS if name in df.columns]
    return impute_mode(df, {name: rankings[name] for name in impute_cols})


def _clean(
    df: DataFrame, output_cols: Sequence[str], cleaning: PanelCleaning
) -> DataFrame:
    """Clean the existing columns of ``df`` and derive any missing ``output_cols``."""
    rankings = cleaning.rankings
    pooling_rules = {
        name: rule for name, rule in POOLING.items() if name in output_cols
    }
    df = _impute_modes(df, rankings)
    if "segment" in output_cols:
        df = df.fillna(UNKNOWN_SEGMENT, "segment")
    if "other_products" in df.columns:
        total_products = F.col("other_products") + holding_count(IMPUTED_FLAGS)
        df = df.withColumn("total_products", total_products)
        df = df.withColumn("customer_category", holding_category("total_products"))
    cleaned_df = (
        impute_salary(df, cleaning.salary_means) if "salary_imp" in output_cols else df
    )
    if "customer_seniority" in output_cols:
        cleaned_df = _add_seniority(cleaned_df, df, cleaning.in_doubt)
    return cleaned_df.withColumns(
        {
            name: rule.vocabulary(rankings[name]).pool(name)
            for name, rule in pooling_rules.items()
        }
    )


def _resolve_ambiguous_seniority(df: DataFrame, weight_col: str | None) -> DataFrame:
    """Resolve seniority for customers with conflicting or missing entry dates.

    The earliest date is used. ``disagree`` flags conflicts and ``n_rows`` counts null dates.
    """
    earliest = seniority(F.min("entry_date"))
    latest = seniority(F.max("entry_date"))
    return materialize(
        df.groupBy("pk_cid")
        .agg(
            earliest.alias("customer_seniority"),
            (earliest != latest).alias("disagree"),
            count_rows(weight_col, F.isnull("entry_date")).alias("n_rows"),
        )
        .filter("disagree OR n_rows > 0")
    )


def _add_seniority(
    cleaned_df: DataFrame, source_df: DataFrame, ambiguous_df: DataFrame
) -> DataFrame:
    """Add customer seniority, avoiding a shuffle for rows that have an entry date.

    Seniority comes from the row's entry date unless the customer's dates conflict. Rows with a null
    date use a skew join on the customer key; a window would send a pooled account to one task.
    """
    seniority_col = "customer_seniority"
    is_undated = F.isnull("entry_date")
    overrides_df = broadcast_if_small(
        ambiguous_df.filter("disagree").select("pk_cid", seniority_col)
    )
    dated_df = (
        cleaned_df.filter(~is_undated)
        .join(overrides_df, "pk_cid", "left")
        .withColumn(seniority_col, F.coalesce(seniority_col, seniority("entry_date")))
    )
    # Full panel rows are identified by their row numbers, aggregated rows by their values.
    id_cols = [
        column for column in source_df.columns if column in _ROW_NUMBERS
    ] or source_df.columns
    undated_df = cleaned_df.filter(is_undated).withColumn("_row", F.xxhash64(*id_cols))
    lookup_df, counts_df = (
        ambiguous_df.select("pk_cid", column) for column in (seniority_col, "n_rows")
    )
    return dated_df.unionByName(
        skew_join(undated_df, lookup_df, counts_df, "_row").drop("_row")
    )
