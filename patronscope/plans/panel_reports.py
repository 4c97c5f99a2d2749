"""Customer reports. Counts are over panel rows, so each customer is counted once per month.

Each report takes a ``PanelProvider``, which returns the requested panel columns with a ``weight``.
This lets a report run on either shared summaries or ``panel_counts`` for just its own columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.concurrency import run_concurrently
from patronscope.functions.numeric import count_rows
from patronscope.functions.products import MULTIPLE_PRODUCTS, SINGLE_PRODUCT
from patronscope.operators.categories import value_counts
from patronscope.operators.distributions import density_curve, histogram
from patronscope.operators.intervals import mean_intervals
from patronscope.operators.ordering import running_totals
from patronscope.operators.profiling import crosstab, share_within_group
from patronscope.plans.panel import (
    WEIGHT,
    PanelCleaning,
    clean_counts,
    count_joined_rows,
)
from patronscope.sources.scratch import materialize

PanelProvider = Callable[[Sequence[str]], DataFrame]

# Chart settings: salary cap, bin counts, number of regions and tracked products.
SALARY_CAP = 300_000
SALARY_BINS = 50
AGE_BINS = 100
REGIONS_SHOWN = 40
TRACKED_PRODUCTS = [
    "pension_plan",
    "emc_account",
    "long_term_deposit",
    "debit_card",
    "securities",
    "credit_card",
]

_CATEGORIES = [SINGLE_PRODUCT, MULTIPLE_PRODUCTS]

# Grouping by these gives one row per spell (a period of unchanged attributes). The counts are
# sufficient to fit ``PanelCleaning`` and to build every non-monthly report.
SPELL_COLUMNS = [
    "pk_cid",
    "entry_date",
    "entry_channel",
    "active_customer",
    "region_code",
    "gender",
    "age",
    "salary_imp",
    "customer_category",
    "customer_seniority",
]
_MONTH_SUMMARY_COLUMNS = ["pk_partition", "customer_category", *TRACKED_PRODUCTS]

# Several reports share these summaries, so they are cleaned and aggregated from the spells once.
_GROUP_SUMMARY_COLUMNS = ["entry_channel", "region_code", "gender", "age"]
_SALARY_SUMMARY_COLUMNS = [
    "entry_channel",
    "region_code",
    "active_customer",
    "salary_imp",
]


def build_panel_provider(
    joined_df: DataFrame, spells_df: DataFrame, cleaning: PanelCleaning
) -> PanelProvider:
    """Build a ``PanelProvider`` that reads the smallest summary containing the requested columns.

    ``spells_df`` is the output of ``count_joined_rows`` for ``SPELL_COLUMNS``.
    """

    def build_summary(columns: Sequence[str]) -> DataFrame:
        grouped = clean_counts(spells_df, columns, cleaning).groupBy(*columns)
        return materialize(grouped.agg(count_rows(WEIGHT).alias(WEIGHT)))

    summaries = run_concurrently(
        joined_df.sparkSession,
        lambda: clean_counts(
            count_joined_rows(joined_df, _MONTH_SUMMARY_COLUMNS),
            _MONTH_SUMMARY_COLUMNS,
            cleaning,
        ),
        lambda: build_summary(_GROUP_SUMMARY_COLUMNS),
        lambda: build_summary(_SALARY_SUMMARY_COLUMNS),
    )

    def get_panel(columns: Sequence[str]) -> DataFrame:
        for summary in summaries:
            if set(columns) <= set(summary.columns):
                return summary.select(*columns, WEIGHT)
        return clean_counts(spells_df, columns, cleaning)

    return get_panel


def _filter_to_salary_cap(df: DataFrame) -> DataFrame:
    return df.filter(F.col("salary_imp") <= SALARY_CAP)


def salary_histogram(panel: PanelProvider) -> DataFrame:
    """Bin imputed salaries up to the cap; the long tail above it would flatten the chart."""
    return histogram(
        _filter_to_salary_cap(panel(["salary_imp"])), "salary_imp", SALARY_BINS, WEIGHT
    )


def age_histogram(panel: PanelProvider) -> DataFrame:
    """Bin non-null ages over their full range."""
    return histogram(panel(["age"]), "age", AGE_BINS, WEIGHT)


def density_curves(panel: PanelProvider) -> DataFrame:
    """Estimate kernel densities for the salary and age histograms, labelled by ``variable``."""
    salaries_df = panel(["salary_imp"])
    ages_df = panel(["age"])
    salary_density_df, age_density_df = run_concurrently(
        ages_df.sparkSession,
        lambda: density_curve(
            _filter_to_salary_cap(salaries_df), "salary_imp", weight=WEIGHT
        ),
        lambda: density_curve(ages_df, "age", weight=WEIGHT),
    )
    return salary_density_df.select(F.lit("salary").alias("variable"), "*").union(
        age_density_df.select(F.lit("age"), "*")
    )


def panel_value_counts(panel: PanelProvider) -> DataFrame:
    """Rank channels, genders and the top regions by frequency, breaking ties by ascending value."""
    columns = ["entry_channel", "gender", "region_code"]
    counts_df = value_counts(panel(columns), columns, weight=WEIGHT).withColumn(
        "place", F.lit(1)
    )
    rank = F.col("place_running")
    return (
        running_totals(
            counts_df, ["column_name"], [F.desc("n_rows"), *columns], ["place"]
        )
        .filter(F.isnull("region_code") | (rank <= REGIONS_SHOWN))
        .select(
            "column_name",
            rank.cast("int").alias("place"),
            F.coalesce("entry_channel", "gender").alias("text_value"),
            F.col("region_code").alias("number_value"),
            "n_rows",
        )
    )


def entries_by_date(panel: PanelProvider) -> DataFrame:
    """Count panel rows and distinct customers per entry date."""
    return (
        panel(["entry_date", "pk_cid"])
        .filter(F.isnotnull("entry_date"))
        .groupBy("entry_date")
        .agg(
            count_rows(WEIGHT).alias("n_rows"),
            F.count_distinct("pk_cid").alias("n_customers"),
        )
    )


def region_mean_intervals(panel: PanelProvider) -> DataFrame:
    """Compute the mean and 95% confidence interval per region and ``measure`` (salary, activity)."""
    measures = ["salary_imp", "active_customer"]
    df = panel(["region_code", *measures])
    unpivoted_df = df.unpivot(["region_code", WEIGHT], measures, "measure", "value")
    return mean_intervals(
        unpivoted_df, ["region_code", "measure"], "value", WEIGHT
    ).drop("n_rows")


def channel_salary_intervals(panel: PanelProvider) -> DataFrame:
    """Compute the mean uncapped salary and its 95% confidence interval per entry channel."""
    df = panel(["entry_channel", "salary_imp"])
    return mean_intervals(df, ["entry_channel"], "salary_imp", WEIGHT).drop("n_rows")


def monthly_holdings(panel: PanelProvider) -> DataFrame:
    """Count the panel rows holding each tracked product per month."""
    return (
        panel(["pk_partition", *TRACKED_PRODUCTS])
        .groupBy("pk_partition")
        .agg(
            *(
                count_rows(WEIGHT, F.col(flag) == 1).alias(flag)
                for flag in TRACKED_PRODUCTS
            )
        )
        .unpivot("pk_partition", TRACKED_PRODUCTS, "product", "holders")
    )


def category_by_month(panel: PanelProvider) -> DataFrame:
    """Count single-product rows and all other rows per month."""
    df = panel(["pk_partition", "customer_category"])
    counts_df = crosstab(df, "pk_partition", "customer_category", _CATEGORIES, WEIGHT)
    return counts_df.toDF("pk_partition", "single_product", "multiple_products")


def seniority_category_crosstab(panel: PanelProvider) -> DataFrame:
    """Cross-tabulate seniority by observed product category, with counts and row percentages."""
    seniority_col = "customer_seniority"
    category_col = "customer_category"
    return (
        crosstab(
            panel([seniority_col, category_col]),
            seniority_col,
            category_col,
            _CATEGORIES,
            WEIGHT,
        )
        .unpivot(seniority_col, _CATEGORIES, category_col, "n_rows")
        .withColumn("occurs", share_within_group("n_rows", [category_col]).isNotNull())
        .filter("occurs")
        .select(
            seniority_col,
            category_col,
            "n_rows",
            (100 * share_within_group("n_rows", [seniority_col])).alias("row_percent"),
        )
    )
