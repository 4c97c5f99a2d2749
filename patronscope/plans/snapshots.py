"""Build monthly snapshots of living domestic customers and aggregate them per customer."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.concurrency import run_concurrently
from patronscope.functions.dates import NEW_CUSTOMER_START_DATE, seniority, tenure_days
from patronscope.functions.numeric import stddev_from_sums, stable_mean
from patronscope.operators.categories import (
    Pooling,
    Vocabulary,
    group_modes,
    top_values,
)
from patronscope.operators.imputation import GroupMeanImputer
from patronscope.operators.joins import run_with_single_shuffle
from patronscope.operators.profiling import replace_non_finite_with_null
from patronscope.sources.inputs import Inputs
from patronscope.sources.schemas import SNAPSHOT_KEY
from patronscope.sources.scratch import materialize

HOME_COUNTRY = "ES"
UNKNOWN_SEGMENT = "Other"

_CATEGORIES = ["entry_channel", "region_code", "segment"]
_SALARY_IMPUTER = GroupMeanImputer("salary", ["age", "region_code"], "salary_imp")


def is_eligible(country: str = HOME_COUNTRY) -> Column:
    """Match rows of living residents of ``country``. Comparisons are exact; nulls never match."""
    return (F.col("deceased") == "N") & (F.col("country_id") == country)


def activity_rows(activity: DataFrame) -> DataFrame:
    """Replace non-finite activity values with null and rename ``row_no`` for the join."""
    return replace_non_finite_with_null(activity).withColumnRenamed(
        "row_no", "activity_row"
    )


def eligible_rows(demographics: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Filter demographics to eligible rows and prepare them for the join."""
    eligible_df = demographics.filter(is_eligible(country)).drop(
        "deceased", "country_id"
    )
    return replace_non_finite_with_null(eligible_df).withColumnRenamed(
        "row_no", "demographics_row"
    )


def join_snapshots(activity: DataFrame, demographics: DataFrame) -> DataFrame:
    """Inner join activity to eligible demographics on customer and month, keeping all matches.

    Both sides scale with the customer count, so neither is broadcast. Each shuffle feeds the join
    directly, which is the plan shape AQE needs to split skewed partitions automatically.
    """
    joined_df = activity_rows(activity).join(
        eligible_rows(demographics).hint("merge"), SNAPSHOT_KEY
    )
    return joined_df.select(
        "activity_row",
        "demographics_row",
        *SNAPSHOT_KEY,
        "entry_date",
        "entry_channel",
        "active_customer",
        "segment",
        "region_code",
        "gender",
        "age",
        "salary",
        tenure_days("pk_partition", "entry_date").alias("afiliation_days"),
    )


def matched_customer_months(inputs: Inputs) -> DataFrame:
    """Return the matching customer-month keys, deduplicating each side to avoid join fan-out."""
    eligible_df = (
        eligible_rows(inputs.demographics)
        .select(*SNAPSHOT_KEY)
        .distinct()
        .hint("merge")
    )
    return (
        inputs.activity.select(*SNAPSHOT_KEY).distinct().join(eligible_df, SNAPSHOT_KEY)
    )


def fit_salary_means(df: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Compute and materialize the salary means used by ``impute_salary``."""
    return _SALARY_IMPUTER.fit(df, weight_col)


def impute_salary(df: DataFrame, means_df: DataFrame) -> DataFrame:
    """Add ``salary_imp``, filling null salaries with the age-region mean, then the global mean."""
    return _SALARY_IMPUTER.fill(df, means_df)


def clean_snapshots(inputs: Inputs) -> DataFrame:
    """Return the joined snapshots with tenure and imputed salaries."""
    joined_df = materialize(
        join_snapshots(inputs.activity, inputs.demographics).drop("gender")
    )
    base_cols = [name for name in joined_df.columns if name != "afiliation_days"]
    return impute_salary(joined_df, fit_salary_means(joined_df)).select(
        *base_cols, "salary_imp", "afiliation_days"
    )


def snapshot_spells(inputs: Inputs, unique_keys: bool = False) -> DataFrame:
    """Aggregate the joined snapshots into spells: one row per customer and attribute combination.

    Attributes rarely change, so the result is several times smaller than the snapshots. It feeds
    both the statistics and the customer rollup, so the large tables are shuffled and joined only
    once. Each side is pre-aggregated to avoid join fan-out on keys duplicated in both.

    Set ``unique_keys`` only if each side has one row per customer and month. Pre-aggregation is then
    skipped, and since no customer has more rows than there are dates, only the hash join's build
    side is sampled.
    """
    join_inputs = {
        "activity": activity_rows(inputs.activity),
        "demographics": eligible_rows(inputs.demographics),
    }
    # Buckets fit in memory, so a hash join avoids sorting. Hot keys use sort-merge, which can spill.
    hash_plan, merge_plan = (
        partial(_aggregate_spells, hint, unique_keys)
        for hint in ("shuffle_hash", "merge")
    )
    sampled = ["demographics"] if unique_keys else list(join_inputs)
    return run_with_single_shuffle(
        hash_plan, join_inputs, ["pk_cid"], hot_plan=merge_plan, sampled=sampled
    )


def _aggregate_spells(
    strategy: str,
    unique_keys: bool,
    customer: Sequence[str],
    activity: DataFrame,
    demographics: DataFrame,
) -> DataFrame:
    join_keys = [*customer, "pk_partition"]
    active = F.col("active_customer") - F.col("active_customer") % 1
    aggs = {
        "n_rows": F.count("*"),
        "n_active": F.count("active_customer"),
        "active_sum": F.sum(active),
        "active_squares": F.sum(active * active),
    }
    if not unique_keys:
        activity = activity.groupBy(*join_keys, "entry_channel", "segment").agg(
            F.min("entry_date").alias("entry_date"),
            *(c.alias(name) for name, c in aggs.items()),
        )
        demographics = demographics.groupBy(
            *join_keys, "region_code", "age", "salary"
        ).agg(F.count("*").alias("copies"))
        aggs = {name: F.sum(F.col(name) * F.col("copies")) for name in aggs}
    return (
        activity.join(demographics.hint(strategy), join_keys)
        .groupBy(*customer, *_CATEGORIES, "age", "salary")
        .agg(
            *(c.alias(name) for name, c in aggs.items()),
            F.max(tenure_days("pk_partition", "entry_date")).alias("afiliation_days"),
            F.min("entry_date").alias("entry_date"),
        )
    )


@dataclass(frozen=True)
class Cleaning:
    """Preprocessing state fitted on all customers: category vocabularies and salary means."""

    vocabularies: Mapping[str, Vocabulary]
    salary_means: DataFrame

    @classmethod
    def fit(cls, spells_df: DataFrame, pooling: Mapping[str, Pooling]) -> "Cleaning":
        """Fit salary means and a vocabulary per ``pooling`` column (channel, region or segment)."""
        rankings, salary_means = run_concurrently(
            spells_df.sparkSession,
            lambda: top_values(
                spells_df, {name: p.keep for name, p in pooling.items()}, "n_rows"
            ),
            lambda: _SALARY_IMPUTER.fit(spells_df, "n_rows"),
        )
        vocabularies = {
            name: rule.vocabulary(rankings[name]) for name, rule in pooling.items()
        }
        return cls(vocabularies, salary_means)


def customer_features(
    spells_df: DataFrame,
    cleaning: Cleaning,
    new_customer_start: date = NEW_CUSTOMER_START_DATE,
) -> DataFrame:
    """Build one profile per customer using only materialized ``snapshot_spells`` and ``cleaning``.

    Categorical columns take the customer's mode. In pooled columns, ties go to the globally more
    frequent value, with the fallback category last. In other columns, ties go to the smallest value.
    """
    vocabularies = cleaning.vocabularies
    imputed_df = _SALARY_IMPUTER.fill(spells_df, cleaning.salary_means)

    # Encode pooled values by frequency rank so the same smallest-value tie-break applies.
    ranked_df = spells_df.withColumns(
        {name: v.rank(name) for name, v in vocabularies.items()}
    )
    modes_df = group_modes(
        ranked_df.fillna(UNKNOWN_SEGMENT, "segment"), ["pk_cid"], _CATEGORIES, "n_rows"
    ).withColumns({name: v.value(F.col(name)) for name, v in vocabularies.items()})

    n_active = F.sum("n_active")
    active_sum = F.sum("active_sum")
    metrics_df = imputed_df.groupBy("pk_cid").agg(
        F.try_divide(active_sum, n_active).alias("act_cust_most_freq"),
        stddev_from_sums(n_active, active_sum, F.sum("active_squares")).alias(
            "act_cust_std"
        ),
        stable_mean("salary_imp", "n_rows").alias("salary"),
        F.max("age").alias("age"),
        F.max("afiliation_days").alias("afiliation_days"),
        F.min("entry_date").alias("entry_date"),
    )
    return modes_df.join(metrics_df, "pk_cid").select(
        "pk_cid",
        "entry_channel_nunique",
        F.col("entry_channel").alias("entry_channel_most_freq"),
        "act_cust_most_freq",
        "act_cust_std",
        "salary",
        "age",
        "region_code",
        "segment",
        seniority("entry_date", new_customer_start).alias("customer_seniority"),
        "afiliation_days",
        "entry_date",
    )


def find_new_customers(inputs: Inputs) -> DataFrame:
    """Return the ``pk_cid`` of customers whose joined snapshots are all in the latest month."""
    date_ranges_df = materialize(
        matched_customer_months(inputs)
        .groupBy("pk_cid")
        .agg(F.min("pk_partition").alias("first"), F.max("pk_partition").alias("last"))
    )
    return date_ranges_df.filter(
        F.col("first") == date_ranges_df.select(F.max("last")).scalar()
    ).select("pk_cid")
