"""Standalone reports on the customer-month panel. Each reads only the columns it needs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronscope.plans import panel_reports as reports
from patronscope.plans.panel import WEIGHT, panel_counts
from patronscope.sources.inputs import read_inputs


def _load_panel(spark: SparkSession, input_dir: str) -> reports.PanelProvider:
    return partial(panel_counts, read_inputs(spark, input_dir))


def salary_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of salaries up to 300,000."""
    return reports.salary_histogram(_load_panel(spark, input_dir))


def age_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a 100-bin histogram of ages."""
    return reports.age_histogram(_load_panel(spark, input_dir))


def density_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute kernel density estimates for salary and age at 200 points each."""
    counts_df = _load_panel(spark, input_dir)(["salary_imp", "age"])
    return reports.density_curves(lambda columns: counts_df.select(*columns, WEIGHT))


def panel_value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank entry channels, genders and the top 40 regions by frequency."""
    return reports.panel_value_counts(_load_panel(spark, input_dir))


def entries_by_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count panel rows and distinct customers per entry date to track customer acquisition."""
    return reports.entries_by_date(_load_panel(spark, input_dir))


def region_mean_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean salary and mean activity per region, with 95% confidence intervals."""
    return reports.region_mean_intervals(_load_panel(spark, input_dir))


def channel_salary_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean salary per entry channel, with 95% confidence intervals."""
    return reports.channel_salary_intervals(_load_panel(spark, input_dir))


def monthly_holdings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count holders per month for six products."""
    return reports.monthly_holdings(_load_panel(spark, input_dir))


def category_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count single-product and other customers per month."""
    return reports.category_by_month(_load_panel(spark, input_dir))


def seniority_category_crosstab(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-tabulate customer seniority by product category, with counts and row percentages."""
    return reports.seniority_category_crosstab(_load_panel(spark, input_dir))
