"""Jobs that export exploratory sales and customer analyses for a dashboard."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.concurrency import map_concurrently, run_concurrently
from patronscope.operators.joins import union_all
from patronscope.plans import panel, panel_reports, sales
from patronscope.sources.inputs import Inputs, read_inputs, require_columns
from patronscope.sources.outputs import export_csv, write_table
from patronscope.sources.scratch import resolve_output_dir, temporary_intermediates
from patronscope.sources.small import create_literal_df

PANEL_EXPORT = "exploration/exploration_panel"
SALES_EXPORT = "exploration/sales_with_products"

SALES_REPORTS = [
    sales.monthly_sales,
    sales.top_products_by_sales,
    sales.top_products_by_margin,
    sales.product_month_trend,
]
CUSTOMER_REPORTS = [
    panel_reports.density_curves,
    panel_reports.panel_value_counts,
    panel_reports.salary_histogram,
    panel_reports.age_histogram,
    panel_reports.entries_by_date,
    panel_reports.region_mean_intervals,
    panel_reports.channel_salary_intervals,
    panel_reports.monthly_holdings,
    panel_reports.category_by_month,
    panel_reports.seniority_category_crosstab,
]

Outputs = dict[str, Callable[[], DataFrame]]


def exploration_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cleaned customer-by-month table and export it as CSV."""
    panel_df = panel.exploration_panel(read_inputs(spark, input_dir))
    export_csv(panel_df, f"{resolve_output_dir(spark, output_dir)}/{PANEL_EXPORT}")
    return panel_df


def sales_with_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join sales to product names and export the result as CSV."""
    inputs = read_inputs(spark, input_dir)
    enriched_sales_df = sales.join_product_names(inputs.sales, inputs.catalog)
    export_csv(
        enriched_sales_df, f"{resolve_output_dir(spark, output_dir)}/{SALES_EXPORT}"
    )
    return enriched_sales_df


def _build_sales_outputs(inputs: Inputs) -> Outputs:
    enriched_sales_df = sales.join_product_names(inputs.sales, inputs.catalog)
    return {
        "sales_with_products": lambda: enriched_sales_df,
        "sales_overview": partial(sales.sales_overview, inputs.sales, inputs.catalog),
        **{
            report.__name__: partial(report, enriched_sales_df)
            for report in SALES_REPORTS
        },
    }


def _build_customer_reports(
    joined_df: DataFrame, weighted_df: DataFrame, cleaning: panel.PanelCleaning
) -> Outputs:
    panel_provider = panel_reports.build_panel_provider(
        joined_df, weighted_df, cleaning
    )
    return {
        report.__name__: partial(report, panel_provider) for report in CUSTOMER_REPORTS
    }


def _count_table_rows(tables: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Return each table's name and row count, computed in a single Spark job."""
    names_df = union_all(
        [table.select(F.lit(name).alias("name")) for name, table in tables.items()]
    )
    counts = dict(names_df.groupBy("name").count().collect())
    return [(name, counts.get(name, 0)) for name in tables]


def exploration_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the panel and enriched sales as CSV, and write all fifteen reports as tables.

    The panel is materialized and its cleaning is fitted once, then shared by all outputs. Returns
    the row count of each output, as read back from storage.
    """
    require_columns(spark, input_dir)
    inputs = read_inputs(spark, input_dir)
    base_dir = resolve_output_dir(spark, output_dir)

    def write_outputs(outputs: Outputs) -> dict[str, DataFrame]:
        def write_output(name: str) -> tuple[str, DataFrame]:
            path = f"exploration/{name}"
            sink = export_csv if path in (PANEL_EXPORT, SALES_EXPORT) else write_table
            return name, sink(outputs[name](), f"{base_dir}/{path}")

        return dict(map_concurrently(spark, write_output, outputs))

    def write_customer_outputs() -> dict[str, DataFrame]:
        joined_df = panel.join_snapshot_tables(inputs)
        weighted_df = panel.count_joined_rows(joined_df, panel_reports.SPELL_COLUMNS)
        cleaning = panel.PanelCleaning.fit(
            weighted_df, panel.PANEL_COLUMNS, panel.WEIGHT
        )
        panel_export, reports = run_concurrently(
            spark,
            lambda: write_outputs(
                {"exploration_panel": partial(panel.clean_panel, joined_df, cleaning)}
            ),
            lambda: write_outputs(
                _build_customer_reports(joined_df, weighted_df, cleaning)
            ),
        )
        return panel_export | reports

    with temporary_intermediates(spark):
        customer_tables, sales_tables = run_concurrently(
            spark,
            write_customer_outputs,
            lambda: write_outputs(_build_sales_outputs(inputs)),
        )
    counts = _count_table_rows(customer_tables | sales_tables)
    return create_literal_df(spark, counts, "output_name string, n_rows bigint")
