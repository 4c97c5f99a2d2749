"""Resumable refresh of segments and prospects, and the campaign reports built on them."""

from pyspark.sql import DataFrame, SparkSession

from patronscope.concurrency import map_concurrently, run_concurrently
from patronscope.jobs.propensity import (
    EVALUATION_ROWS_PATH,
    find_prospects,
    read_prospects,
    train_models,
)
from patronscope.jobs.rollups import ensure_saved_rollups
from patronscope.jobs.runs import Run
from patronscope.jobs.segmentation import SEGMENTED_PATH, segment_customers
from patronscope.plans.features import SEGMENTATION
from patronscope.plans.models import DEFAULT_TRAINING, TrainingConfig
from patronscope.plans.prospects import (
    PROSPECT_THRESHOLD,
    profit_by_threshold,
    prospects_by_segment,
    with_propensities,
)
from patronscope.plans.sales import join_product_names
from patronscope.plans.segment_reports import (
    segment_monthly_sales,
    segment_product_holding,
)
from patronscope.plans.segments import N_SEGMENTS
from patronscope.sources.inputs import require_columns
from patronscope.sources.outputs import write_table

CUSTOMER_OUTLOOK_PATH = "customer_outlook"
CAMPAIGN_PATH = "campaign"


def _run_pending_stages(
    run: Run, training: TrainingConfig, cut: float
) -> tuple[DataFrame, DataFrame]:
    """Run any unfinished stages and return the cluster assignments and prospect lists."""
    require_columns(run.spark, run.input_dir)
    ensure_saved_rollups(run)

    def run_segmentation() -> DataFrame:
        run.resume(segment_customers, SEGMENTATION, N_SEGMENTS, None)
        return run.read(SEGMENTED_PATH).select("pk_cid", "cluster")

    def run_propensity() -> DataFrame:
        run.resume(train_models, training)
        run.resume(find_prospects, training, cut)
        return read_prospects(run)

    return tuple(run_concurrently(run.spark, run_segmentation, run_propensity))


def full_refresh_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training: TrainingConfig = DEFAULT_TRAINING,
    cut: float = PROSPECT_THRESHOLD,
) -> DataFrame:
    """Write each customer's segment and, for prospects, their propensity scores.

    Nothing is written if an input is missing a column. Segmentation and propensity run
    concurrently, and a restart skips stages already completed for the same input files.
    """
    run = Run(spark, input_dir, output_dir)
    return write_table(
        with_propensities(*_run_pending_stages(run, training, cut)),
        run.path(CUSTOMER_OUTLOOK_PATH),
    )


def campaign_reports_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training: TrainingConfig = DEFAULT_TRAINING,
    cut: float = PROSPECT_THRESHOLD,
) -> DataFrame:
    """Write sales, holdings and prospect reports per segment, and profit by score threshold.

    Reuses the stages of ``full_refresh_job``. Returns prospects and profit per segment.
    """
    run = Run(spark, input_dir, output_dir)
    (segmented_df, prospects_df), inputs = (
        _run_pending_stages(run, training, cut),
        run.inputs,
    )
    enriched_sales_df = join_product_names(inputs.sales, inputs.catalog)
    reports = {
        "prospects_by_segment": prospects_by_segment(
            segmented_df, prospects_df, inputs.sales
        ),
        "profit_by_threshold": profit_by_threshold(
            run.read(EVALUATION_ROWS_PATH), inputs.sales
        ),
        "segment_monthly_sales": segment_monthly_sales(segmented_df, enriched_sales_df),
        "segment_product_holding": segment_product_holding(
            segmented_df, ensure_saved_rollups(run).states
        ),
    }

    def write_report(name: str) -> DataFrame:
        return write_table(reports[name], run.path(f"{CAMPAIGN_PATH}/{name}"))

    return map_concurrently(spark, write_report, reports)[0]
