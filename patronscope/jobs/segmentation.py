"""Jobs that segment customers and maintain the segmentation between full runs."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronscope.concurrency import run_concurrently
from patronscope.jobs.ingest import SAMPLE_FRACTION, write_samples
from patronscope.jobs.rollups import ensure_saved_rollups
from patronscope.jobs.runs import Run
from patronscope.ml.clustering import (
    Centres,
    assign_clusters,
    cluster_means,
    refine_centres,
)
from patronscope.ml.encoding import FeatureEncoderModel, encode
from patronscope.plans import segment_reports as reports
from patronscope.plans import segments
from patronscope.plans.features import (
    SEGMENTATION,
    Profile,
    CustomerRollups,
    build_rollups,
)
from patronscope.plans.preparation import ENCODER_DIR, Preparation
from patronscope.plans.segments import N_SEGMENTS
from patronscope.sources.outputs import export_csv, write_table
from patronscope.sources.scratch import materialize

# Output paths, relative to the output directory.
CUSTOMERS_PATH = "segmentation/customers"
MATRIX_PATH = "segmentation/matrix"
PREPARATION_PATH = "segmentation/preparation"
MODEL_PREPARATION_PATH = "segmentation/model/preparation"
CENTRES_PATH = "segmentation/model/centres"
MEMBERS_PATH = "segmentation/model/members"
SEGMENTED_PATH = "segmentation/segmented"
SEGMENTED_CSV_PATH = "segmentation/segmented_csv"
ASSIGNED_PATH = "segmentation/assigned"
UPDATED_PATH = "segmentation/updated"
SUMMARY_PATH = "segmentation/summary"
CATEGORICAL_PROFILE_PATH = "segmentation/categorical_profile"
DISTINGUISHING_FEATURES_PATH = "segmentation/distinguishing_features"
REPORT_CSV_PATH = "segmentation/report_csv"
TRIAL_PATH = "trial"

# Features that a saved preparation imputes or groups, included in the assignment output.
DISPLAY_FEATURES = ["salary", "entry_channel_most_freq", "region_code"]


def _write_customers(
    rollups: CustomerRollups, profile: Profile, output_dir: str
) -> DataFrame:
    writer = partial(write_table, path=f"{output_dir}/{CUSTOMERS_PATH}")
    preparation, customers = Preparation.fit(rollups, profile, store=writer)
    matrix = encode(preparation.encoder, customers, ["pk_cid"])
    run_concurrently(
        customers.sparkSession,
        lambda: write_table(matrix, f"{output_dir}/{MATRIX_PATH}"),
        lambda: preparation.save(f"{output_dir}/{PREPARATION_PATH}"),
    )
    return customers


def prepare_segmentation(run: Run, profile: Profile) -> None:
    """Write the customer table, its feature matrix and the fitted preparation."""
    _write_customers(ensure_saved_rollups(run), profile, run.output_dir)


def segment_customers(
    run: Run, profile: Profile, k: int, cluster_names: Sequence[str] | None
) -> None:
    """Fit the segments on the prepared customers, and write them with all their reports."""
    run.resume(prepare_segmentation, profile)
    preparation = Preparation.load(run.spark, run.path(PREPARATION_PATH))
    customers = run.read(CUSTOMERS_PATH)
    points = segments.select_clustering_features(run.read(MATRIX_PATH))
    fitted = segments.fit_segments(points, k, preparation.encoder.transform(customers))
    segmented = write_table(
        fitted.rows.select(*customers.columns, "cluster"), run.path(SEGMENTED_PATH)
    )
    categorical_profile = reports.segment_categorical_profile(segmented)
    features = segments.distinguishing_features(fitted.means.to_table(run.spark), k)
    run_concurrently(
        run.spark,
        lambda: export_report(segmented, run.output_dir, k, cluster_names),
        lambda: export_segments(segmented, run.output_dir),
        lambda: write_table(reports.segment_summary(segmented), run.path(SUMMARY_PATH)),
        lambda: write_table(categorical_profile, run.path(CATEGORICAL_PROFILE_PATH)),
        lambda: write_table(features, run.path(DISTINGUISHING_FEATURES_PATH)),
        lambda: preparation.save(run.path(MODEL_PREPARATION_PATH)),
        lambda: _save_segments(run, fitted.means, segmented),
    )


def _save_segments(run: Run, centres: Centres, assignments: DataFrame) -> None:
    write_table(centres.to_table(run.spark), run.path(CENTRES_PATH))
    write_table(assignments.select("pk_cid", "cluster"), run.path(MEMBERS_PATH))


def segmentation_prep_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    profile: Profile = SEGMENTATION,
) -> DataFrame:
    """Write the customer table, feature matrix and preparation; return the customer table."""
    run = Run(spark, input_dir, output_dir)
    run.execute(prepare_segmentation, profile)
    return run.read(CUSTOMERS_PATH)


def segmentation_prep_sampled_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fraction: float = SAMPLE_FRACTION,
    profile: Profile = SEGMENTATION,
) -> DataFrame:
    """Run a trial of ``segmentation_prep_job``, sampling every input except the catalog."""
    run = Run(spark, input_dir, output_dir)
    samples = write_samples(
        run.inputs, run.path(f"{TRIAL_PATH}/inputs"), fraction, align_snapshots=True
    )
    return _write_customers(build_rollups(samples), profile, run.path(TRIAL_PATH))


def segmentation_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = N_SEGMENTS,
    cluster_names: Sequence[str] | None = None,
    profile: Profile = SEGMENTATION,
    before: date | None = None,
) -> DataFrame:
    """Cluster the prepared customers into ``k`` segments, profile them and export the result.

    The preparation runs first if its tables are missing or stale. Returns each customer's
    cluster with the columns used in the reports.
    """
    if cluster_names and len(cluster_names) != k:
        raise ValueError(f"Expected {k} cluster names, got {len(cluster_names)}")
    run = Run(spark, input_dir, output_dir, before)
    run.execute(segment_customers, profile, k, cluster_names)
    return run.read(SEGMENTED_PATH).select(
        "pk_cid", "cluster", *reports.INDICATORS, *reports.CATEGORIES
    )


def _apply_saved_model(
    run: Run, model_dir: str
) -> tuple[Preparation, Centres, DataFrame]:
    """Return the saved model and the encoded customers with their nearest and previous clusters."""
    preparation = Preparation.load(run.spark, f"{model_dir}/{MODEL_PREPARATION_PATH}")
    centres = Centres.from_table(run.spark.read.parquet(f"{model_dir}/{CENTRES_PATH}"))
    previous_clusters = run.spark.read.parquet(f"{model_dir}/{MEMBERS_PATH}").toDF(
        "pk_cid", "previous_cluster"
    )
    customers = preparation.customers(build_rollups(run.inputs)).join(
        previous_clusters, "pk_cid", "left"
    )
    return (
        preparation,
        centres,
        assign_clusters(preparation.encoder.transform(customers), centres),
    )


def segment_assignment_job(
    spark: SparkSession, input_dir: str, output_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign customers from newer inputs to the segments saved by an earlier run.

    ``model_dir`` is that run's output directory and defaults to ``output_dir``. Nothing is
    refitted, so a customer's cluster is independent of the other customers in the inputs. New
    customers have a null ``previous_cluster``.
    """
    run = Run(spark, input_dir, output_dir)
    *_, assigned = _apply_saved_model(run, model_dir or run.output_dir)
    columns = [
        "pk_cid",
        "previous_cluster",
        "cluster",
        "squared_distance",
        *DISPLAY_FEATURES,
    ]
    return write_table(assigned.select(*columns), run.path(ASSIGNED_PATH))


def segment_update_job(
    spark: SparkSession, input_dir: str, output_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Refit saved segments on newer inputs, preserving their cluster ids and preparation.

    k-means is warm-started from the centres in ``model_dir``, which defaults to ``output_dir``.
    The result is saved to ``output_dir`` for the next assignment or update.
    """
    run = Run(spark, input_dir, output_dir)
    preparation, centres, assigned = _apply_saved_model(
        run, model_dir or run.output_dir
    )
    points = materialize(assigned.withColumnRenamed("cluster", "start_cluster"))
    centres = refine_centres(points, centres)
    columns = [
        "pk_cid",
        "previous_cluster",
        "start_cluster",
        "cluster",
        "squared_distance",
    ]
    updated = write_table(
        assign_clusters(points, centres).select(*columns), run.path(UPDATED_PATH)
    )
    preparation.save(run.path(MODEL_PREPARATION_PATH))
    _save_segments(run, centres, updated)
    return updated


def export_segments(segmented: DataFrame, output_dir: str) -> DataFrame:
    """Export the segmented customers to CSV, rounded for a dashboard, and return those rows."""
    return export_csv(
        reports.round_for_dashboard(segmented), f"{output_dir}/{SEGMENTED_CSV_PATH}"
    )


def export_report(
    segmented: DataFrame,
    output_dir: str,
    k: int = N_SEGMENTS,
    cluster_names: Sequence[str] | None = None,
) -> DataFrame:
    """Export the segment report with cluster names as headers; return it with cluster ids."""
    report = reports.segment_report(segmented, k)
    renamed_report = reports.rename_cluster_columns(report, cluster_names)
    return export_csv(renamed_report, f"{output_dir}/{REPORT_CSV_PATH}").toDF(
        *report.columns
    )


def _save_model(
    spark: SparkSession, encoder: FeatureEncoderModel, centres: Centres, output_dir: str
) -> None:
    run_concurrently(
        spark,
        lambda: encoder.write()
        .overwrite()
        .save(f"{output_dir}/{MODEL_PREPARATION_PATH}/{ENCODER_DIR}"),
        lambda: write_table(centres.to_table(spark), f"{output_dir}/{CENTRES_PATH}"),
    )


def refine_segments(segmented: DataFrame, output_dir: str) -> DataFrame:
    """Warm-start k-means from a segmentation, preserving cluster ids, and save the new centres.

    Returns each customer's ``start_cluster`` and final ``cluster``.
    """
    encoder, points = segments.encode_segmented(materialize(segmented))
    points = materialize(points.withColumnRenamed("cluster", "start_cluster"))
    centres = refine_centres(points, cluster_means(points, "start_cluster"))
    _save_model(segmented.sparkSession, encoder, centres, output_dir)
    return assign_clusters(points, centres).select("pk_cid", "start_cluster", "cluster")


def assign_to_saved_segments(customers: DataFrame, output_dir: str) -> DataFrame:
    """Assign each customer to the nearest segment using the saved model, without refitting."""
    encoder = FeatureEncoderModel.load(
        f"{output_dir}/{MODEL_PREPARATION_PATH}/{ENCODER_DIR}"
    )
    centres = Centres.from_table(
        customers.sparkSession.read.parquet(f"{output_dir}/{CENTRES_PATH}")
    )
    assigned = assign_clusters(encode(encoder, customers, ["pk_cid"]), centres)
    return assigned.select("pk_cid", "cluster", "squared_distance")


def assign_new_customers(
    segmented: DataFrame, new_customers: DataFrame, output_dir: str
) -> DataFrame:
    """Fit and save an encoder and centres on existing customers, then assign the new customers.

    ``new_customers`` lists the ``pk_cid`` to assign; their cluster in ``segmented`` is ignored.
    """
    customers = materialize(segmented)
    encoder, points = segments.encode_segmented(
        customers.join(new_customers, "pk_cid", "left_anti")
    )
    _save_model(segmented.sparkSession, encoder, cluster_means(points), output_dir)
    return assign_to_saved_segments(
        customers.join(new_customers, "pk_cid", "left_semi"), output_dir
    )
