"""Purchase propensity jobs: labelled tables, models, prospect lists and the profit forecast."""

import json
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.concurrency import map_concurrently, run_concurrently
from patronscope.jobs.ingest import SAMPLE_FRACTION, write_samples
from patronscope.jobs.rollups import load_or_compute_rollups, ensure_saved_rollups
from patronscope.jobs.runs import Run
from patronscope.ml.classifiers import Family, load_model, save_model
from patronscope.ml.encoding import encode
from patronscope.operators.evaluation import (
    STANDARD_THRESHOLD,
    classification_report,
    confusion_matrix,
    roc_curve,
    downsample_roc_curve,
)
from patronscope.plans import labels, models
from patronscope.plans.features import PROPENSITY, Profile, build_rollups
from patronscope.plans.labels import (
    LABELLED_PRODUCTS,
    ROW_KEY,
    ProductView,
    build_product_views,
)
from patronscope.plans.models import (
    DEFAULT_TRAINING,
    MODEL_FAMILIES,
    TRIAL_PRODUCT,
    TrainingConfig,
)
from patronscope.plans.preparation import Preparation
from patronscope.plans.prospects import (
    CAMPAIGN_PRODUCTS,
    PROSPECT_THRESHOLD,
    mark_prospects,
    profit_forecast,
    select_prospects,
)
from patronscope.sources import files
from patronscope.sources.outputs import (
    export_csv,
    read_partitioned,
    write_partitioned,
    write_table,
)
from patronscope.sources.scratch import materialize
from patronscope.sources.small import create_literal_df

# Output paths, relative to the output directory.
LABELLED_PATH = "propensity/labelled"
LABELLED_BUYERS_PATH = "propensity/labelled_buyers"
LABELLED_SAMPLE_PATH = "propensity/labelled_sample"
MODELS_PATH = "propensity/models"
EVALUATION_PATH = "propensity/evaluation"
EVALUATION_ROWS_PATH = "propensity/evaluation/rows"
SCORES_PATH = "propensity/scores"
PROSPECTS_PATH = "propensity/prospects"
PROSPECTS_CSV_PATH = "propensity/prospects_csv"
FORECAST_CSV_PATH = "propensity/profit_forecast_csv"
FAMILY_ROC_CURVES_PATH = "propensity/family_roc_curves"
NEW_INPUTS_PATH = "new_inputs"

# Features written alongside new scores. The saved preprocessing imputes, groups and scales them.
DISPLAY_FEATURES = ["salary", "entry_channel_most_freq", "scaler__afiliation_days"]


def _save_preparations(
    spark: SparkSession, preparations: Mapping[str, Preparation], folder: str
) -> None:
    for view_name, preparation in preparations.items():
        preparation.save(f"{folder}/preparations/{view_name}")
    files.write_text(
        spark, f"{folder}/preparations/views.json", json.dumps(list(preparations))
    )


def _load_preparations(spark: SparkSession, folder: str) -> dict[str, Preparation]:
    views_json = files.read_text(spark, f"{folder}/preparations/views.json")
    if views_json is None:
        raise FileNotFoundError(f"Nothing has been saved in {folder}")
    return {
        v: Preparation.load(spark, f"{folder}/preparations/{v}")
        for v in json.loads(views_json)
    }


def write_labelled_tables(
    views: Mapping[str, ProductView],
    profile: Profile,
    folder: str,
    complete_only: bool = False,
) -> DataFrame:
    """Save the fitted preprocessing and write labelled data to ``rows``, partitioned by product."""
    preparations, labelled_df = labels.fit_and_label(views, profile, complete_only)
    written_df, _ = run_concurrently(
        labelled_df.sparkSession,
        lambda: write_partitioned(labelled_df, f"{folder}/rows", "product"),
        lambda: _save_preparations(labelled_df.sparkSession, preparations, folder),
    )
    return written_df


def _drop_one_hot_columns(labelled_df: DataFrame) -> DataFrame:
    """Drop the one-hot columns, whose number and names depend on the data."""
    return labelled_df.drop(
        *(name for name in labelled_df.columns if name.startswith("encoder__"))
    )


def prepare_labels(run: Run, profile: Profile, leak_free: bool) -> None:
    """Write the labelled tables that the production models are trained on."""
    views = build_product_views(
        run.inputs, ensure_saved_rollups(run), LABELLED_PRODUCTS, leak_free
    )
    write_labelled_tables(views, profile, run.path(LABELLED_PATH))


def _read_labelled(run: Run) -> DataFrame:
    return read_partitioned(run.spark, run.path(f"{LABELLED_PATH}/rows"))


def propensity_prep_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    profile: Profile = PROPENSITY,
) -> DataFrame:
    """Write one labelled table per product; return their rows without the one-hot features."""
    run = Run(spark, input_dir, output_dir)
    run.execute(prepare_labels, profile, DEFAULT_TRAINING.leak_free)
    return _drop_one_hot_columns(_read_labelled(run))


def propensity_prep_buyers_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    profile: Profile = PROPENSITY,
) -> DataFrame:
    """Like ``propensity_prep_job``, but only for past buyers with complete data.

    The encoder is fitted on that subset only.
    """
    run = Run(spark, input_dir, output_dir)
    views = build_product_views(
        run.inputs, ensure_saved_rollups(run), LABELLED_PRODUCTS
    )
    folder = run.path(LABELLED_BUYERS_PATH)
    return _drop_one_hot_columns(
        write_labelled_tables(views, profile, folder, complete_only=True)
    )


def propensity_prep_sampled_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    fraction: float = SAMPLE_FRACTION,
    profile: Profile = PROPENSITY,
) -> DataFrame:
    """Like ``propensity_prep_job``, but samples every input except the catalog, for trial runs."""
    run = Run(spark, input_dir, output_dir)
    folder = run.path(LABELLED_SAMPLE_PATH)
    samples = write_samples(
        run.inputs, f"{folder}/inputs", fraction, align_snapshots=True
    )
    views = build_product_views(samples, build_rollups(samples), LABELLED_PRODUCTS)
    return _drop_one_hot_columns(write_labelled_tables(views, profile, folder))


def train_models(run: Run, training: TrainingConfig) -> None:
    """Train a model per campaign product, save it with its preprocessing, reload and evaluate it."""
    run.resume(prepare_labels, training.profile, training.leak_free)
    labelled_df = _read_labelled(run).filter(F.col("product").isin(*CAMPAIGN_PRODUCTS))
    split_df = models.mark_training_rows(labelled_df, training)

    def copy_preparations() -> None:
        preparations = _load_preparations(run.spark, run.path(LABELLED_PATH))
        _save_preparations(run.spark, preparations, run.path(MODELS_PATH))

    fitted_models, _ = run_concurrently(
        run.spark,
        lambda: models.fit_product_models(split_df, list(CAMPAIGN_PRODUCTS), training),
        copy_preparations,
    )
    map_concurrently(
        run.spark,
        lambda p: save_model(fitted_models[p], run.path(f"{MODELS_PATH}/{p}")),
        fitted_models,
    )
    scored_df = models.score_products(load_models(run.spark, run.output_dir), split_df)
    _write_evaluation(run, write_table(scored_df, run.path(EVALUATION_ROWS_PATH)))


def _write_evaluation(run: Run, scored: DataFrame) -> None:
    test_df = scored.filter(F.col("split") == "test")
    group_cols = ["product"]

    def write_report(name: str, report_df: DataFrame) -> None:
        write_table(report_df, run.path(f"{EVALUATION_PATH}/{name}"))

    run_concurrently(
        run.spark,
        lambda: write_report(
            "auc", models.train_and_validation_auc(scored, group_cols)
        ),
        lambda: write_report("test_report", classification_report(test_df, group_cols)),
        lambda: write_report("test_confusion", confusion_matrix(test_df, group_cols)),
        lambda: write_report(
            "test_roc_curve",
            downsample_roc_curve(roc_curve(test_df, group_cols), group_cols),
        ),
    )


def load_models(spark: SparkSession, output_dir: str) -> dict[str, PipelineModel]:
    paths = [f"{output_dir}/{MODELS_PATH}/{product}" for product in CAMPAIGN_PRODUCTS]
    return dict(
        zip(CAMPAIGN_PRODUCTS, map_concurrently(spark, load_model, paths), strict=True)
    )


def export_prospects(prospects_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each campaign product's prospects as a table and as CSV, and return all prospects."""
    materialized_df = materialize(prospects_df)

    def export_product(product: str) -> None:
        product_df = materialized_df.filter(F.col("product") == product)
        write_table(product_df, f"{output_dir}/{PROSPECTS_PATH}/{product}")
        export_csv(product_df, f"{output_dir}/{PROSPECTS_CSV_PATH}/{product}")

    map_concurrently(materialized_df.sparkSession, export_product, CAMPAIGN_PRODUCTS)
    return materialized_df


def find_prospects(run: Run, training: TrainingConfig, cut: float) -> None:
    """Write the prospect lists. Changing the ``cut`` threshold needs no retraining or rescoring."""
    run.resume(train_models, training)
    export_prospects(
        select_prospects(run.read(EVALUATION_ROWS_PATH), cut), run.output_dir
    )


def read_prospects(run: Run) -> DataFrame:
    """Read the saved prospect lists into a single DataFrame."""
    paths = [run.path(f"{PROSPECTS_PATH}/{product}") for product in CAMPAIGN_PRODUCTS]
    return run.spark.read.parquet(*paths).select("product", "pk_cid", "propensity")


def propensity_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training: TrainingConfig = DEFAULT_TRAINING,
    cut: float = PROSPECT_THRESHOLD,
    before: date | None = None,
) -> DataFrame:
    """Train, save and evaluate a model per campaign product, and list the most likely buyers.

    Preprocessing and training are skipped if already completed for the same inputs and settings.
    Prospects are customers whose propensity, as scored by the reloaded models, exceeds ``cut``.
    """
    run = Run(spark, input_dir, output_dir, before)
    run.execute(find_prospects, training, cut)
    return read_prospects(run)


def profit_forecast_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training: TrainingConfig = DEFAULT_TRAINING,
    cut: float = PROSPECT_THRESHOLD,
    before: date | None = None,
) -> DataFrame:
    """Export a profit forecast for the saved prospect lists, generating them first if needed."""
    run = Run(spark, input_dir, output_dir, before)
    run.resume(find_prospects, training, cut)
    forecast_df = profit_forecast(read_prospects(run), run.inputs.sales)
    return export_csv(forecast_df.repartition(1), run.path(FORECAST_CSV_PATH))


def score_inputs(
    run: Run, model_dir: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Preprocess and score the run's labelled rows with ``model_dir`` artifacts, without refitting."""
    preparations, fitted_models, rollups = run_concurrently(
        run.spark,
        lambda: _load_preparations(run.spark, f"{model_dir}/{MODELS_PATH}"),
        lambda: load_models(run.spark, model_dir),
        lambda: load_or_compute_rollups(run),
    )

    def label_view(view: ProductView, preparation: Preparation) -> DataFrame:
        customers_df = preparation.customers(view.rollups)
        features_df = encode(
            preparation.encoder, customers_df, ["pk_cid", *passthrough_cols]
        )
        return labels.label_customers(view, features_df, stored=True)

    leak_free = labels.SHARED_VIEW not in preparations
    views = build_product_views(run.inputs, rollups, LABELLED_PRODUCTS, leak_free)
    labelled_df = labels.union_views(
        [label_view(views[name], preparations[name]) for name in views]
    )
    return models.score_products(fitted_models, labelled_df, passthrough_cols)


def saved_model_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training: TrainingConfig = DEFAULT_TRAINING,
) -> DataFrame:
    """Score labelled rows with the saved models and write the probability, raw margin and class.

    Models are trained only if the output directory has none; saved models are never overwritten.
    """
    run = Run(spark, input_dir, output_dir)
    if not run.has_finished(train_models):
        run.execute(train_models, training)
    scored_df = score_inputs(run, run.output_dir).withColumn(
        "predicted", STANDARD_THRESHOLD.predicted()
    )
    return write_table(scored_df, run.path(SCORES_PATH))


def scoring_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str | None = None,
    cut: float = PROSPECT_THRESHOLD,
) -> DataFrame:
    """Score new inputs and list their prospects using the artifacts of an earlier training run.

    ``model_dir`` is the training run's output directory and defaults to ``output_dir``. Nothing is
    refitted and that run's outputs are not modified, so a customer's score is independent of the
    other customers in the inputs. ``is_new`` flags customers absent from the training run. If that
    run had no customers, the result is empty.
    """
    run = Run(spark, input_dir, output_dir)
    model_dir = model_dir or run.output_dir
    folder = run.path(NEW_INPUTS_PATH)
    scored_df = mark_prospects(score_inputs(run, model_dir, DISPLAY_FEATURES), cut)
    known_customers_df = (
        spark.read.parquet(f"{model_dir}/{EVALUATION_ROWS_PATH}")
        .select("pk_cid")
        .distinct()
    )
    flagged_df = (
        scored_df.join(
            known_customers_df.withColumn("is_new", F.lit(False)), "pk_cid", "left"
        )
        .fillna(True, "is_new")
        .filter(F.lit(not known_customers_df.isEmpty()))
        .select("product", *ROW_KEY, "is_new", *DISPLAY_FEATURES, "score", "prospect")
    )
    written_df = write_table(flagged_df, f"{folder}/{SCORES_PATH}")
    export_prospects(select_prospects(written_df, cut), folder)
    return written_df


def compare_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    families: Mapping[str, Family] = MODEL_FAMILIES,
    target: str = TRIAL_PRODUCT,
) -> DataFrame:
    """Compare model families on the same holdout set, and write their test ROC curves."""
    run = Run(spark, input_dir, output_dir)
    split_df = labels.split_rows(labels.build_labelled_rows(run.inputs, [target]))
    scored_df = materialize(models.compare_model_families(split_df, families))
    model_names_df = create_literal_df(
        spark, [(name,) for name in families], "model string"
    )
    test_df = scored_df.filter(F.col("split") == "test")
    write_table(roc_curve(test_df, ["model"]), run.path(FAMILY_ROC_CURVES_PATH))
    return models.holdout_metrics(scored_df, model_names_df)
