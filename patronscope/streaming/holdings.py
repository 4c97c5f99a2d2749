"""Streaming jobs for the holdings feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.functions.products import product_flags_except, is_held, holding_count
from patronscope.ml.classifiers import load_model, save_model
from patronscope.ml.encoding import encode
from patronscope.operators.joins import run_with_single_shuffle, salted_join
from patronscope.plans import models
from patronscope.plans.features import build_rollups
from patronscope.plans.holdings import pack_states, unpack_states
from patronscope.plans.labels import ROW_KEY, label_customers, build_product_views
from patronscope.plans.models import DEFAULT_TRAINING, TRIAL_PRODUCT, TrainingConfig
from patronscope.plans.preparation import Preparation
from patronscope.sources import files
from patronscope.sources.inputs import Inputs, read_inputs, stream_table
from patronscope.sources.outputs import write_table
from patronscope.sources.schemas import HOLDINGS, PRODUCT_FLAGS, SNAPSHOT_KEY
from patronscope.sources.scratch import materialize, resolve_output_dir
from patronscope.sources.stores import VersionedTable
from patronscope.streaming.running import (
    run_available_now,
    deduplicate_stream,
    read_or_empty,
)


def stream_holding_states(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each customer's combination of products to a table the first time it is seen."""
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/streams/holding_states"
    holdings = stream_table(spark, input_dir, HOLDINGS, files_per_batch)
    states = unpack_states(deduplicate_stream(pack_states(holdings)))
    states_table = VersionedTable(spark, f"{stream_dir}/states")
    run_available_now(states, stream_dir, states_table.append)
    return read_or_empty(states_table, states)


def stream_model_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    target: str = TRIAL_PRODUCT,
    training: TrainingConfig = DEFAULT_TRAINING,
) -> DataFrame:
    """Score incoming holdings rows of known customers for ``target``.

    The first call fits and saves the model and customer features; later calls reuse them unchanged.
    Each micro-batch scores its distinct holding states once and joins the scores back to its rows.
    """
    stream_dir = f"{resolve_output_dir(spark, output_dir)}/streams/{target}_scores"
    # This file is written last, so it doubles as the success marker for the saved model.
    counted_flags = files.read_text(spark, f"{stream_dir}/_counted_flags")
    if not counted_flags:
        _save_model_and_features(
            read_inputs(spark, input_dir), stream_dir, target, training
        )
        counted_flags = " ".join(
            product_flags_except(target) if training.leak_free else PRODUCT_FLAGS
        )
        files.write_text(spark, f"{stream_dir}/_counted_flags", counted_flags)
    model = load_model(f"{stream_dir}/model")
    features = spark.read.parquet(f"{stream_dir}/features")

    holdings = stream_table(spark, input_dir, HOLDINGS, files_per_batch).select(
        "row_no",
        *SNAPSHOT_KEY,
        holding_count(counted_flags.split()).alias("products_holding_sum"),
        is_held(target).alias("label"),
    )
    scores_table = VersionedTable(spark, f"{stream_dir}/scores")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        states = batch_df.select(*ROW_KEY).distinct().join(features, "pk_cid")
        scored = materialize(
            models.apply_model(model, states).select(*ROW_KEY, "score")
        )
        scores_table.append(join_scores(batch_df, scored), batch_id)

    run_available_now(holdings, stream_dir, write_batch)
    return read_or_empty(scores_table, holdings.withColumn("score", F.lit(0.0)))


def join_scores(rows: DataFrame, scored: DataFrame) -> DataFrame:
    """Inner join ``rows`` to ``scored`` on the holding state, adding the ``score`` column."""

    # A bucket fits in memory, so a hash join avoids the sort. Hot keys use a join that can spill.
    def join_with_shuffle_hash(
        key: Sequence[str], rows: DataFrame, scored: DataFrame
    ) -> DataFrame:
        return rows.join(scored.hint("shuffle_hash"), list(key))

    def join_with_salting(
        key: Sequence[str], rows: DataFrame, scored: DataFrame
    ) -> DataFrame:
        return salted_join({"row_no": rows}, key, [scored])

    joined = run_with_single_shuffle(
        join_with_shuffle_hash,
        {"rows": rows, "scored": scored},
        ROW_KEY,
        hot_plan=join_with_salting,
    )
    return joined.select(*rows.columns, "score")


def _save_model_and_features(
    inputs: Inputs, stream_dir: str, target: str, training: TrainingConfig
) -> None:
    (view,) = build_product_views(
        inputs, build_rollups(inputs), [target], training.leak_free
    ).values()
    preparation, customers = Preparation.fit(view.rollups, training.profile)
    features = write_table(
        encode(preparation.encoder, customers, ["pk_cid"]), f"{stream_dir}/features"
    )
    # Compute the split on the keys alone, so features are joined only to the training rows.
    labeled_keys = materialize(label_customers(view, features.select("pk_cid")))
    train_df = models.mark_training_rows(labeled_keys, training).join(
        features, "pk_cid"
    )
    save_model(
        models.fit_product_models(train_df, [target], training)[target],
        f"{stream_dir}/model",
    )
