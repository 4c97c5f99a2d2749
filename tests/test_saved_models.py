"""Tests for saving models trained on earlier months and applying them to later data."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronscope.jobs import propensity, segmentation
from patronscope.plans.features import SEGMENTATION
from patronscope.plans.preparation import Preparation
from patronscope.sources.schemas import CATALOG, INPUT_TABLES, SALES
from tests.kmeans_by_hand import load_segmentation_points, squared_distances
from tests.support import (
    QUICK_TRAINING,
    assert_same_rows,
    data_dir,
    pairwise_auc,
    rows,
    to_pandas,
)

JUNE = date(2019, 6, 1)


def auc(pdf, score_col="score") -> float:
    return pairwise_auc(pdf["label"], pdf[score_col])


def read_file_contents(directory: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def write_filtered_inputs(source_dir: str, target_dir: Path, predicate) -> str:
    """Copy the input tables, filtering all but the catalog by ``predicate(customer, month)``."""
    target_dir.mkdir()
    for table in INPUT_TABLES:
        source = pq.read_table(f"{source_dir}/{table.name}.parquet")
        key = ("cid", "month_sale") if table == SALES else ("pk_cid", "pk_partition")
        filtered = (
            source
            if table == CATALOG
            else source.filter(predicate(*map(pc.field, key)))
        )
        pq.write_table(filtered, target_dir / f"{table.name}.parquet")
    return str(target_dir)


@pytest.fixture(scope="module")
def inputs():
    return data_dir("sf0.01")


def test_saved_leak_free_models_reproduce_training_scores(spark, small_dir, tmp_path):
    training = replace(QUICK_TRAINING, leak_free=True)
    scores = propensity.saved_model_scoring(spark, small_dir, str(tmp_path), training)
    training_scores = spark.read.parquet(
        f"{tmp_path}/{propensity.EVALUATION_ROWS_PATH}"
    )
    assert_same_rows(
        scores.drop("predicted"), training_scores.drop("split", "trained_on")
    )


def test_saved_segmentation_assigns_new_customers_and_updates_centroids(
    spark, small_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    initial = to_pandas(
        segmentation.segmentation_job(spark, small_dir, model_dir, before=JUNE)
    )
    saved_files = read_file_contents(model_dir)

    train_dir = write_filtered_inputs(
        small_dir, tmp_path / "earlier", lambda _, month: month < JUNE
    )
    points = load_segmentation_points(train_dir)
    centroids = points.groupby(initial.set_index("pk_cid")["cluster"]).mean()
    reassigned = to_pandas(
        segmentation.segment_assignment_job(spark, train_dir, train_dir, model_dir)
    )
    min_distances = squared_distances(points.to_numpy(), centroids.to_numpy()).min(
        axis=1
    )
    np.testing.assert_allclose(
        reassigned.sort_values("pk_cid")["squared_distance"], min_distances, atol=1e-7
    )

    assigned = segmentation.segment_assignment_job(
        spark, small_dir, str(tmp_path), model_dir
    )
    existing = assigned.dropna(subset="previous_cluster")
    assert rows(existing, "pk_cid", "previous_cluster") == sorted(
        zip(initial.pk_cid, initial.cluster)
    )
    subset_ids = list(initial["pk_cid"][::9])
    subset_dir = write_filtered_inputs(
        small_dir, tmp_path / "few", lambda customer, _: customer.isin(subset_ids)
    )
    subset_assigned = segmentation.segment_assignment_job(
        spark, subset_dir, subset_dir, model_dir
    )
    assert rows(subset_assigned) == rows(
        assigned.where(F.col("pk_cid").isin(subset_ids))
    )

    updated = segmentation.segment_update_job(
        spark, small_dir, str(tmp_path), model_dir
    )
    assert rows(updated, "pk_cid", "start_cluster") == rows(
        assigned, "pk_cid", "cluster"
    )
    sse = [df.agg(F.sum("squared_distance")).first()[0] for df in (updated, assigned)]
    assert sse[0] < sse[1] and read_file_contents(model_dir) == saved_files
    after_update = segmentation.segment_assignment_job(spark, small_dir, str(tmp_path))
    assert rows(after_update, "pk_cid", "previous_cluster", "cluster") == rows(
        updated, "pk_cid", "cluster", "cluster"
    )


def test_preparation_is_saved_with_custom_profile(spark, small_dir, tmp_path):
    profile = replace(
        SEGMENTATION.keeping({"entry_channel": 2}), new_from=date(2030, 1, 1)
    )
    customers = segmentation.segmentation_prep_job(
        spark, small_dir, str(tmp_path), profile
    )
    assert (
        customers.select("entry_channel_most_freq", "customer_seniority")
        .distinct()
        .count()
        == 3
    )
    assert (
        Preparation.load(spark, f"{tmp_path}/{segmentation.PREPARATION_PATH}").profile
        == profile
    )


def test_downstream_jobs_return_no_rows_after_training_on_empty_inputs(
    spark, small_dir, tmp_path
):
    job_args = (spark, small_dir, str(tmp_path))
    early_cutoff = date(2000, 1, 1)
    segmentation.segmentation_job(*job_args, before=early_cutoff)
    propensity.propensity_job(*job_args, before=early_cutoff)
    jobs = [segmentation.segment_assignment_job, segmentation.segment_update_job]
    assert all(job(*job_args).isEmpty() for job in [*jobs, propensity.scoring_job])
