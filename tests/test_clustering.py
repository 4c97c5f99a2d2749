import numpy as np
import pytest

from patronscope.ml import clustering
from patronscope.ml.clustering import Centres, ClusteringResult
from patronscope.plans import segments
from patronscope.queries import segments as segment_queries
from tests.kmeans_by_hand import (
    best_sse,
    fit_lloyd_kmeans,
    load_segmentation_points,
    squared_distances,
)
from tests.support import physical_plan, rows, table, to_pandas

FEATURES = ["scaler__x", "scaler__y"]


def make_features_df(spark, points):
    values = (
        (customer_id, float(x), float(y)) for customer_id, (x, y) in enumerate(points)
    )
    return table(spark, "pk_cid long, scaler__x double, scaler__y double", *values)


def clusters(df) -> list[int]:
    return [cluster for _, cluster in rows(df, "pk_cid", "cluster")]


def test_synthetic_clusters_are_recovered_and_numbered_by_size(spark):
    labels = np.repeat([2, 0, 1], [20, 90, 40])
    centres = np.array([[0, 0], [9, 0], [0, 9]])
    points_df = make_features_df(
        spark, centres[labels] + np.random.default_rng(0).normal(size=(150, 2))
    )
    fitted, refitted = (
        segments.fit_segments(df, 3) for df in (points_df, points_df.repartition(5))
    )
    assert fitted.sizes == [90, 40, 20]
    assert clusters(fitted.rows) == clusters(refitted.rows) == list(labels)
    assert clusters(clustering.assign_clusters(points_df, fitted.means)) == list(labels)
    assert "Python" not in physical_plan(fitted.rows)
    np.testing.assert_allclose(
        refitted.means.coordinates, fitted.means.coordinates, rtol=1e-12
    )


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    points_df = make_features_df(spark, [(5, 5), (1, 1), (1, 1), (5, 5)])
    fitted = segments.fit_segments(points_df, 4)
    assert (fitted.means.coordinates.tolist(), fitted.sizes) == (
        [[5, 5], [1, 1]],
        [2, 2],
    )
    assert rows(segments.elbow_curve(points_df)) == [(2, 0.0, pytest.approx(32.0))]


def test_missing_clusters_are_initialized_at_farthest_points(spark):
    points_df = make_features_df(spark, [(0, 0)] * 5 + [(1, 0), (9, 0)])
    one_cluster = ClusteringResult(Centres([0], FEATURES, np.zeros((1, 2))), 82.0)
    result = clustering._add_missing_clusters(points_df, "pk_cid", one_cluster, 3)
    assert (result.centres.coordinates.tolist(), result.sse) == (
        [[0, 0], [9, 0], [1, 0]],
        0.0,
    )


def test_distance_ties_break_by_lowest_cluster_id(spark):
    centres = Centres([1, 3], FEATURES, np.array([[2.0, 0.0], [0.0, 0.0]]))
    assigned_df = clustering.assign_clusters(
        make_features_df(spark, [(1, 0), (0, 2)]), centres
    )
    assert rows(assigned_df, "pk_cid", "cluster", "squared_distance") == [
        (0, 1, 1.0),
        (1, 3, 4.0),
    ]


def test_refinement_matches_reference_lloyd_and_preserves_empty_cluster_centre(spark):
    points = np.random.default_rng(1).random((60, 2))
    initial_centres = np.array([[0.4, 0.4], [0.5, 0.5], [50.0, 50.0], [0.6, 0.4]])
    df = make_features_df(spark, points).repartition(3)
    refined = clustering.refine_centres(
        df, Centres([0, 1, 2, 3], FEATURES, initial_centres)
    )
    np.testing.assert_allclose(
        refined.coordinates, fit_lloyd_kmeans(points, initial_centres)
    )
    assert refined.coordinates[2].tolist() == [50, 50]


def test_distinguishing_features_compare_only_against_cluster_zero(spark):
    values = {"among others": [0.5, 0.125, 0.875], "to first": [0.25, 0.75, 0.25]}
    records = [(c, name, x) for name, xs in values.items() for c, x in enumerate(xs)]
    centres_df = table(
        spark, "cluster int, feature string, centre double", *records, (1, "alone", 9.0)
    )
    assert rows(
        segments.distinguishing_features(centres_df),
        "feature",
        "max_gap",
        "significant",
    ) == [
        ("alone", None, False),
        ("among others", 0.375, False),
        ("to first", 0.5, True),
    ]


def test_elbow_curve_is_close_to_multi_start_reference(spark, small_dir):
    points = load_segmentation_points(small_dir).to_numpy()
    curve = rows(segment_queries.elbow_curve(spark, small_dir))
    assert [k for k, _, _ in curve] == list(range(2, 15))
    for k, sse, total_ss in curve:
        assert total_ss == pytest.approx(points.var(axis=0).sum() * len(points))
        assert sse < total_ss and 0.8 < sse / best_sse(points, k) < 1.2


def test_centroid_analysis_reports_cluster_means(spark, odd_dir):
    points = load_segmentation_points(odd_dir)
    result_pdf = to_pandas(segment_queries.kmeans_centroid_analysis(spark, odd_dir))
    centres = result_pdf.pivot(index="cluster", columns="feature", values="centre")[
        points.columns
    ]
    nearest = squared_distances(points.to_numpy(), centres.to_numpy()).argmin(axis=1)
    np.testing.assert_allclose(points.groupby(nearest).mean(), centres, atol=0.001)
    sizes = list(result_pdf.groupby("cluster")["n_customers"].first())
    assert (
        sizes == list(np.bincount(nearest)) == sorted(sizes, reverse=True)
        and len(sizes) == 5
    )
    significant = (centres - centres.loc[0]).abs().max() >= 0.5
    assert result_pdf["significant"].equals(result_pdf["feature"].map(significant))
