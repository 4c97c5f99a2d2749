"""Fit and update customer segments with k-means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.concurrency import run_concurrently
from patronscope.ml import clustering
from patronscope.ml.clustering import ClusterAssignment
from patronscope.ml.encoding import FeatureEncoderModel, encode, feature_columns
from patronscope.plans.features import SEGMENTATION, fit_encoder
from patronscope.sources.scratch import materialize
from patronscope.sources.small import create_literal_df

N_SEGMENTS = 4

# A feature is significant if any centroid differs from cluster 0's by at least this much.
SIGNIFICANT_GAP = 0.5


def select_clustering_features(features_df: DataFrame) -> DataFrame:
    """Drop the region code, whose ordinal value does not measure customer similarity."""
    return features_df.drop("ordinal__region_code")


def encode_segmented(segmented_df: DataFrame) -> tuple[FeatureEncoderModel, DataFrame]:
    """Fit an encoder on customers with a ``cluster`` and return it with their encoded features."""
    encoder = fit_encoder(segmented_df, SEGMENTATION)
    return encoder, select_clustering_features(
        encode(encoder, segmented_df, ["pk_cid", "cluster"])
    )


def segment_centroids(segmented_df: DataFrame) -> DataFrame:
    """Return the mean of each encoded feature per cluster as ``centre``."""
    _, features_df = encode_segmented(materialize(segmented_df))
    return clustering.cluster_means(features_df).to_table(segmented_df.sparkSession)


def fit_segments(
    features_df: DataFrame, k: int = N_SEGMENTS, customers_df: DataFrame | None = None
) -> ClusterAssignment:
    """Cluster customers into ``k`` segments, numbered by descending size.

    Pass the same rows with extra columns as ``customers_df`` to avoid joining those back later.
    """
    model = clustering.fit_kmeans(features_df, "pk_cid", [k])[k]
    return clustering.assign_clusters_ordered_by_size(
        customers_df or features_df, "pk_cid", model.centres
    )


def elbow_curve(
    features_df: DataFrame, k_values: Sequence[int] = range(2, 15), restarts: int = 2
) -> DataFrame:
    """Return the within-cluster sum of squares per k, with the total sum of squares for scale.

    Values of k above the number of distinct points are skipped.
    """
    variance_sql = " + ".join(
        f"var_pop(`{name}`)" for name in feature_columns(features_df)
    )
    n_distinct, (total_sse,) = run_concurrently(
        features_df.sparkSession,
        lambda: clustering.count_distinct_points(features_df, max(k_values)),
        features_df.selectExpr(f"count(*) * ({variance_sql})").first,
    )
    valid_k_values = [k for k in k_values if k <= n_distinct]
    models = clustering.fit_kmeans(
        features_df, "pk_cid", valid_k_values, restarts=restarts
    )
    rows = [(k, model.sse, total_sse) for k, model in models.items()]
    return create_literal_df(
        features_df.sparkSession, rows, "k int, sse double, total_sse double"
    )


def distinguishing_features(
    centroids_df: DataFrame, k: int = N_SEGMENTS, threshold: float = SIGNIFICANT_GAP
) -> DataFrame:
    """Return each feature's centroids, largest gap from cluster 0 and significance flag.

    ``centroids_df`` has one row per cluster and feature. An empty cluster's centroid is null.
    """
    baseline_col, *other_cols = centroid_cols = [
        f"centre_{cluster}" for cluster in range(k)
    ]
    pivoted_df = (
        centroids_df.groupBy("feature").pivot("cluster", list(range(k))).max("centre")
    )
    gaps = F.array(*(F.abs(F.col(name) - F.col(baseline_col)) for name in other_cols))
    return (
        pivoted_df.toDF("feature", *centroid_cols)
        .withColumn("max_gap", F.array_max(gaps))
        .withColumn(
            "significant", F.coalesce(F.col("max_gap") >= threshold, F.lit(False))
        )
    )


def centroid_analysis(features_df: DataFrame, k: int = 5) -> DataFrame:
    """Fit ``k`` segments and return the centroid, size and significance per cluster and feature."""
    assignment = fit_segments(features_df, k)
    centroids_df = assignment.means.to_table(features_df.sparkSession)
    cluster_size = F.lit(assignment.sizes).cast("array<bigint>")[F.col("cluster")]
    significance_df = distinguishing_features(centroids_df, k).select(
        "feature", "significant"
    )
    return centroids_df.join(significance_df, "feature").select(
        *centroids_df.columns, cluster_size.alias("n_customers"), "significant"
    )
