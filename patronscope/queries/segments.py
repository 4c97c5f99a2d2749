"""Queries for tuning and interpreting the k-means customer segmentation."""

from pyspark.sql import DataFrame, SparkSession

from patronscope.plans import segments
from patronscope.plans.features import SEGMENTATION, feature_matrix
from patronscope.sources.inputs import read_inputs
from patronscope.sources.scratch import materialize


def _load_clustering_points(spark: SparkSession, input_dir: str) -> DataFrame:
    features = feature_matrix(read_inputs(spark, input_dir), SEGMENTATION)
    return materialize(segments.select_clustering_features(features))


def elbow_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute within-cluster dispersion for 2 to 14 clusters, to help choose k."""
    return segments.elbow_curve(_load_clustering_points(spark, input_dir))


def kmeans_centroid_analysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit five clusters and return their centroids and distinguishing features."""
    return segments.centroid_analysis(_load_clustering_points(spark, input_dir))
