"""k-means clustering on the feature columns of an encoded table."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.concurrency import map_concurrently
from patronscope.ml.encoding import feature_columns, feature_names
from patronscope.ml.layout import num_fit_partitions, checkpoint_deterministically
from patronscope.sources.small import collect_at_most, create_literal_df

MAX_ITERATIONS = 300
RESTARTS = 3
MAX_CLUSTERS = 1000
_MAX_COORDINATES = 1_000_000


@dataclass(frozen=True)
class Centres:
    """Cluster centres in ascending id order. Row i of ``coordinates`` belongs to ``clusters[i]``."""

    clusters: list[int]
    features: list[str]
    coordinates: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per cluster and feature."""
        rows = [
            (cluster, feature, value)
            for cluster, centre in zip(
                self.clusters, self.coordinates.tolist(), strict=True
            )
            for feature, value in zip(self.features, centre, strict=True)
        ]
        return create_literal_df(
            spark, rows, "cluster int, feature string, centre double"
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Centres":
        rows = collect_at_most(df, _MAX_COORDINATES, "centre coordinates")
        values = {(row.cluster, row.feature): row.centre for row in rows}
        clusters = sorted({row.cluster for row in rows})
        features = sorted({row.feature for row in rows})
        coordinates = [
            [values[cluster, feature] for feature in features] for cluster in clusters
        ]
        return cls(clusters, features, np.array(coordinates))

    def columns_in(self, features_df: DataFrame) -> list[str]:
        """Return the columns of ``features_df`` that hold ``self.features``, in the same order."""
        columns = {
            feature: column for column, feature in feature_names(features_df).items()
        }
        return [columns[feature] for feature in self.features]


@dataclass(frozen=True)
class ClusteringResult:
    """Fitted centres and ``sse``, the sum of squared distances from rows to their nearest centre."""

    centres: Centres
    sse: float


def _mean_vector(columns: Iterable[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'avg(`{column}`)' for column in columns)}) AS means"
    )


def cluster_means(features_df: DataFrame, cluster: str = "cluster") -> Centres:
    """Compute the mean feature vector of each non-empty cluster."""
    names = feature_names(features_df)
    means = features_df.groupBy(cluster).agg(_mean_vector(names))
    rows = sorted(collect_at_most(means, MAX_CLUSTERS, "clusters"))
    return Centres(
        [row[0] for row in rows], list(names.values()), np.array([r[1] for r in rows])
    )


def _distances_to(coordinates: np.ndarray):
    """Return a closure for executors that maps n points to an (n, k) array of squared distances."""

    def compute_squared_distances(points: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.square(points - centre).sum(axis=1) for centre in coordinates], axis=1
        )

    return compute_squared_distances


def assign_clusters(features_df: DataFrame, centres: Centres) -> DataFrame:
    """Add the nearest centre as ``cluster`` and the ``squared_distance`` to it.

    Ties go to the lower cluster id. Returns an empty DataFrame if there are no centres.
    """
    if not centres.clusters:
        return features_df.limit(0).withColumns(
            {"cluster": F.lit(0), "squared_distance": F.lit(0.0)}
        )
    columns = centres.columns_in(features_df)
    distance_exprs = (
        " + ".join(
            f"pow(`{name}` - ({x!r}D), 2)"
            for name, x in zip(columns, centre, strict=True)
        )
        for centre in centres.coordinates.tolist()
    )
    nearest_position = F.array_position("_distances", F.array_min("_distances")).cast(
        "int"
    )
    assignment_columns = {
        "cluster": F.element_at(F.lit(centres.clusters), nearest_position),
        "squared_distance": F.array_min("_distances"),
    }
    with_distances = features_df.withColumn(
        "_distances", F.expr(f"array({', '.join(distance_exprs)})")
    )
    return with_distances.withColumns(assignment_columns).drop("_distances")


def refine_centres(
    features_df: DataFrame, centres: Centres, max_iterations: int = MAX_ITERATIONS
) -> Centres:
    """Run Lloyd's algorithm from given initial centres, which MLlib's DataFrame API doesn't support.

    Stops when no assignment changes; assigning rows to the result counts as the last iteration.
    Empty clusters keep their centres. ``features_df`` is read once per iteration and should be
    materialised.
    """
    if not centres.clusters:
        return centres
    points = features_df.select(*centres.columns_in(features_df))
    previous = current = centres.coordinates
    for iteration in range(1, max_iterations):
        sums, sizes, any_reassigned = _compute_lloyd_totals(points, current, previous)
        if iteration > 1 and not any_reassigned:
            break
        previous = current
        current = np.divide(sums, sizes, out=current.copy(), where=sizes > 0)
    return replace(centres, coordinates=current)


def _compute_lloyd_totals(
    points: DataFrame, current_centres: np.ndarray, previous_centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return per-cluster feature sums and row counts, and whether any assignment changed."""
    k, n_features = current_centres.shape
    distances_to_current = _distances_to(current_centres)
    distances_to_previous = _distances_to(previous_centres)

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((k, n_features + 2))
        any_reassigned = False
        for batch in batches:
            values = batch.to_numpy()
            nearest = distances_to_current(values).argmin(axis=1)
            # Once a row has been reassigned, later batches skip the previous centres.
            any_reassigned = (
                any_reassigned
                or (nearest != distances_to_previous(values).argmin(axis=1)).any()
            )
            values_with_count = np.column_stack([values, np.ones(len(values))])
            totals[:, :-1] += [
                values_with_count[nearest == i].sum(axis=0) for i in range(k)
            ]
        totals[:, -1] = any_reassigned
        yield pd.DataFrame({"cell": np.arange(totals.size), "total": totals.ravel()})

    partial_totals = points.mapInPandas(aggregate_partition, "cell long, total double")
    totals = np.zeros((k, n_features + 2))
    for flat_index, total in partial_totals.groupBy("cell").sum("total").collect():
        totals.flat[flat_index] = total
    return totals[:, :n_features], totals[:, [n_features]], totals[:, -1].any()


def count_distinct_points(features_df: DataFrame, limit: int) -> int:
    """Count the distinct feature vectors, capped at ``limit``."""
    return (
        features_df.select(F.xxhash64(*feature_columns(features_df)))
        .distinct()
        .limit(limit)
        .count()
    )


def fit_kmeans(
    features_df: DataFrame,
    key: str,
    k_values: Sequence[int],
    seed: int = 42,
    restarts: int = RESTARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, ClusteringResult]:
    """Fit k-means ``restarts`` times for each k and return the result with the lowest SSE per k.

    All fits run concurrently on one checkpointed DataFrame. A result has fewer than k centres only
    if there are fewer than k distinct rows.
    """
    names = feature_names(features_df)
    n_rows = features_df.count()

    def make_centres(coordinates: Sequence) -> Centres:
        return Centres(
            list(range(len(coordinates))), list(names.values()), np.array(coordinates)
        )

    if n_rows == 0:
        return {k: ClusteringResult(make_centres([]), 0.0) for k in k_values}
    vectors = features_df.select(
        key, array_to_vector(F.array(*names)).alias("features")
    )
    vectors = checkpoint_deterministically(vectors, [key], num_fit_partitions(n_rows))

    def fit(run: tuple[int, int]) -> ClusteringResult:
        k, restart = run
        # The block solver fails when initialisation finds fewer than k distinct rows.
        model = KMeans(
            k=k, seed=seed + restart, maxIter=max_iterations, solver="row"
        ).fit(vectors)
        centres_with_sizes = zip(
            model.clusterCenters(), model.summary.clusterSizes, strict=False
        )
        return ClusteringResult(
            make_centres([c for c, size in centres_with_sizes if size]),
            model.summary.trainingCost,
        )

    runs = [(k, restart) for k in k_values for restart in range(restarts)]
    results = dict(
        zip(runs, map_concurrently(features_df.sparkSession, fit, runs), strict=True)
    )
    best_by_k = {
        k: min((results[k, r] for r in range(restarts)), key=lambda c: c.sse)
        for k in k_values
    }
    return {
        k: _add_missing_clusters(features_df, key, clustering, k)
        for k, clustering in best_by_k.items()
    }


def _add_missing_clusters(
    features_df: DataFrame, key: str, clustering: ClusteringResult, k: int
) -> ClusteringResult:
    """If MLlib returned fewer than k clusters, initialise each missing one at the farthest point."""
    centres, sse = clustering.centres, clustering.sse
    if len(centres.clusters) == k:
        return clustering
    for _ in range(len(centres.clusters), count_distinct_points(features_df, k)):
        assigned = assign_clusters(features_df, centres).orderBy(
            F.desc("squared_distance"), key
        )
        farthest_point = assigned.select(*centres.columns_in(features_df)).first()
        coordinates = np.vstack([centres.coordinates, farthest_point])
        centres = refine_centres(
            features_df,
            Centres(list(range(len(coordinates))), centres.features, coordinates),
        )
        (sse,) = (
            assign_clusters(features_df, centres).agg(F.sum("squared_distance")).first()
        )
    return ClusteringResult(centres, sse)


@dataclass(frozen=True)
class ClusterAssignment:
    """Rows with their ``cluster``, and each cluster's mean and size."""

    rows: DataFrame
    means: Centres
    sizes: list[int]


def assign_clusters_ordered_by_size(
    features_df: DataFrame, key: str, centres: Centres
) -> ClusterAssignment:
    """Assign rows to clusters numbered from 0 by descending size, breaking ties by lowest key."""
    assigned = assign_clusters(features_df, centres).drop("squared_distance")
    cluster_stats = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.min(key).alias("first"),
        _mean_vector(centres.columns_in(features_df)),
    )
    cluster_stats = sorted(
        cluster_stats.collect(), key=lambda row: (-row.size, row.first)
    )
    old_ids = F.lit([row.cluster for row in cluster_stats]).cast("array<int>")
    new_id = F.array_position(old_ids, F.col("cluster")).cast("int") - 1
    means = Centres(
        list(range(len(cluster_stats))),
        centres.features,
        np.array([r.means for r in cluster_stats]),
    )
    return ClusterAssignment(
        assigned.withColumn("cluster", new_id),
        means,
        [row.size for row in cluster_stats],
    )
