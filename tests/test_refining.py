import numpy as np

from patronscope.ml import clustering
from tests.support import settings


def test_previous_centroid_distances_are_skipped_after_first_reassignment(
    spark, monkeypatch
):
    n_evaluated = spark.sparkContext.accumulator(0)
    distances_to = clustering._distances_to

    def distances_to_spy(coordinates):
        distance_fn = distances_to(coordinates)
        return lambda points: n_evaluated.add(len(points)) or distance_fn(points)

    monkeypatch.setattr(clustering, "_distances_to", distances_to_spy)
    points = spark.range(100, numPartitions=1).selectExpr("double(id) AS x")
    centroids = np.array([[0.0], [99.0]])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        sums, sizes, reassigned = clustering._compute_lloyd_totals(
            points, centroids, centroids[::-1]
        )
        assert reassigned and n_evaluated.value == 110
        assert (sums / sizes).tolist() == [[24.5], [74.5]]
        assert not clustering._compute_lloyd_totals(points, centroids, centroids)[2]
