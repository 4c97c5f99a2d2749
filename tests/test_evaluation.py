import numpy as np
import pytest

from patronscope.operators import evaluation
from tests.support import pairwise_auc, physical_plan, rows, table, to_pandas


def make_scores_df(spark, **groups):
    values = (
        (name, int(y), float(s)) for name, pairs in groups.items() for y, s in pairs
    )
    return table(spark, "g string, label int, score double", *values)


TIED_SCORES = [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)]


@pytest.fixture(scope="module")
def noisy():
    """Return random labels and scores, with about a third of the scores tied at 0.5."""
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 9000)
    return labels, np.where(rng.random(9000) < 1 / 3, 0.5, rng.normal(labels))


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    groups = table(spark, "g string", ("absent",), ("ones",), ("tied",))
    result = evaluation.roc_auc(
        make_scores_df(spark, tied=TIED_SCORES, ones=[(1, 0.3)]), ["g"], groups
    )
    assert rows(result) == [
        ("absent", 0, 0, None),
        ("ones", 1, 0, None),
        ("tied", 2, 2, 0.875),
    ]


def test_roc_curve_starts_at_the_origin(spark):
    assert rows(
        evaluation.roc_curve(
            make_scores_df(spark, tied=TIED_SCORES, ones=[(1, 0.3)]), ["g"]
        )
    ) == [
        ("ones", 0, None, None, 0.0),
        ("ones", 1, 0.3, None, 1.0),
        ("tied", 0, None, 0.0, 0.0),
        ("tied", 1, 0.9, 0.0, 0.5),
        ("tied", 2, 0.5, 0.5, 1.0),
        ("tied", 3, 0.1, 1.0, 1.0),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_classifier_metrics_match_numpy_reference(spark, noisy):
    labels, scores = noisy
    (row,) = evaluation.classifier_metrics(
        make_scores_df(spark, a=zip(*noisy)), []
    ).collect()
    predicted = scores > 0.5
    true_pos = (predicted & (labels == 1)).sum()
    assert (row.n_rows, row.true_pos, row.false_pos) == (
        9000,
        true_pos,
        predicted.sum() - true_pos,
    )
    assert row.accuracy == pytest.approx((predicted == labels).mean())
    assert row.f1 == pytest.approx(2 * true_pos / (predicted.sum() + labels.sum()))
    assert row.auc == pytest.approx(pairwise_auc(labels, scores), abs=1e-12)


@pytest.mark.usefixtures("many_partitions")
def test_downsampled_roc_curve_has_exact_points_and_approximates_auc(spark, noisy):
    labels, scores = noisy
    curve = evaluation.roc_curve(
        make_scores_df(spark, a=zip(*noisy), ones=[(1, 0.3)]), ["g"]
    )
    sampled = to_pandas(evaluation.downsample_roc_curve(curve, ["g"])).sort_values(
        "point_no"
    )
    assert (
        list(sampled["point_no"]) == list(range(len(sampled))) and len(sampled) <= 1000
    )
    assert sampled[["fpr", "tpr"]].iloc[[0, -1]].to_numpy().tolist() == [[0, 0], [1, 1]]
    thresholds = sampled["threshold"].to_numpy()[1:]
    assert (np.diff(thresholds) < 0).all()
    for label, rate in enumerate(["fpr", "tpr"]):
        expected = (scores[labels == label] >= thresholds[:, None]).mean(axis=1)
        np.testing.assert_allclose(sampled[rate][1:], expected)
    area = np.trapezoid(sampled["tpr"], sampled["fpr"])
    assert area == pytest.approx(pairwise_auc(labels, scores), abs=0.001)


def test_standard_threshold_is_inclusive_and_strict_threshold_is_exclusive(spark):
    cells = evaluation.confusion_matrix(
        make_scores_df(spark, a=[(0, 0.5), (1, 0.8), (1, 0.81)]), ["g"]
    )
    assert len(rows(cells)) == 8
    assert rows(cells.where("n_rows > 0").drop("g")) == [
        ("standard", 0, 1, 1),
        ("standard", 1, 1, 2),
        ("strict", 0, 0, 1),
        ("strict", 1, 0, 1),
        ("strict", 1, 1, 1),
    ]


def test_classification_report(spark):
    df = make_scores_df(
        spark, a=[(0, 0.1), (0, 0.2), (0, 0.5), (1, 0.9)], zeros=[(0, 0.1)]
    )
    report = {
        row[:2]: row[2:] for row in rows(evaluation.classification_report(df, ["g"]))
    }
    assert report["a", "0"] == pytest.approx((1, 2 / 3, 0.8, 3, 0.75))
    assert report["a", "1"] == pytest.approx((0.5, 1, 2 / 3, 1, 0.75))
    assert report["a", "macro avg"] == pytest.approx((0.75, 5 / 6, 11 / 15, 4, 0.75))
    assert report["a", "weighted avg"] == pytest.approx((0.875, 0.75, 23 / 30, 4, 0.75))
    assert report["zeros", "1"] == (0, 0, 0, 0, 1)


def test_metrics_scale_partitions_with_score_count_and_stay_exact(spark, noisy):
    df = make_scores_df(spark, a=zip(*noisy, strict=True)).repartition(3)
    metrics = evaluation.classifier_metrics(df, ["g"], scores_per_task=125)
    n_partitions = max(72, spark.sparkContext.defaultParallelism)
    assert physical_plan(metrics).count(f", {n_partitions}), REPARTITION_BY_NUM") == 3
    (result,) = metrics.collect()
    assert (result.n_rows, result.auc) == (
        9000,
        pytest.approx(pairwise_auc(*noisy), abs=1e-12),
    )
