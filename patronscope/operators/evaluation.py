"""Evaluation metrics for binary classifiers.

Every operator takes rows with a 0/1 ``label`` and a ``score``, plus grouping columns ``by``, so a
single pass covers many products, models or months. The optional ``groups_df`` lists groups that
must appear in the result even if they have no rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.functions.numeric import count_rows, ratio_or_zero
from patronscope.operators.ordering import RangeBuckets, running_totals

SCORES_PER_TASK = 500_000


@dataclass(frozen=True)
class DecisionThreshold:
    """Predicts 1 for scores above ``threshold``, or equal to it if ``inclusive``."""

    threshold: float
    inclusive: bool = False

    def passed(self, score_col: str = "score") -> Column:
        score = F.col(score_col)
        return score >= self.threshold if self.inclusive else score > self.threshold

    def predicted(self, score_col: str = "score") -> Column:
        return self.passed(score_col).cast("int")


ARGMAX_THRESHOLD = DecisionThreshold(0.5)
STANDARD_THRESHOLD = DecisionThreshold(0.5, inclusive=True)
STRICT_THRESHOLD = DecisionThreshold(0.8)


def _fill_missing_groups(
    df: DataFrame, groups_df: DataFrame | None, count_cols: Sequence[str]
) -> DataFrame:
    if groups_df is None:
        return df
    return groups_df.join(df, groups_df.columns, "left").fillna(0, list(count_cols))


def _confusion_count(
    threshold: DecisionThreshold, label: int, predicted: int
) -> Column:
    return F.count_if((F.col("label") == label) & (threshold.predicted() == predicted))


def confusion_matrix(
    scored_df: DataFrame,
    by: Sequence[str],
    thresholds: Mapping[str, DecisionThreshold] | None = None,
    groups_df: DataFrame | None = None,
) -> DataFrame:
    """Count rows per group, named threshold, label and predicted class, including zero counts."""
    thresholds = thresholds or {
        "standard": STANDARD_THRESHOLD,
        "strict": STRICT_THRESHOLD,
    }
    cells = [
        (name, label, pred)
        for name in thresholds
        for label in (0, 1)
        for pred in (0, 1)
    ]
    count_cols = [f"cell_{i}" for i in range(len(cells))]
    counts_df = scored_df.groupBy(*by).agg(
        *(
            _confusion_count(thresholds[name], label, pred).alias(column)
            for column, (name, label, pred) in zip(count_cols, cells, strict=True)
        )
    )
    rows = [
        F.struct(
            F.lit(name).alias("cut"),
            F.lit(label).alias("label"),
            F.lit(pred).alias("predicted"),
            F.col(column).alias("n_rows"),
        )
        for column, (name, label, pred) in zip(count_cols, cells, strict=True)
    ]
    return _fill_missing_groups(counts_df, groups_df, count_cols).select(
        *by, F.inline(F.array(*rows))
    )


def classification_report(
    scored_df: DataFrame,
    by: Sequence[str],
    threshold: DecisionThreshold = STANDARD_THRESHOLD,
    groups_df: DataFrame | None = None,
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro/weighted averages and accuracy.

    Metrics with a zero denominator are reported as 0.
    """
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    counts_df = scored_df.groupBy(*by).agg(
        *(
            _confusion_count(threshold, *cell).alias(name)
            for name, cell in cells.items()
        )
    )
    tn, fp, fn, tp = (F.col(name) for name in cells)
    negatives, positives = tn + fp, tp + fn
    total = negatives + positives

    def class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "precision_score": ratio_or_zero(true_pos, true_pos + false_pos),
            "recall_score": ratio_or_zero(true_pos, true_pos + false_neg),
            "f1_score": _f1(true_pos, false_pos, false_neg),
        }

    def build_row(name: str, metrics: Mapping[str, Column], support: Column) -> Column:
        metric_cols = (value.alias(metric) for metric, value in metrics.items())
        return F.struct(
            F.lit(name).alias("line"), *metric_cols, support.alias("support")
        )

    neg_metrics = class_metrics(tn, fn, fp)
    pos_metrics = class_metrics(tp, fp, fn)
    macro_avg = {
        name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in neg_metrics
    }
    weighted_avg = {
        name: ratio_or_zero(
            neg_metrics[name] * negatives + pos_metrics[name] * positives, total
        )
        for name in neg_metrics
    }
    report_rows = F.array(
        build_row("0", neg_metrics, negatives),
        build_row("1", pos_metrics, positives),
        build_row("macro avg", macro_avg, total),
        build_row("weighted avg", weighted_avg, total),
    )
    return _fill_missing_groups(counts_df, groups_df, list(cells)).select(
        *by, F.inline(report_rows), ratio_or_zero(tn + tp, total).alias("accuracy")
    )


def _f1(true_pos: Column, false_pos: Column, false_neg: Column) -> Column:
    return ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg)


def _label_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count labels per group and distinct score, so ties are aggregated before sorting."""
    return scored_df.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("positive"),
        F.count_if(F.col("label") == 0).alias("negative"),
    )


def classifier_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    threshold: DecisionThreshold = ARGMAX_THRESHOLD,
    scores_per_task: int = SCORES_PER_TASK,
) -> DataFrame:
    """Compute row, label and confusion counts, accuracy, positive-class F1 and exact AUC per group.

    AUC gives tied scores half credit and is null if either class is absent. The input is counted
    first to limit each task to roughly ``scores_per_task`` scores, even if few are tied.
    """
    min_tasks = math.ceil(scored_df.count() / scores_per_task)
    n_tasks = max(min_tasks, scored_df.sparkSession.sparkContext.defaultParallelism)
    buckets = RangeBuckets(by, [F.desc("score")], n_tasks)
    # Salt with the input partition ID so that a very frequent score does not skew a single task.
    salted_df = scored_df.select(
        *by, "score", "label", F.spark_partition_id().alias("_source")
    )
    counts_df = _label_counts(
        salted_df.repartition(n_tasks, *by, "_source", "score"), [*by, "_source"]
    )
    merged_df = (
        buckets.cut(counts_df.drop("_source"))
        .groupBy(*buckets.key, "score")
        .agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    )
    return _metrics_from_counts(buckets.gather(merged_df), buckets, by, threshold)


def _metrics_from_counts(
    counts_df: DataFrame,
    buckets: RangeBuckets,
    by: Sequence[str],
    threshold: DecisionThreshold,
) -> DataFrame:
    """Compute metrics from ``_label_counts`` after ``buckets.cut`` and ``buckets.gather``."""
    # Use doubles, since the pair count overflows a bigint at a few billion rows.
    concordant_pairs = F.sum(
        F.col("negative") * F.col("positives_above").cast("double")
    )
    positives_above_in_bucket = (
        F.sum("positive").over(buckets.so_far) - F.col("positive") / 2
    )
    totals_df = (
        counts_df.withColumn("positives_above", positives_above_in_bucket)
        .groupBy(*buckets.key)
        .agg(
            F.sum("positive").alias("positive"),
            F.sum("negative").alias("negative"),
            count_rows("positive", threshold.passed()).alias("true_pos"),
            count_rows("negative", threshold.passed()).alias("false_pos"),
            concordant_pairs.alias("won_in_range"),
        )
        .withColumn(
            "positives_above", F.zeroifnull(F.sum("positive").over(buckets.earlier))
        )
        .groupBy(*by)
        .agg(
            F.sum("positive").alias("n_positive"),
            F.sum("negative").alias("n_negative"),
            F.sum("true_pos").alias("true_pos"),
            F.sum("false_pos").alias("false_pos"),
            (F.sum("won_in_range") + concordant_pairs).alias("pairs_won"),
        )
    )
    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    true_pos = F.col("true_pos")
    false_pos = F.col("false_pos")
    false_neg = positives - true_pos
    true_neg = negatives - false_pos
    n_rows = positives + negatives
    return totals_df.select(
        *by,
        n_rows.alias("n_rows"),
        positives,
        negatives,
        true_pos,
        false_pos,
        false_neg.alias("false_neg"),
        true_neg.alias("true_neg"),
        ratio_or_zero(true_pos + true_neg, n_rows).alias("accuracy"),
        _f1(true_pos, false_pos, false_neg).alias("f1"),
        F.try_divide("pairs_won", positives.cast("double") * negatives).alias("auc"),
    )


def roc_auc(
    scored_df: DataFrame, by: Sequence[str], groups_df: DataFrame | None = None
) -> DataFrame:
    """Compute label counts and the exact area under the ROC curve per group."""
    count_cols = ["n_positive", "n_negative"]
    buckets = RangeBuckets(by, [F.desc("score")])
    bucketed_df = buckets.gather(buckets.cut(_label_counts(scored_df, by)))
    metrics_df = _metrics_from_counts(bucketed_df, buckets, by, ARGMAX_THRESHOLD)
    return _fill_missing_groups(
        metrics_df.select(*by, *count_cols, "auc"), groups_df, count_cols
    )


def roc_curve(
    scored_df: DataFrame, by: Sequence[str], groups_df: DataFrame | None = None
) -> DataFrame:
    """Compute the ROC curve per group, with one point per distinct score in descending order.

    Point 0 is the origin. FPR is null for groups with no negatives, and TPR is null for groups
    with no positives.
    """

    def build_point(
        index: Column, threshold: Column, false_pos: Column, true_pos: Column
    ) -> Column:
        return F.struct(
            index.alias("point_no"),
            threshold.alias("threshold"),
            F.try_divide(false_pos, "negative_total").alias("fpr"),
            F.try_divide(true_pos, "positive_total").alias("tpr"),
        )

    index, zero = F.col("point_running"), F.lit(0)
    point = build_point(
        index, F.col("score"), F.col("negative_running"), F.col("positive_running")
    )
    origin = build_point(zero, F.lit(None), zero, zero)
    points = F.when(index == 1, F.array(origin, point)).otherwise(F.array(point))
    counts_df = _label_counts(scored_df, by).withColumn("point", F.lit(1))
    cumulative_df = running_totals(
        counts_df, by, [F.desc("score")], ["positive", "negative", "point"]
    )
    curve_df = cumulative_df.select(*by, F.inline(points))
    if groups_df is None:
        return curve_df
    empty_groups_df = groups_df.subtract(scored_df.select(*by).distinct()).withColumn(
        "point_no", zero
    )
    return curve_df.unionByName(empty_groups_df, allowMissingColumns=True)


def downsample_roc_curve(
    curve_df: DataFrame, by: Sequence[str], n_segments: int = 500
) -> DataFrame:
    """Downsample each ROC curve to at most ``2 * n_segments`` points, dropping single-class groups.

    The curve is split into segments of equal width in fpr + tpr, and the endpoints of each are
    retained. This changes the AUC by at most ``1 / (2 * n_segments)``.
    """
    position = (F.col("fpr") + F.col("tpr")) / 2
    segment = F.least(F.floor(position * n_segments), F.lit(n_segments - 1))
    point = F.struct("point_no", "threshold", "fpr", "tpr")
    return (
        curve_df.filter(position.isNotNull())
        .groupBy(*by, segment)
        .agg(F.array_distinct(F.array(F.min(point), F.max(point))).alias("ends"))
        .groupBy(*by)
        .agg(F.sort_array(F.flatten(F.collect_list("ends"))).alias("points"))
        .select(*by, F.posexplode("points").alias("point_no", "point"))
        .select(*by, "point_no", "point.threshold", "point.fpr", "point.tpr")
    )
