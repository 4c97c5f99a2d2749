"""Order-dependent operations that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronscope.session import shuffle_partitions
from patronscope.sources.scratch import materialize


class RangeBuckets:
    """Range-partition each group's rows by ``order_by`` into buckets of roughly equal size.

    A running sum is the cumulative sum within a row's bucket (the ``so_far`` window) plus the
    totals of the preceding buckets (the ``earlier`` window, over one row per bucket). This avoids
    processing an entire group in one task, regardless of skew. ``order_by`` must be unique within
    a group. If ``n_ranges`` is omitted, the session's shuffle settings determine the bucket count.
    """

    def __init__(
        self,
        by: Sequence[str],
        order_by: Sequence[Column | str],
        n_ranges: int | None = None,
    ):
        self._sort = [*by, *order_by]
        self.key = [*by, "_range"]
        self._n_ranges = n_ranges
        start = Window.unboundedPreceding
        self.so_far = (
            Window.partitionBy(*self.key).orderBy(*order_by).rowsBetween(start, 0)
        )
        self.earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(start, -1)

    def cut(self, df: DataFrame) -> DataFrame:
        """Add each row's bucket ID as ``_range``. Boundaries are resampled on every action."""
        partition_args = [self._n_ranges] if self._n_ranges else []
        return df.repartitionByRange(*partition_args, *self._sort).withColumn(
            "_range", F.spark_partition_id()
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Put each bucket in its own partition for ``so_far``, avoiding hash collisions."""
        n_partitions = self._n_ranges or shuffle_partitions(df.sparkSession)
        return df.repartitionById(n_partitions, F.col("_range"))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``<col>_running`` and the group total ``<col>_total``.

    Each ``RangeBuckets`` bucket gets a leading offset row with the sums of the preceding buckets,
    so no join or broadcast is needed.
    """
    buckets = RangeBuckets(by, ["_is_data", *order_by])
    group_window = Window.partitionBy(*by)
    # Materialize so that both consumers see the same bucket boundaries.
    bucketed_df = materialize(buckets.cut(df.withColumn("_is_data", F.lit(True))))
    offsets_df = (
        bucketed_df.groupBy(*buckets.key)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *buckets.key,
            F.lit(False).alias("_is_data"),
            *(F.sum(name).over(buckets.earlier).alias(name) for name in value_cols),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )
    return (
        buckets.gather(bucketed_df.unionByName(offsets_df, allowMissingColumns=True))
        .select(
            *df.columns,
            "_is_data",
            *(F.sum(c).over(buckets.so_far).alias(f"{c}_running") for c in value_cols),
            *(
                F.first(f"{c}_total").over(buckets.so_far).alias(f"{c}_total")
                for c in value_cols
            ),
        )
        .filter("_is_data")
        .drop("_is_data")
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``place``, computed after the limit."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, dropping the ordering columns.

    Uses an aggregate rather than a window, so hot keys are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key, *order_by)]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    output_cols = [name for name in df.columns if name not in order_by]
    return df.groupBy(*key).agg(latest).select(*key, "_latest.*").select(*output_cols)
