"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.llm.frames import store
from patronscope.sources.small import create_literal_df


def add_row_numbers(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a zero-based ``row_number`` and a partition id ``range``; also return the row count.

    Rows are range-partitioned by ``order_by`` into roughly equal shuffle partitions, sorted, and
    materialised so every reader sees the same numbers. Only one row per partition is collected and
    broadcast. Rows that tie on ``order_by`` share a partition and are numbered in arbitrary order.
    """
    partitioned = store(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("range").agg(F.min("place"), F.count("*")).collect()
    )
    *starts, n_rows = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = create_literal_df(
        df.sparkSession,
        [
            (index, start - min_id)
            for (index, min_id, _), start in zip(partition_stats, starts, strict=True)
        ],
        "range int, shift long",
    )
    numbered = partitioned.join(F.broadcast(offsets), "range").select(
        *df.columns, "range", (F.col("place") + F.col("shift")).alias("row_number")
    )
    return numbered, n_rows
