"""Partitioning and ordering of training data for iterative MLlib algorithms."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronscope.sources.scratch import checkpoint

MAX_ROWS_PER_TASK = 1_000_000

# Below this size, a tree task spends longer shuffling its histograms than computing them.
MIN_ROWS_PER_TASK = 40_000
# A classifier only gets more tasks than this when they would exceed MAX_ROWS_PER_TASK.
MAX_UNDERFILLED_TASKS = 12
# Limit across all concurrent fits. With around 50 features, this is about 1 GB of memory.
MAX_ROWS_PER_CORE = 2 * MAX_ROWS_PER_TASK


def num_fit_partitions(n_rows: int) -> int:
    """Return the number of partitions for an iterative fit.

    Each task adds scheduling and aggregation overhead to every iteration, so the count grows with
    the square root of the row count until tasks reach ``MAX_ROWS_PER_TASK``. It is independent of
    cluster size, which may change between runs.
    """
    return max(1, math.isqrt(n_rows) // 32, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def num_classifier_partitions(n_rows: int, concurrent_fits: int = 1) -> int:
    """Return the number of partitions per classifier when fitting ``concurrent_fits`` at once.

    At every level of every tree, each task shuffles one histogram per node regardless of its row
    count. This favors fewer, larger tasks, especially when concurrent fits keep the cores busy.
    """
    max_useful_tasks = max(2, n_rows // (MIN_ROWS_PER_TASK * concurrent_fits))
    target_tasks = min(
        num_fit_partitions(n_rows), max_useful_tasks, MAX_UNDERFILLED_TASKS
    )
    return max(target_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def max_concurrent_fits(n_rows: int, n_cores: int) -> int:
    """Return how many fits of this size can run concurrently within the memory budget.

    Each fit caches its own copy of the data and scans it at every level of every tree. A few
    large fits saturate the cores, so adding more would only spill those copies to disk.
    """
    return max(1, n_cores * MAX_ROWS_PER_CORE // max(n_rows, 1))


def checkpoint_deterministically(
    df: DataFrame, key: Sequence[str], n_partitions: int
) -> DataFrame:
    """Checkpoint ``df`` with partitioning and row order determined only by ``key``.

    MLlib's seeded sampling depends on row position, so this makes models reproducible for a given
    seed, even when partitions are reread after an executor is lost.
    """
    return checkpoint(df.repartition(n_partitions, *key).sortWithinPartitions(*key))
