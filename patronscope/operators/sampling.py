"""Deterministic, exact-size sampling, holdout splits, undersampling and fold assignment.

Each row's sort key is a seeded hash of its key columns, so results are independent of row order
and partitioning and are stable across task retries. Selecting the k rows with the lowest sort keys
is a simple filter once the k-th sort key is known, and that boundary is found from histograms of
hash prefixes. The rows themselves are never sorted or shuffled.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.session import shuffle_partitions
from patronscope.sources.scratch import materialize
from patronscope.sources.small import collect_at_most

GroupKey = tuple
SplitBoundariesFn = Callable[[Mapping[GroupKey, int]], Mapping[GroupKey, Sequence[int]]]
# Applies a precomputed split to any DataFrame whose keys were included in that split.
SplitAssigner = Callable[[DataFrame], DataFrame]

# Each histogram pass splits the remaining candidate sort keys into 1,024 buckets.
_BITS_PER_PASS = 10
# Buckets with at most this many rows are resolved by collecting their individual sort keys.
_RESOLVE_ROWS = 2048
_MAX_HISTOGRAM_ROWS = 1_000_000
_COPIES_PER_TASK = 100_000


def random_split_exact(
    df: DataFrame,
    key: Sequence[str],
    boundaries_fn: SplitBoundariesFn,
    seed: int | str,
    by: Sequence[str] = (),
    together: Sequence[str] = (),
) -> DataFrame:
    """Randomly split each group into exact-size parts and add the 0-based index as ``part``.

    ``key`` must be unique within a group and determines the random order; ``by`` should have low
    cardinality. ``boundaries_fn`` receives all group sizes and returns each group's boundaries as
    ascending cumulative row counts. Rows with equal ``together`` values sort next to each other,
    at the same position in every table. ``df`` is scanned several times, so materialize it first.
    """
    return _build_split_assigner(df, key, boundaries_fn, seed, by, together)(df)


def _build_split_assigner(
    df: DataFrame,
    key: Sequence[str],
    boundaries_fn: SplitBoundariesFn,
    seed: int | str,
    by: Sequence[str],
    together: Sequence[str] = (),
) -> SplitAssigner:
    sort_key = F.xxhash64(F.lit(seed), *key)
    if together:
        shared_prefix = F.shiftleft(F.xxhash64(F.lit(seed), *together), 32)
        sort_key = shared_prefix.bitwiseOR(F.shiftrightunsigned(sort_key, 32))
    sort_cols = {"_ticket": sort_key, "_tiebreak": F.xxhash64(*key)}

    part = F.lit(0)
    for group, boundary_keys in _find_boundary_sort_keys(
        df.withColumns(sort_cols), by, boundaries_fn
    ).items():
        part_sql = " + ".join(
            _after_boundary_sql(boundary) for boundary in boundary_keys
        )
        part = F.when(_in_group(by, group), F.expr(part_sql)).otherwise(part)
    return (
        lambda target_df: target_df.withColumns(sort_cols)
        .withColumn("part", part)
        .drop(*sort_cols)
    )


@dataclass
class _RankSearch:
    """Search state for a target sort key, the ``rank``-th of the ``n_rows`` in ``bucket``."""

    group: GroupKey
    rank: int
    bucket: int | tuple[int, int] | None = None
    n_rows: int = 0

    def narrow(self, histogram: Sequence[tuple]) -> None:
        buckets = sorted(
            (child, n) for parent, child, n in histogram if parent == self.bucket
        )
        cumulative_counts = list(accumulate(n for _, n in buckets))
        index = bisect_left(cumulative_counts, self.rank)
        self.bucket, self.n_rows = buckets[index]
        self.rank -= cumulative_counts[index] - self.n_rows


def _find_boundary_sort_keys(
    hashed_df: DataFrame, by: Sequence[str], boundaries_fn: SplitBoundariesFn
) -> dict[GroupKey, list]:
    """Find the last (sort key, tiebreak) before each boundary per group; None if there is none."""
    shift = 64 - _BITS_PER_PASS
    histograms = _collect_histograms(
        hashed_df, by, F.lit(None), F.shiftright("_ticket", shift)
    )
    sizes = {group: sum(n for _, _, n in rows) for group, rows in histograms.items()}
    searches = [
        _RankSearch(group, rank)
        for group, ranks in boundaries_fn(sizes).items()
        for rank in ranks
    ]

    pending = [search for search in searches if search.rank > 0]
    resolved = False
    while pending:
        for search in pending:
            search.narrow(histograms[search.group])
        if resolved:
            break
        parent_bucket = F.shiftright("_ticket", shift)
        shift -= _BITS_PER_PASS
        resolved = shift < 0 or all(
            search.n_rows <= _RESOLVE_ROWS for search in pending
        )
        child_bucket = (
            F.struct("_ticket", "_tiebreak")
            if resolved
            else F.shiftright("_ticket", shift)
        )
        histograms = _collect_histograms(
            hashed_df.filter(_in_search_buckets(by, parent_bucket, pending)),
            by,
            parent_bucket,
            child_bucket,
        )

    boundary_keys = defaultdict(list)
    for search in searches:
        boundary_keys[search.group].append(search.bucket)
    return boundary_keys


def _collect_histograms(
    hashed_df: DataFrame, by: Sequence[str], parent_bucket: Column, child_bucket: Column
) -> dict[GroupKey, list[tuple]]:
    counts_df = hashed_df.groupBy(
        *by, parent_bucket.alias("_outer"), child_bucket.alias("_inner")
    ).count()
    histograms = defaultdict(list)
    for row in collect_at_most(
        counts_df, _MAX_HISTOGRAM_ROWS, "buckets; a draw takes few groups"
    ):
        histograms[row[: len(by)]].append(row[len(by) :])
    return histograms


def _in_search_buckets(
    by: Sequence[str], bucket: Column, searches: Sequence[_RankSearch]
) -> Column:
    buckets = defaultdict(list)
    for search in searches:
        buckets[search.group].append(search.bucket)
    return reduce(
        or_, (_in_group(by, group) & bucket.isin(ids) for group, ids in buckets.items())
    )


def _in_group(by: Sequence[str], group: GroupKey) -> Column:
    conditions = (
        F.col(name).eqNullSafe(value) for name, value in zip(by, group, strict=True)
    )
    return reduce(and_, conditions, F.lit(True))


def _after_boundary_sql(boundary: tuple[int, int] | None) -> str:
    if boundary is None:
        return "1"
    sort_key, tiebreak = boundary
    return f"int(_ticket > {sort_key}L OR (_ticket = {sort_key}L AND _tiebreak > {tiebreak}L))"


def _to_fraction(fraction: float) -> Fraction:
    """Convert to an exact decimal fraction to avoid floating-point error in row counts."""
    if not 0 < fraction <= 1:
        raise ValueError(f"A share must be above 0 and at most 1, not {fraction}")
    return Fraction(str(fraction))


def number_duplicates(
    df: DataFrame, copies_per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Add ``copy_no``, a 1-based sequence number within each set of identical rows.

    Duplicates are counted before the shuffle, and heavily duplicated rows are expanded again
    across multiple tasks to avoid skew.
    """
    counts_df = materialize(df.groupBy(*df.columns).agg(F.count("*").alias("_copies")))
    regular_df = counts_df.filter(F.col("_copies") <= copies_per_task).withColumn(
        "_from", F.lit(1)
    )
    skewed_df = (
        counts_df.filter(F.col("_copies") > copies_per_task)
        .withColumn(
            "_from", F.explode(F.sequence(F.lit(1), "_copies", F.lit(copies_per_task)))
        )
        .repartition(shuffle_partitions(df.sparkSession), "_from")
    )
    chunk_end = F.least(F.col("_from") + (copies_per_task - 1), "_copies")
    return regular_df.unionByName(skewed_df).select(
        *df.columns, F.explode(F.sequence("_from", chunk_end)).alias("copy_no")
    )


def sample_exact(
    df: DataFrame,
    key: Sequence[str],
    fraction: float,
    seed: int = 42,
    together: Sequence[str] = (),
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounded down, without replacement."""

    def get_boundaries(sizes):
        return {
            group: [math.floor(n * _to_fraction(fraction))]
            for group, n in sizes.items()
        }

    return (
        random_split_exact(df, key, get_boundaries, seed, together=together)
        .filter(F.col("part") == 0)
        .drop("part")
    )


def holdout_split(
    df: DataFrame,
    key: Sequence[str],
    by: Sequence[str] = (),
    fraction: float = 0.2,
    seeds: tuple[int, int] = (42, 52),
) -> DataFrame:
    """Add a ``split`` column that assigns each row to 'train', 'test' or 'validation'.

    Validation takes ``fraction`` of each group and test takes ``fraction`` of the remainder, both
    rounded up, so the default is a 64/16/20 split. The first seed samples the validation rows and
    the second the test rows.
    """
    return build_holdout_assigner(df, key, by, fraction, seeds)(df)


def build_holdout_assigner(
    df: DataFrame,
    key: Sequence[str],
    by: Sequence[str] = (),
    fraction: float = 0.2,
    seeds: tuple[int, int] = (42, 52),
) -> SplitAssigner:
    """Precompute ``holdout_split`` to apply to any DataFrame with these keys, without a join."""

    def get_boundaries(sizes):
        return {
            group: [math.ceil(n * _to_fraction(fraction))] for group, n in sizes.items()
        }

    assign_validation = _build_split_assigner(
        df, [*by, *key], get_boundaries, seeds[0], by
    )

    def flag_remainder(target_df: DataFrame) -> DataFrame:
        return assign_validation(target_df).withColumnRenamed("part", "_rest")

    assign_test = _build_split_assigner(
        flag_remainder(df), [*by, *key], get_boundaries, seeds[1], [*by, "_rest"]
    )
    split = (
        F.when(F.col("_rest") == 0, "validation")
        .when(F.col("part") == 0, "test")
        .otherwise("train")
    )
    return (
        lambda target_df: assign_test(flag_remainder(target_df))
        .withColumn("split", split)
        .drop("_rest", "part")
    )


def undersample(
    df: DataFrame,
    key: Sequence[str],
    where: Column,
    by: Sequence[str] = (),
    label_col: str = "label",
    ratio: float = 0.15,
    seed: int = 42,
) -> DataFrame:
    """Add a ``kept`` flag that undersamples the majority class among rows matching ``where``.

    Labels are binary. Each group keeps its m minority rows and m / ``ratio`` majority rows, rounded
    down. Groups with a single class, or already within that limit, are kept in full.
    """

    def get_boundaries(sizes):
        boundaries = {}
        for (*group, is_candidate, label), n in sizes.items():
            n_other_class = sizes.get((*group, is_candidate, 1 - label), 0)
            max_rows = math.floor(n_other_class / _to_fraction(ratio))
            if is_candidate and 0 < max_rows < n:
                boundaries[(*group, is_candidate, label)] = [max_rows]
        return boundaries

    # Prefix the seed so this sample is independent of any split that uses the same numeric seed.
    flagged_df = df.withColumn("_candidate", where)
    group_cols = [*by, "_candidate", label_col]
    split_df = random_split_exact(
        flagged_df, [*by, *key], get_boundaries, f"undersample {seed}", group_cols
    )
    return split_df.withColumn("kept", F.col("part") == 0).drop("_candidate", "part")


def assign_folds(
    df: DataFrame, key: Sequence[str], folds: int = 5, repeats: int = 1, seed: int = 42
) -> DataFrame:
    """Return each row once per ``repeat_no`` with its ``fold``. Fold sizes differ by at most 1."""
    repeated_df = _explode_repeats(df, repeats)
    return _build_fold_assigner(repeated_df, key, folds, seed)(
        repeated_df
    ).withColumnRenamed("part", "fold")


def with_fold_columns(
    df: DataFrame, key: Sequence[str], folds: int = 5, repeats: int = 1, seed: int = 42
) -> DataFrame:
    """Add the folds from ``assign_folds`` as ``fold_0``, ``fold_1``, etc., without a shuffle."""
    assign_fold = _build_fold_assigner(
        _explode_repeats(df.select(*key), repeats), key, folds, seed
    )
    result_df = df.select(*key, F.struct("*").alias("_row"))
    fold_cols = [f"fold_{repeat}" for repeat in range(repeats)]
    for repeat, name in enumerate(fold_cols):
        result_df = assign_fold(
            result_df.withColumn("repeat_no", F.lit(repeat))
        ).withColumnRenamed("part", name)
    return result_df.select("_row.*", *fold_cols)


def _explode_repeats(df: DataFrame, repeats: int) -> DataFrame:
    return df.withColumn(
        "repeat_no", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    )


def _build_fold_assigner(
    repeated_df: DataFrame, key: Sequence[str], folds: int, seed: int
) -> SplitAssigner:
    def get_boundaries(sizes):
        return {
            group: [n * i // folds for i in range(1, folds)]
            for group, n in sizes.items()
        }

    return _build_split_assigner(
        repeated_df, ["repeat_no", *key], get_boundaries, seed, ["repeat_no"]
    )
