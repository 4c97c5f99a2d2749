"""95% confidence intervals for group means."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.functions.numeric import (
    count_rows,
    stddev_from_sums,
    stable_mean,
    stable_sum,
)
from patronscope.operators.joins import broadcast_if_small
from patronscope.session import shuffle_partitions
from patronscope.sources.scratch import materialize

Z_95 = 1.96

# Distinct values that a task resamples at a time; with 1,000 resamples this is a 16 MB matrix.
VALUES_PER_BLOCK = 2000


def mean_intervals(
    df: DataFrame, by: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Compute the row count, non-null count, mean and 95% confidence interval per group.

    The interval is the mean +/- 1.96 standard errors, or null with fewer than two values.
    """
    value = F.col(column).cast("double")
    stats_df = df.groupBy(*by).agg(
        count_rows(weight).alias("n_rows"),
        count_rows(weight, value.isNotNull()).alias("n_values"),
        stable_mean(value, weight).alias("mean_value"),
        stable_sum(value * value, weight).alias("squares"),
        (F.min(value) < F.max(value)).cast("int").alias("varies"),
    )
    n, mean = F.col("n_values"), F.col("mean_value")
    stddev = stddev_from_sums(n, mean * n, F.col("squares")) * F.col("varies")
    margin = Z_95 * stddev / F.sqrt(F.nullifzero(n))
    return stats_df.select(
        *by,
        "n_rows",
        n,
        mean,
        (mean - margin).alias("ci_low"),
        (mean + margin).alias("ci_high")
    )


def bootstrap_intervals(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    n_resamples: int = 1000,
    seed: int = 42,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Compute the non-null count, mean and percentile bootstrap interval of the mean per group.

    Cost scales with the number of distinct values rather than rows. Distinct values are split into
    blocks. Each resample allocates a group's sample size across its blocks, which are then sampled
    in parallel; the combined result is an exact resample of the group. The ``by`` columns must not
    contain nulls.
    """
    by = list(by)
    counts_df = materialize(
        df.where(F.isnotnull(column))
        .groupBy(*by, F.col(column).cast("double").alias("value"))
        .agg(F.count("*").alias("n"))
    )
    stats_df = materialize(
        counts_df.groupBy(*by).agg(
            F.sum("n").alias("n_values"),
            stable_mean("value", "n").alias("mean_value"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.ceil(F.count("*") / values_per_block).alias("n_blocks"),
        )
    )
    values_df = counts_df.join(
        broadcast_if_small(stats_df.select(*by, "n_blocks")), by
    ).withColumn("block", F.pmod(F.xxhash64("value"), "n_blocks"))
    block_key = [*by, "block"]
    n_partitions = shuffle_partitions(df.sparkSession)
    blocks_df = (
        values_df.repartition(n_partitions, *block_key)
        .groupBy(*block_key)
        .agg(F.sort_array(F.collect_list(F.struct("value", "n"))).alias("cells"))
        .join(_allocate_block_samples(values_df, by, n_resamples, seed), block_key)
    )
    totals = _make_block_resample_udf()(
        "cells.value", "cells.n", "picks", _seed(seed, block_key)
    )
    bounds_df = (
        blocks_df.select(*by, totals.alias("totals"))
        .select(*by, F.posexplode("totals").alias("draw", "total"))
        .groupBy(*by, "draw")
        .agg(stable_sum("total").alias("total"))
        .groupBy(*by)
        .agg(F.percentile("total", [0.025, 0.975]).alias("bounds"))
    )

    def ci_bound(index: int) -> Column:
        return F.least(
            F.greatest(F.col("bounds")[index] / F.col("n_values"), "low"), "high"
        )

    return stats_df.join(bounds_df, by).select(
        *by,
        "n_values",
        "mean_value",
        ci_bound(0).alias("ci_low"),
        ci_bound(1).alias("ci_high")
    )


def _seed(seed: int, key: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 1)


def _allocate_block_samples(
    df: DataFrame, by: list[str], n_resamples: int, seed: int
) -> DataFrame:
    """Draw multinomial sample sizes (``picks``) per block and resample via sequential binomials."""
    block_sizes_df = (
        df.groupBy(*by, "block")
        .agg(F.sum("n").alias("n"))
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(F.struct("block", "n"))).alias("blocks"))
        .select(_seed(seed, by), "blocks.block", "blocks.n", *by)
    )

    def allocate_samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group_seed, blocks, counts, *key in batch.itertuples(index=False):
                rng = np.random.default_rng(group_seed)
                remaining = np.full(n_resamples, counts.sum())
                for block, prob in zip(
                    blocks, counts / counts[::-1].cumsum()[::-1], strict=True
                ):
                    sample_sizes = rng.binomial(remaining, prob)
                    remaining -= sample_sizes
                    yield pd.DataFrame(
                        [(*key, block, sample_sizes)], columns=[*by, "block", "picks"]
                    )

    template_df = df.select(
        *by, "block", F.lit(None).cast("array<bigint>").alias("picks")
    )
    return block_sizes_df.mapInPandas(allocate_samples, template_df.schema)


def _make_block_resample_udf():
    """Build a pandas UDF that returns the sum of a block's sampled values for each resample."""

    @F.pandas_udf("array<double>")
    def resample(
        values: pd.Series, counts: pd.Series, sample_sizes: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        return pd.Series(
            (
                np.random.default_rng(seed).multinomial(sizes, count / count.sum())
                * value
            ).sum(1)
            for value, count, sizes, seed in zip(
                values, counts, sample_sizes, seeds, strict=True
            )
        )

    # The UDF is seeded, but marked nondeterministic so the optimizer won't rerun it in a filter.
    return resample.asNondeterministic()
