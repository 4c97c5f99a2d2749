"""Join operators that handle skewed keys."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.session import shuffle_partitions

MAX_BROADCAST_ROWS = 200_000

# A key is hot if it exceeds half an average shuffle partition and has at least this many rows.
MIN_HOT_ROWS = 10_000
SAMPLE_FRACTION = 0.005

# Salted keys hash to arbitrary partitions, so several salts per partition balance the load better.
SALTS_PER_PARTITION = 4

ROWS_PER_BUCKET = 500_000


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a materialized lookup table if it has at most ``max_rows`` rows.

    This avoids shuffling the other side on a low-cardinality key. Larger tables fall back to a
    shuffle join and rely on Spark's skew handling.
    """
    return F.broadcast(lookup_df) if lookup_df.offset(max_rows).isEmpty() else lookup_df


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key_counts_df: DataFrame,
    spread_by: str,
    how: str = "inner",
    one_per_key: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, salting hot keys based on precomputed key counts.

    ``key_counts_df`` holds the join keys and ``n_rows``, each key's row count in ``rows``. It is
    read several times, so it should be materialized. Keys that exceed the target split size are
    salted by a hash of the ``spread_by`` column, and their lookup rows are replicated for each
    salt. Only the hot keys are broadcast, and their number is bounded by the number of splits.

    With ``one_per_key``, the lookup is deduplicated to one arbitrary row per key and salt, without
    an extra shuffle.
    """
    on = [name for name in key_counts_df.columns if name != "n_rows"]
    n_splits = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    split_size = key_counts_df.select(
        F.greatest(F.sum("n_rows") / n_splits, F.lit(1))
    ).scalar()
    hot_keys_df = F.broadcast(
        key_counts_df.select(
            *on, F.ceil(F.col("n_rows") / split_size).alias("_salts")
        ).filter("_salts > 1")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys_df, on, "left").withColumn("_salt", salt).drop("_salts")

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt(rows, F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    if one_per_key:
        replicated_df = replicated_df.dropDuplicates([*on, "_salt"])
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def salted_join(
    tables: Mapping[str, DataFrame],
    on: Sequence[str],
    lookups: Sequence[DataFrame] = (),
    min_hot_rows: int = MIN_HOT_ROWS,
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Inner-join ``tables`` and ``lookups`` on ``on``, salting hot keys across multiple tasks.

    ``tables`` is keyed by the name of each table's row ID column; ``lookups`` have one row per
    join key. Hot keys are detected by sampling. For each hot key, the table with the most rows is
    salted by its row ID, and the other tables replicate their matching rows once per salt. The
    result equals that of a plain join, regardless of the sample.

    Spark's built-in skew handling only covers a two-table join directly after its shuffle. This
    also handles multi-way joins, while still shuffling each table only once.
    """
    hot_keys, _ = _find_hot_keys(tables, on, min_hot_rows, fraction)
    if not hot_keys:
        return join_all([*tables.values(), *lookups], on)
    sides = [*tables.items(), *((None, lookup_df) for lookup_df in lookups)]
    salted = [
        df.withColumn("_salt", F.explode(_salts(on, hot_keys, id_)))
        for id_, df in sides
    ]
    return join_all(salted, [*on, "_salt"]).drop("_salt")


def join_all(tables: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Inner-join the tables on the same key, shuffling each once."""
    return reduce(lambda left, right: left.join(right, list(on)), tables)


def run_with_single_shuffle(
    plan: Callable[..., DataFrame],
    tables: Mapping[str, DataFrame],
    key: Sequence[str],
    hot_plan: Callable[..., DataFrame] | None = None,
    min_hot_rows: int = MIN_HOT_ROWS,
    fraction: float = SAMPLE_FRACTION,
    sampled: Sequence[str] = (),
) -> DataFrame:
    """Run ``plan(key, **tables)`` on co-partitioned inputs to avoid repeated shuffles.

    Every join and aggregation in ``plan`` must include the key it receives. Spark would normally
    reshuffle at each step that adds columns to the key. Instead, the tables are bucketed once and
    the bucket ID is appended to the key, so every step is partition-local.

    Hot keys would skew their buckets, so they are processed unbucketed by ``hot_plan``, which
    defaults to ``plan``. They are detected by sampling, which does not affect the result. All
    tables are sampled unless ``sampled`` names a representative subset.
    """
    tables_to_sample = {name: tables[name] for name in sampled or tables}
    hot_keys, n_rows = _find_hot_keys(tables_to_sample, key, min_hot_rows, fraction)
    n_rows *= len(tables) / len(tables_to_sample)
    sc = next(iter(tables.values())).sparkSession.sparkContext
    n_buckets = max(sc.defaultParallelism, math.ceil(n_rows / ROWS_PER_BUCKET))
    is_hot = F.xxhash64(*key).isin(list(hot_keys))

    def bucket_rows(df: DataFrame) -> DataFrame:
        non_hot_df = df.filter(~is_hot).withColumn(
            "_bucket", F.pmod(F.hash(*key), n_buckets)
        )
        return non_hot_df.repartitionById(n_buckets, F.col("_bucket"))

    bucketed_df = plan(
        [*key, "_bucket"], **{name: bucket_rows(df) for name, df in tables.items()}
    )
    results = [bucketed_df.drop("_bucket")]
    if hot_keys:
        hot_tables = {name: df.filter(is_hot) for name, df in tables.items()}
        results.append((hot_plan or plan)(key, **hot_tables))
    return union_all(results)


def _find_hot_keys(
    tables: Mapping[str, DataFrame],
    on: Sequence[str],
    min_hot_rows: int,
    fraction: float,
) -> tuple[dict[int, tuple[str, int]], float]:
    """Sample the tables and return their hot keys and estimated total row count.

    Each hot key's hash maps to the row ID column of the table to split and the number of salts.
    """
    sample_df = union_all(
        [
            df.select(*on)
            .sample(fraction, seed=0)
            .select(F.xxhash64(*on).alias("key"), F.lit(row_id).alias("row_id"))
            for row_id, df in tables.items()
        ]
    )
    n_partitions = shuffle_partitions(sample_df.sparkSession)
    hot_keys = {}
    # The first row, if any, is the grand total. Fewer than 2 * n_partitions keys can be hot.
    top_counts = (
        sample_df.groupingSets([["key", "row_id"], []], "key", "row_id")
        .agg((F.count("*") / fraction).alias("n_rows"))
        .orderBy(F.desc("n_rows"), "row_id")
        .take(2 * n_partitions + 1)
    )
    for key_hash, row_id, n_rows in top_counts[1:]:
        n_salts = math.ceil(2 * n_partitions * n_rows / top_counts[0].n_rows)
        if n_salts > 1 and n_rows >= min_hot_rows:
            hot_keys.setdefault(key_hash, (row_id, SALTS_PER_PARTITION * n_salts))
    return hot_keys, top_counts[0].n_rows if top_counts else 0.0


def _salts(
    on: Sequence[str], hot_keys: dict[int, tuple[str, int]], row_id: str | None
) -> Column:
    """Return a row's salts: [0] for a non-hot key, one salt if its table is split, else all."""
    key_hash = F.xxhash64(*on)
    salt_counts = [n_salts for _, n_salts in hot_keys.values()]
    n_salts = F.map_from_arrays(F.lit(list(hot_keys)), F.lit(salt_counts))[key_hash]
    salts = F.when(~key_hash.isin(*hot_keys), F.array(F.lit(0)))
    split_keys = [
        hot_key for hot_key, (split_by, _) in hot_keys.items() if split_by == row_id
    ]
    if split_keys:
        salts = salts.when(
            key_hash.isin(split_keys), F.array(F.pmod(F.hash(row_id), n_salts))
        )
    return salts.otherwise(F.sequence(F.lit(0), n_salts - 1))
