"""Frequency operators for categorical columns: rankings, modes and rare-category pooling.

All operators aggregate by value first, so skewed values and groups are reduced map-side.
Nulls are not counted, and ties are broken in favor of the smaller value.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronscope.functions.numeric import count_rows


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count the values of several columns in a single pass.

    Each output row counts a value of the column in ``column_name``; the other ``columns`` are null.
    """
    counts_df = df.groupingSets(
        [[*by, column] for column in columns], *by, *columns
    ).agg(count_rows(weight).alias("n_rows"))
    column_name = F.coalesce(
        *(F.when(F.isnotnull(column), column) for column in columns)
    )
    return counts_df.withColumn("column_name", column_name).filter(
        F.isnotnull("column_name")
    )


def ranked_values(
    df: DataFrame, limits: Mapping[str, int], weight: str | None = None
) -> DataFrame:
    """Return the top ``limits[column]`` value counts per column, with a 1-based rank in ``place``.

    Spark applies the limit within each task first, so only those candidates reach the final rank.
    """
    frequency_window = Window.partitionBy("column_name").orderBy(
        F.desc("n_rows"), *limits
    )
    column_limit = F.coalesce(
        *(F.when(F.isnotnull(name), n) for name, n in limits.items())
    )
    return (
        value_counts(df, list(limits), weight=weight)
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(
            (F.col("place") <= max(limits.values())) & (F.col("place") <= column_limit)
        )
    )


def top_values(
    df: DataFrame, limits: Mapping[str, int], weight: str | None = None
) -> dict[str, list]:
    """Collect the top ``limits[column]`` values of each column in descending frequency order."""
    if not limits:
        return {}
    rows = sorted(
        ranked_values(df, limits, weight).collect(), key=lambda row: row.place
    )
    return {
        name: [row[name] for row in rows if row.column_name == name] for name in limits
    }


def group_modes(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the mode of each column per group.

    ``<column>_count`` is the mode's frequency and ``<column>_nunique`` is the distinct count.
    """
    agg_exprs = []
    for name in columns:
        candidate = F.struct(
            F.negative("n_rows").alias("rarity"), F.col(name).alias("value")
        )
        mode = F.min(F.when(F.isnotnull(name), candidate))
        agg_exprs += [
            mode["value"].alias(name),
            F.negative(mode["rarity"]).alias(f"{name}_count"),
            F.count(name).alias(f"{name}_nunique"),
        ]
    return value_counts(df, columns, by, weight).groupBy(*by).agg(*agg_exprs)


@dataclass(frozen=True)
class Pooling:
    """Retains the ``keep`` most frequent values and maps other values and nulls to ``filler``."""

    keep: int
    filler: Any

    def vocabulary(self, ranking: Sequence) -> "Vocabulary":
        """Build the pooled vocabulary from a column's ranking, as returned by ``top_values``."""
        frequent_values = [
            value for value in ranking[: self.keep] if value != self.filler
        ]
        return Vocabulary([*frequent_values, self.filler])


class Vocabulary:
    """The categories of a pooled column in descending frequency order, with the fill value last."""

    def __init__(self, values: Sequence):
        self.values = list(values)
        self._array = F.lit(self.values)

    def rank(self, column: str) -> Column:
        """Return the 1-based position of the pooled value in the vocabulary."""
        position = F.array_position(self._array, F.col(column))
        return F.coalesce(F.nullifzero(position), F.lit(len(self.values))).cast("int")

    def value(self, rank: Column) -> Column:
        return F.element_at(self._array, rank)

    def pool(self, column: str) -> Column:
        """Replace nulls and out-of-vocabulary values with the fill value."""
        return self.value(self.rank(column))
