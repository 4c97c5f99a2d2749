"""Missing value imputation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.functions.numeric import (
    count_rows,
    round_half_even,
    stable_mean,
    stable_sum,
)
from patronscope.operators.joins import broadcast_if_small
from patronscope.sources.scratch import materialize


def impute_mode(df: DataFrame, rankings: Mapping[str, Sequence]) -> DataFrame:
    """Fill nulls in each column with its mode, the first value in its ``top_values`` ranking."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(ranking[0]))
            for name, ranking in rankings.items()
            if ranking
        }
    )


@dataclass(frozen=True)
class GroupMeanImputer:
    """Imputes ``column`` with its group mean, writing ``output`` rounded to ``places`` decimals.

    Rows with a null in ``by`` belong to no group. Any remaining nulls are filled with the overall
    mean of the rounded observed and imputed values; this fallback is not itself rounded.
    """

    column: str
    by: Sequence[str]
    output: str
    places: int = 2

    def fit(self, df: DataFrame, weight: str | None = None) -> DataFrame:
        """Materialize the statistics for the group and overall means in one pass over ``df``."""
        has_group = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in self.by))
        return materialize(
            df.groupBy(*self.by)
            .agg(
                stable_mean(self.column, weight).alias("_mean"),
                stable_sum(round_half_even(self.column, self.places), weight).alias(
                    "_known_sum"
                ),
                count_rows(weight, F.isnotnull(self.column)).alias("_known"),
                count_rows(weight, F.isnull(self.column)).alias("_missing"),
            )
            .withColumn(
                "_mean", F.when(has_group, round_half_even("_mean", self.places))
            )
        )

    def fill(self, df: DataFrame, stats_df: DataFrame) -> DataFrame:
        """Impute nulls in the fitted data or new data using ``stats_df`` returned by ``fit``."""
        overall_mean = stats_df.select(
            F.try_divide(
                stable_sum("_known_sum") + stable_sum("_mean", "_missing"),
                count_rows("_known") + count_rows("_missing", F.isnotnull("_mean")),
            )
        ).scalar()
        imputed = F.coalesce(
            round_half_even(self.column, self.places), "_mean", overall_mean
        )
        group_means_df = broadcast_if_small(stats_df.select(*self.by, "_mean"))
        joined_df = df.join(group_means_df, list(self.by), "left")
        return joined_df.select(*df.columns, imputed.alias(self.output))
