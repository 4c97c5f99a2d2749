"""Aggregate a measure by group and period, using a named or custom aggregate."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.functions.numeric import finite_or_null, stable_mean, stable_sum
from patronscope.operators.ordering import running_totals

_KEY = ["group_value", "period"]


@dataclass(frozen=True)
class RankRangeMean:
    """The mean of the sorted values within a rank range, such as a median or a trimmed mean.

    ``ranks`` maps the value count to a 0-based rank range ``[start, end)``. The result is exact
    and does not require loading an entire group into one task.
    """

    ranks: Callable[[Column], tuple[Column, Column]]


Aggregate = Callable[[Column], Column] | RankRangeMean

NAMED_AGGREGATES: dict[str, Aggregate] = {
    "count": F.count,
    "sum": stable_sum,
    "mean": stable_mean,
    "deviation": F.stddev_samp,
    "min": F.min,
    "max": F.max,
    "median": RankRangeMean(lambda n: (F.floor((n - 1) / 2), F.floor(n / 2) + 1)),
}


def trend(
    df: DataFrame,
    group_col: str,
    period_col: str,
    measure_col: str,
    aggregate: str | Aggregate,
) -> DataFrame:
    """Return ``n_values`` and the aggregated ``value`` per observed ``group_value`` and ``period``.

    ``aggregate`` is a key of ``NAMED_AGGREGATES``, a function mapping the measure column to an
    aggregate expression, or a ``RankRangeMean``. Rows with a null group are dropped. Null and
    non-finite measures are ignored; if none remain, ``value`` is null.
    """
    if isinstance(aggregate, str):
        if aggregate not in NAMED_AGGREGATES:
            raise ValueError(
                f"Unknown aggregate {aggregate}; try {', '.join(NAMED_AGGREGATES)}"
            )
        aggregate = NAMED_AGGREGATES[aggregate]
    measures_df = df.select(
        group_col, period_col, finite_or_null(F.col(measure_col).cast("double"))
    ).toDF(*_KEY, "measure")
    measures_df = measures_df.filter(F.isnotnull("group_value"))
    n_values = F.count("measure")
    if isinstance(aggregate, RankRangeMean):
        counts_df = measures_df.groupBy(*_KEY, "measure").agg(n_values.alias("n"))
        start, end = aggregate.ranks(F.col("n_total"))
        n_in_range = F.least("n_running", end) - F.greatest(
            F.col("n_running") - F.col("n"), start
        )
        measures_df = running_totals(counts_df, _KEY, ["measure"], ["n"]).withColumn(
            "in_run", n_in_range
        )
        n_values = F.sum("n")
        value = stable_mean(F.when(F.col("in_run") > 0, F.col("measure")), "in_run")
    else:
        value = aggregate(F.col("measure")).cast("double")
    return measures_df.groupBy(*_KEY).agg(
        n_values.alias("n_values"), F.when(n_values > 0, value).alias("value")
    )
