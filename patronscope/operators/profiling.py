"""Data profiling: column statistics, duplicate counts and cross-tabulations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from patronscope.functions.numeric import count_rows, finite_or_null, round_half_even


def columns_of_type(
    df: DataFrame, data_type: type[DataType], exclude: Sequence[str] = ()
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(name) for name in columns_of_type(df, DoubleType)}
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one pass: data type, table shape and non-null, finite value count."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count(name).alias("n_filled"),
        )
        for name, data_type in df.dtypes
    ]
    return (
        replace_non_finite_with_null(df)
        .agg(F.count("*").alias("n_rows"), F.array(*column_stats).alias("columns"))
        .select("n_rows", F.size("columns").alias("n_columns"), F.inline("columns"))
        .select("column_name", "data_type", "n_rows", "n_columns", "n_filled")
    )


def collapse_duplicates(df: DataFrame, key: str, decimals: int = 6) -> DataFrame:
    """Group by all columns except ``key`` and return each group's minimum key and ``n_rows``.

    Doubles are rounded to ``decimals`` places before comparison, and nulls compare as equal.
    """
    double_cols = columns_of_type(df, DoubleType)
    group_cols = [
        round_half_even(name, decimals).alias(name) if name in double_cols else name
        for name in df.columns
        if name != key
    ]
    deduplicated_df = df.groupBy(*group_cols).agg(
        F.min(key).alias(key), F.count("*").alias("n_rows")
    )
    return deduplicated_df.select(key, "n_rows")


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_duplicates``, ignoring ``key`` when comparing rows."""
    n_rows = count_rows("n_rows")
    return collapse_duplicates(df, key).agg(
        n_rows.alias("n_rows"), (n_rows - F.count("*")).alias("n_duplicates")
    )


def share_within_group(count_col: str, by: Sequence[str]) -> Column:
    """Return a count's share of its group total, or null if that is 0. Meant for small groups."""
    return F.try_divide(count_col, F.sum(count_col).over(Window.partitionBy(*by)))


def crosstab(
    df: DataFrame,
    row_col: str,
    pivot_col: str,
    values: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Count rows by ``row_col``, with one output column for each of ``values`` in ``pivot_col``."""
    return df.groupBy(row_col).agg(
        *(
            count_rows(weight, F.col(pivot_col) == value).alias(value)
            for value in values
        )
    )
