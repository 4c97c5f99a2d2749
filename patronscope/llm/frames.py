"""Shared DataFrame helpers for handling input columns and materializing intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.sources.scratch import materialize, materialize_result

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def sanitize_utf8(column: str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, and null with an empty string."""
    return F.make_valid_utf8(text_or_empty(column))


def text_digest(column: str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, treating null as empty."""
    return F.unhex(F.sha2(text_or_empty(column), 256))


def nest_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add ``temp_cols``, nesting the input columns in a ``row`` struct to avoid name collisions."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unnest_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Unnest the ``row`` struct and add ``result_cols``, replacing columns of the same name."""
    input_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            input_cols | {name: c.alias(name) for name, c in result_cols.items()}
        ).values()
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table on shared storage and clean up its shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` like ``store``, then remove its intermediate tables."""
    with _shuffle_cleanup_enabled(spark):
        return materialize_result(spark, build)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup; Spark otherwise keeps unused files until a GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
