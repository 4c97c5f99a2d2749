"""Read and write Parquet tables for downstream jobs and CSV exports for dashboards."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronscope.sources import files

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty string as null unless ``nullValue`` is set to another value.
_NULL_SENTINEL = f"null-{uuid.uuid4()}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing table, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Like ``write_table``, but partition by a low-cardinality column in a single pass."""
    df.write.parquet(path, mode="overwrite", partitionBy=partition_col)
    # Save the schema separately, as an empty DataFrame writes no files to infer it from.
    files.write_text(df.sparkSession, f"{path}/_schema.json", df.schema.json())
    return read_partitioned(df.sparkSession, path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{path}/_schema.json"))
    )
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a directory of CSV files with headers, and read it back."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return read_csv_export(df.sparkSession, path, df.schema)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export, preserving whitespace, commas, quotes, newlines and empty strings."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST")
