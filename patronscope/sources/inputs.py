"""Read the input tables, each stored as a file or directory named ``<table>.parquet``."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.concurrency import map_concurrently
from patronscope.sources import files, schemas
from patronscope.sources.schemas import TableSpec

# Cap the micro-batch size so that interrupting a stream with a large backlog loses little work.
BYTES_PER_BATCH = 256 * 2**30


def table_path(folder: str, table: TableSpec) -> str:
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def stream_table(
    spark: SparkSession,
    folder: str,
    table: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the table as a streaming file source."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    path = table_path(folder, table)
    if not files.is_folder(spark, path):
        # The streaming file source accepts a directory or a glob, but not a single file path.
        path = f"{folder}/{{{table.name}}}.parquet"
    return reader.parquet(path)


class Inputs:
    """The five input tables, each loaded lazily on first access."""

    def __init__(self, load: Callable[[TableSpec], DataFrame]):
        self.load = load

    @cached_property
    def activity(self) -> DataFrame:
        return self.load(schemas.ACTIVITY)

    @cached_property
    def demographics(self) -> DataFrame:
        return self.load(schemas.DEMOGRAPHICS)

    @cached_property
    def holdings(self) -> DataFrame:
        return self.load(schemas.HOLDINGS)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.load(schemas.CATALOG)

    @cached_property
    def sales(self) -> DataFrame:
        return self.load(schemas.SALES)

    def before(self, cutoff_date: date) -> "Inputs":
        """Filter snapshots and sales to months before ``cutoff_date``; keep the full catalog."""

        def load(table: TableSpec) -> DataFrame:
            if table == schemas.CATALOG:
                return self.catalog
            month_col = "month_sale" if table == schemas.SALES else "pk_partition"
            return self.load(table).filter(F.col(month_col) < cutoff_date)

        return Inputs(load)


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(partial(read_table, spark, folder))


def require_columns(
    spark: SparkSession, folder: str, tables: Iterable[TableSpec] = schemas.INPUT_TABLES
) -> None:
    """Raise if a stored table lacks a declared column, which Spark would read as all nulls."""

    def find_missing(table: TableSpec) -> list[str]:
        columns = {
            name.lower()
            for name in spark.read.parquet(table_path(folder, table)).columns
        }
        return [
            f"{table.name}.{name}" for name in table.schema.names if name not in columns
        ]

    missing = [
        name
        for names in map_concurrently(spark, find_missing, tables)
        for name in names
    ]
    if missing:
        raise ValueError(f"Missing input columns: {', '.join(missing)}")
