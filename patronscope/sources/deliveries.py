"""Strict parsing and validation of delivered CSV lines.

Spark's CSV reader tolerates stray quotes and padded numbers and does not report why it rejected a
line. Deliveries are therefore validated with SQL expressions, and each line is assigned the first
``verdict`` that applies:

- 'bad_shape': an unknown feed, malformed quoting or the wrong number of fields;
- 'bad_value': a field that is invalid for its column's data type;
- 'missing_value': a null in a non-nullable column;
- 'ok'.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronscope.sources import files, schemas
from patronscope.sources.inputs import read_table, table_path
from patronscope.sources.schemas import EXPORT_LINES, TableSpec
from patronscope.sources.scratch import materialize

VERDICT_OK = "ok"
LINE_KEY = ["file_name", "line_no"]
QUARANTINE_COLUMNS = [*LINE_KEY, "feed", "line_text", "verdict"]

# A CSV file maps to a table by a case-insensitive prefix: the table name or one of these export
# names. Only numbers and single letters may follow ``sales``, which excludes ``sales_plan.csv``.
TABLES_BY_EXPORT_NAME = {
    "customer_commercial_activity": schemas.ACTIVITY,
    "customer_sociodemographics": schemas.DEMOGRAPHICS,
    "product_description": schemas.CATALOG,
    r"sales([^a-z][a-z]?)*\.csv": schemas.SALES,
}

# Spark skips file names that start with a dot or an underscore, such as ``_SUCCESS``.
_CSV_NAME = re.compile(r"[^._].*\.(?i:csv)(\.gz|\.bz2)?")
_MARKER_NAME = re.compile(r"\..*|_(?!.*\.(?i:csv)).*")

# Field formats by data type. Possessive quantifiers avoid backtracking on long malformed lines.
_ANY_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER = r"[+-]?[0-9]++(?:\.0)?"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_NULL_TOKENS = ("NaN", "NA", "")


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw lines from the folder's ``export_lines`` table, falling back to its CSV files."""
    if files.exists(spark, table_path(folder, EXPORT_LINES)):
        return read_table(spark, folder, EXPORT_LINES)
    return read_csv_lines(spark, folder)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV files as numbered lines with the ``export_lines`` columns.

    Large files are split into blocks and read in parallel. A line number is the position within the
    block plus the line count of the file's preceding blocks. Unsupported files in the folder raise
    a ValueError, so no part of a delivery is silently skipped.
    """
    names = (path.rpartition("/")[2] for path in files.glob(spark, f"{folder}/*"))
    if invalid := [
        n for n in names if not (_CSV_NAME.fullmatch(n) or _MARKER_NAME.fullmatch(n))
    ]:
        raise ValueError(f"Cannot read as CSV files in {folder}: {', '.join(invalid)}")
    block_key = ["file_name", "block_start"]
    raw_df = spark.read.text(folder)
    if raw_df.isEmpty():
        raise FileNotFoundError(f"{folder} holds no CSV lines")
    lines = materialize(
        raw_df.select(
            "_metadata.file_name",
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("block_start")
    offsets = (
        lines.groupBy(*block_key)
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last"))
        .select(
            *block_key,
            (F.sum("n_lines").over(file_window) - F.col("last")).alias("offset"),
        )
    )
    tables_by_prefix = {
        table.name: table for table in schemas.INPUT_TABLES
    } | TABLES_BY_EXPORT_NAME
    feed_exprs = [
        F.when(F.col("file_name").rlike(f"(?i)^{prefix}(?![a-z])"), table.name)
        for prefix, table in tables_by_prefix.items()
    ]
    return lines.join(materialize(offsets), block_key).select(
        "file_name",
        (F.col("position") + F.col("offset")).alias("line_no"),
        F.coalesce(*feed_exprs, F.lit("unknown")).alias("feed"),
        "line_text",
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header lines and empty lines."""
    return lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))


def filter_feed_lines(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Return the data lines of one feed, including duplicates."""
    return filter_data_lines(lines).filter(F.col("feed") == table.name)


def parse_feed(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Deduplicate and parse one feed's data lines, and materialize the result for reuse."""
    return materialize(parse_lines(filter_feed_lines(lines, table).distinct(), table))


def unknown_feed_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct data lines whose feed matches no input table, marked 'bad_shape'."""
    known_feeds = [table.name for table in schemas.INPUT_TABLES]
    unknown_lines = (
        filter_data_lines(lines).filter(~F.col("feed").isin(known_feeds)).distinct()
    )
    return unknown_lines.withColumn("verdict", F.lit("bad_shape"))


def parse_lines(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Add ``verdict`` and the table's typed columns. Only rejected lines keep their raw text.

    Each line contains the row index followed by the table's data columns. Whitespace is not
    trimmed, and fields that are empty, NA or NaN are parsed as null.
    """
    line = F.col("line_text")
    dtypes = {c.name: c.dataType.simpleString() for c in table.schema}
    fields = ["row_no", *table.data_columns]

    def field_sql(name: str) -> str:
        return f"get(fields, {fields.index(name)})"

    def matches(patterns: Iterable[str]) -> Column:
        return line.rlike(rf"\A{','.join(patterns)}\z")

    # A well-formed field that casts to null is either out of range or an invalid calendar date.
    cast_failed = " OR ".join(
        f"({c} IS NULL AND {field_sql(c)} IS NOT NULL)" for c in dtypes
    )
    missing_required = " OR ".join(
        f"{c.name} IS NULL" for c in table.schema if not c.nullable
    )
    format_error = F.when(matches([_ANY_FIELD] * len(fields)), "bad_value").otherwise(
        "bad_shape"
    )
    verdict = (
        F.when(
            ~matches(_field_pattern(dtypes.get(name)) for name in fields), format_error
        )
        .when(F.expr(cast_failed), "bad_value")
        .when(F.expr(missing_required), "missing_value")
        .otherwise(VERDICT_OK)
    )
    return (
        lines.withColumn("fields", _split_fields(line))
        .selectExpr(
            "*",
            *(f"{_try_cast_sql(field_sql(c), t)} AS {c}" for c, t in dtypes.items()),
        )
        .withColumn("verdict", verdict)
        .withColumn("line_text", F.when(F.col("verdict") != VERDICT_OK, line))
        .select(*QUARANTINE_COLUMNS, *dtypes)
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows with their file name, line number and typed columns."""
    return parsed.filter(F.col("verdict") == VERDICT_OK).drop(
        "feed", "line_text", "verdict"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and verdict."""
    return parsed.filter(F.col("verdict") != VERDICT_OK).select(*QUARANTINE_COLUMNS)


def _field_pattern(dtype: str | None) -> str:
    if dtype not in _TYPE_PATTERNS:
        return _ANY_FIELD
    value_pattern = "|".join([_TYPE_PATTERNS[dtype], *_NULL_TOKENS])
    return f'(?:{value_pattern}|"(?:{value_pattern})")'


def _split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, replacing null tokens with null."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_ANY_FIELD}),"), 1
    )
    fields = F.when(line.contains('"'), F.transform(tokens, unquote)).otherwise(
        F.split(line, ",")
    )
    return F.transform(fields, lambda field: F.when(~field.isin(*_NULL_TOKENS), field))


def _try_cast_sql(expr: str, dtype: str) -> str:
    """Build SQL that casts a well-formed field to ``dtype``, or to null if it is out of range."""
    if dtype == "double":
        cast_expr = f"try_cast({expr} AS double)"
        return f"if(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
    if dtype in ("int", "bigint"):
        expr = f"substring_index({expr}, '.', 1)"
    return f"try_cast({expr} AS {dtype})"
