"""DuckDB SQL equivalents of raw CSV line parsing and input validation."""

from patronscope.sources.schemas import INPUT_TABLES, PRODUCT_FLAGS, TableSpec

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_INTEGER_PATTERN = r"[+-]?[0-9]+(\.0)?"
_TYPE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_DATA_LINES = (
    "SELECT DISTINCT * FROM export_lines WHERE line_no <> 1 AND line_text <> ''"
)


def _text_field_sql(name: str) -> str:
    field = f"fields.{name}"
    unquoted = f"""if({field} LIKE '"%', replace({field}[2:-2], '""', '"'), {field})"""
    return f"nullif(nullif(nullif({unquoted}, ''), 'NA'), 'NaN') AS {name}_text"


def _cast_field_sql(name: str, data_type: str) -> str:
    text = f"{name}_text"
    value = f"try_cast({name}_text AS {data_type})"
    if data_type == "string":
        return f"{text} AS {name}"
    in_range = {"double": f"isfinite({value})", "date": f"{text} >= '0001'"}.get(
        data_type, "true"
    )
    is_valid = (
        f"regexp_full_match({text}, '{_TYPE_PATTERNS[data_type]}') AND {in_range}"
    )
    return f"CASE WHEN {is_valid} THEN {value} END AS {name}"


def _parse_feed_sql(table: TableSpec) -> str:
    field_names = ["row_no", *table.data_columns]
    columns = table.schema.fields
    line_pattern = ",".join([_FIELD_PATTERN] * len(field_names))
    cast_failed = " OR ".join(
        f"({c.name}_text IS NOT NULL AND {c.name} IS NULL)" for c in columns
    )
    missing_required = " OR ".join(
        f"{c.name} IS NULL" for c in columns if not c.nullable
    )
    return f"""
    SELECT *, {", ".join(_cast_field_sql(c.name, c.dataType.simpleString()) for c in columns)},
           CASE WHEN NOT regexp_full_match(line_text, '{line_pattern}') THEN 'bad_shape'
                WHEN {cast_failed} THEN 'bad_value'
                WHEN {missing_required} THEN 'missing_value' ELSE 'ok' END AS verdict
    FROM (SELECT *, {", ".join(_text_field_sql(c.name) for c in columns)}
          FROM (SELECT *, regexp_extract(line_text, '^{line_pattern}$', {field_names}) AS fields
                FROM ({_DATA_LINES}) WHERE feed = '{table.name}'))
    """


def accepted_lines_sql(table: TableSpec) -> str:
    """Return SQL that parses the table's feed and selects the valid records."""
    columns = ", ".join(table.schema.names)
    return f"SELECT file_name, line_no, {columns} FROM ({_parse_feed_sql(table)}) WHERE verdict = 'ok'"


_KNOWN_FEED_VERDICTS = " UNION ALL ".join(
    f"SELECT file_name, line_no, verdict FROM ({_parse_feed_sql(table)})"
    for table in INPUT_TABLES
)

LINE_VERDICTS = f"""
SELECT file_name, line_no, feed, coalesce(verdict, 'bad_shape') AS verdict
FROM ({_DATA_LINES}) LEFT JOIN ({_KNOWN_FEED_VERDICTS}) USING (file_name, line_no)
"""

_PRIMARY_KEYS = {
    "customer_activity": "pk_cid, pk_partition",
    "customer_demographics": "pk_cid, pk_partition",
    "customer_products": "pk_cid, pk_partition",
    "product_sales": "pk_sale",
}
_BAD_FLAG = "NOT coalesce({} IN (0, 1), false)"
_ROW_RULES = [
    ("customer_activity", "bad_flag", _BAD_FLAG.format("active_customer")),
    ("customer_activity", "entry_after_snapshot", "entry_date > pk_partition"),
    (
        "customer_products",
        "bad_flag",
        " OR ".join(map(_BAD_FLAG.format, PRODUCT_FLAGS)),
    ),
    (
        "product_sales",
        "unknown_product",
        "product_id NOT IN (SELECT pk_product_id FROM product_catalog)",
    ),
    (
        "product_sales",
        "unknown_customer",
        "cid NOT IN (SELECT pk_cid FROM customer_activity)",
    ),
]

INPUT_VALIDATION = " UNION ALL ".join(
    [
        f"""SELECT '{table}' AS table_name, '{rule}' AS rule,
                   count(*) - (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table}))
                       AS violations
            FROM {table}"""
        for table, key in _PRIMARY_KEYS.items()
        for rule, columns in [
            ("repeated_key", key),
            ("repeated_row", "* EXCLUDE row_no"),
        ]
    ]
    + [
        f"SELECT '{table}', '{rule}', count(*) FROM {table} WHERE {violation_condition}"
        for table, rule, violation_condition in _ROW_RULES
    ]
)
