"""DuckDB reference SQL for the input data quality reports."""

from patronscope.sources.schemas import INPUT_TABLES

TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, '{dtype}' AS data_type,
               count(*) AS n_rows, {len(table.data_columns)} AS n_columns,
               count({name}) {f"FILTER (isfinite({name}))" if dtype == "double" else ""} AS n_filled
        FROM {table.name}"""
    for table in INPUT_TABLES
    for name in table.data_columns
    for dtype in [table.schema[name].dataType.simpleString()]
)

JOIN_COVERAGE = """
SELECT pk_partition, count(*) AS in_any, count(a) AS in_activity, count(d) AS in_demographics,
       count(p) AS in_products, count(*) FILTER (a AND p AND d IS NOT NULL) AS in_all,
       count(*) FILTER (a AND p AND d) AS eligible
FROM (SELECT DISTINCT pk_cid, pk_partition, true AS a FROM customer_activity)
FULL JOIN (SELECT pk_cid, pk_partition,
                  coalesce(bool_or(deceased = 'N' AND country_id = 'ES'), false) AS d
           FROM customer_demographics GROUP BY ALL) USING (pk_cid, pk_partition)
FULL JOIN (SELECT DISTINCT pk_cid, pk_partition, true AS p FROM customer_products)
     USING (pk_cid, pk_partition)
GROUP BY pk_partition
"""
