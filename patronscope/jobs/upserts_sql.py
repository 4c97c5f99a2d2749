"""DuckDB SQL equivalents of the upsert jobs' results after a single delivery."""

from patronscope.jobs.ingest_sql import accepted_lines_sql
from patronscope.queries.customers_sql import (
    HOLDING_STATISTICS,
    PRODUCT_COUNT,
    PROPENSITY_FEATURES,
)
from patronscope.sources.schemas import (
    ACTIVITY,
    CATALOG,
    DEMOGRAPHICS,
    HOLDINGS,
    SALES,
    TableSpec,
)


def _finite_or_null_sql(column: str, alias: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END AS {alias}"


def _merge_cte_sql(table: TableSpec, merge_key: str) -> str:
    return f"""
    WITH stored AS (SELECT DISTINCT ON ({merge_key}) * FROM {table.name} ORDER BY row_no DESC),
    delivered AS (
        SELECT DISTINCT ON ({merge_key}) * EXCLUDE (file_name, line_no) FROM ({accepted_lines_sql(table)})
        ORDER BY file_name DESC, line_no DESC),
    merged AS (
        SELECT *, 'kept' AS outcome FROM stored ANTI JOIN delivered USING ({merge_key})
        UNION ALL SELECT *, 'updated' FROM delivered SEMI JOIN stored USING ({merge_key})
        UNION ALL SELECT *, 'inserted' FROM delivered ANTI JOIN stored USING ({merge_key}))
    """


MERGED_DEMOGRAPHICS = f"""
{_merge_cte_sql(DEMOGRAPHICS, "pk_cid, pk_partition")}
SELECT * EXCLUDE row_no
         REPLACE ({_finite_or_null_sql("region_code", "region_code")}, {_finite_or_null_sql("salary", "salary")})
FROM merged
"""

MERGED_SALES = f"""
{_merge_cte_sql(SALES, "pk_sale")}
SELECT merged.* EXCLUDE row_no REPLACE ({_finite_or_null_sql("merged.net_margin", "net_margin")}),
       {_finite_or_null_sql("stored.net_margin", "previous_margin")}
FROM merged LEFT JOIN stored ON stored.pk_sale = merged.pk_sale AND outcome = 'updated'
"""

MERGED_HOLDINGS_BY_MONTH = f"""
WITH delivered AS (
    SELECT pk_cid, pk_partition, {PRODUCT_COUNT} AS n FROM ({accepted_lines_sql(HOLDINGS)})),
stored AS (SELECT pk_cid, pk_partition, {PRODUCT_COUNT} AS n FROM customer_products)
SELECT pk_partition, count(*) FILTER (fate <> 'removed') AS n_rows,
       count(DISTINCT pk_cid) FILTER (fate <> 'removed') AS n_customers,
       (sum(n) FILTER (fate <> 'removed'))::BIGINT AS products_held,
       count(*) FILTER (fate = 'removed') AS rows_removed,
       count(*) FILTER (fate = 'added') AS rows_added
FROM (SELECT *, 'added' AS fate FROM delivered
      UNION ALL SELECT *, 'removed' FROM stored SEMI JOIN delivered USING (pk_cid, pk_partition)
      UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN delivered USING (pk_cid, pk_partition))
GROUP BY pk_partition
"""

UPDATED_HOLDING_FEATURES = f"""
SELECT pk_cid, {HOLDING_STATISTICS}, count(*) AS n_rows, count(*) FILTER (is_new) AS n_new_rows
FROM (SELECT pk_cid, {PRODUCT_COUNT} AS n, false AS is_new FROM customer_products
      UNION ALL SELECT pk_cid, {PRODUCT_COUNT}, true FROM ({accepted_lines_sql(HOLDINGS)})
      WHERE coalesce(pk_partition > (SELECT max(pk_partition) FROM customer_products), true))
GROUP BY pk_cid
"""


def _merged_table_sql(table: TableSpec, merge_key: str) -> str:
    return f"{_merge_cte_sql(table, merge_key)} SELECT * EXCLUDE outcome FROM merged"


REFRESHED_FEATURES = f"""
WITH new_holdings AS (SELECT * EXCLUDE (file_name, line_no) FROM ({accepted_lines_sql(HOLDINGS)})),
new_products AS (
    SELECT DISTINCT ON (pk_product_id) pk_product_id, product_desc FROM ({accepted_lines_sql(CATALOG)})
    ORDER BY file_name DESC, line_no DESC),
activity AS ({_merged_table_sql(ACTIVITY, "pk_cid, pk_partition")}),
demographics AS ({_merged_table_sql(DEMOGRAPHICS, "pk_cid, pk_partition")}),
sales AS ({_merged_table_sql(SALES, "pk_sale")}),
holdings AS (FROM customer_products ANTI JOIN new_holdings USING (pk_cid, pk_partition)
             UNION ALL FROM new_holdings),
products AS (FROM product_catalog ANTI JOIN new_products USING (pk_product_id)
             UNION ALL FROM new_products),
mentions AS (
    SELECT pk_cid, count(*) AS n_delivered
    FROM (SELECT pk_cid FROM new_holdings
          UNION ALL SELECT pk_cid FROM ({accepted_lines_sql(ACTIVITY)})
          UNION ALL SELECT pk_cid FROM ({accepted_lines_sql(DEMOGRAPHICS)})
          UNION ALL SELECT cid FROM ({accepted_lines_sql(SALES)}))
    GROUP BY pk_cid)
SELECT * REPLACE (coalesce(n_delivered, 0) AS n_delivered)
FROM (WITH customer_activity AS (FROM activity), customer_demographics AS (FROM demographics),
           customer_products AS (FROM holdings), product_catalog AS (FROM products),
           product_sales AS (FROM sales)
      FROM ({PROPENSITY_FEATURES}))
LEFT JOIN mentions USING (pk_cid)
"""
