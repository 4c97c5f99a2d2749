"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from patronscope.jobs.ingest_sql import accepted_lines_sql
from patronscope.queries import customers_sql
from patronscope.sources.schemas import ACTIVITY

ACCEPTED_ACTIVITY_LINES = accepted_lines_sql(ACTIVITY)
SNAPSHOT_PAIRS = customers_sql.SNAPSHOT_PAIRS
SALES_FEATURES = customers_sql.SALES_FEATURES
HOLDING_STATES = customers_sql.HOLDING_STATES

PRODUCT_MONTH_TOTALS = """
SELECT last_day(month_sale) AS month_end, product_desc, count(*) AS t_month_sales,
       coalesce(fsum(net_margin) FILTER (isfinite(net_margin)), 0) AS t_month_netmargin
FROM (SELECT DISTINCT ON (row_no) * FROM product_sales)
JOIN product_catalog ON product_id = pk_product_id
GROUP BY ALL
"""
