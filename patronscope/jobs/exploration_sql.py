"""DuckDB SQL equivalents of the two exploration exports."""

from patronscope.queries.customers_sql import (
    PRODUCT_COUNT,
    SNAPSHOT_PAIRS,
    top_values_sql,
    with_imputed_salary,
)
from patronscope.queries.sales_sql import NAMED_SALES
from patronscope.sources.schemas import PRODUCT_FLAGS

SALES_WITH_PRODUCTS = NAMED_SALES

_MODE_FILLED = ", ".join(
    f"coalesce({column}, (SELECT value FROM ({top_values_sql('joined', column, 1)}))) AS {column}"
    for column in ("region_code", "gender", "payroll", "pension_plan")
)

EXPLORATION_PANEL = f"""
WITH joined AS MATERIALIZED (
    SELECT * FROM ({SNAPSHOT_PAIRS}) JOIN customer_products USING (pk_cid, pk_partition)),
filled AS MATERIALIZED (
    SELECT * REPLACE ({_MODE_FILLED}, coalesce(segment, 'Others') AS segment) FROM joined)
SELECT activity_row, demographics_row, row_no AS products_row, pk_cid, pk_partition, entry_date,
       CASE WHEN entry_channel IN (SELECT value FROM ({top_values_sql("filled", "entry_channel", 10)}))
            THEN entry_channel ELSE 'Others' END AS entry_channel,
       active_customer, segment,
       CASE WHEN region_code IN (SELECT value FROM ({top_values_sql("filled", "region_code", 40)}))
            THEN region_code ELSE 99.0 END AS region_code,
       gender, age, salary, {", ".join(PRODUCT_FLAGS)}, salary_imp,
       {PRODUCT_COUNT} AS total_products,
       CASE WHEN total_products = 1 THEN 'Single Product' ELSE 'Multiple Products' END
           AS customer_category,
       CASE WHEN min(entry_date) OVER (PARTITION BY pk_cid) >= DATE '2018-01-01'
            THEN 'New' ELSE 'Old' END AS customer_seniority
FROM ({with_imputed_salary("filled")})
"""
