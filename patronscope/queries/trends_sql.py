"""DuckDB SQL implementation of the median and trimmed-mean trends."""

from patronscope.queries.customers_sql import SNAPSHOT_PAIRS
from patronscope.queries.sales_sql import NAMED_SALES

ROBUST_TRENDS = f"""
SELECT 'median_margin' AS trend, product_desc AS group_value, month_sale AS period,
       count(net_margin) AS n_values, median(net_margin) AS value
FROM ({NAMED_SALES}) GROUP BY product_desc, month_sale
UNION ALL
SELECT 'trimmed_salary', segment, pk_partition, count(salary),
       favg(salary) FILTER (place > n // 10 AND place <= n - n // 10)
FROM (SELECT *, count(salary) OVER (PARTITION BY segment, pk_partition) AS n,
             row_number() OVER (PARTITION BY segment, pk_partition ORDER BY salary) AS place
      FROM ({SNAPSHOT_PAIRS}) WHERE segment IS NOT NULL)
GROUP BY segment, pk_partition
"""
