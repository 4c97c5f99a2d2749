"""DuckDB reference SQL for the class balance of the labelled rows."""

from patronscope.jobs.propensity_sql import LABELLED_ROWS

CLASS_BALANCE = f"""
SELECT product, label, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY product) AS share
FROM ({LABELLED_ROWS}) GROUP BY product, label
"""
