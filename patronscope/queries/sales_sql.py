"""DuckDB SQL implementations of the sales reports."""

NAMED_SALES = """
SELECT pk_sale, cid, month_sale, product_id,
       CASE WHEN isfinite(net_margin) THEN net_margin END AS net_margin, product_desc
FROM product_sales JOIN product_catalog ON product_id = pk_product_id
"""

SALES_OVERVIEW = """
SELECT count(*) AS n_rows,
       count(*) FILTER (product_id IN (SELECT pk_product_id FROM product_catalog)) AS n_named_rows,
       count(DISTINCT cid) AS n_buyers,
       min(month_sale) AS first_month, max(month_sale) AS last_month
FROM product_sales
"""

_CALENDAR = """
SELECT last_day(unnest(generate_series(first, last, INTERVAL 1 MONTH))) AS month_end
FROM (SELECT date_trunc('month', min(month_sale)) AS first,
             date_trunc('month', max(month_sale)) AS last FROM named)
"""

MONTHLY_SALES = f"""
WITH named AS ({NAMED_SALES}), calendar AS ({_CALENDAR})
SELECT month_end, count(pk_sale) AS t_month_sales,
       coalesce(fsum(net_margin), 0) AS t_month_netmargin,
       count(product_id) AS t_month_product_sales
FROM calendar LEFT JOIN named ON month_end = last_day(month_sale)
GROUP BY month_end
"""

TOP_PRODUCTS_BY_SALES = f"""
SELECT product_desc, (row_number() OVER (ORDER BY count(*) DESC, product_desc))::INT AS place,
       count(*) AS n_sales
FROM ({NAMED_SALES}) GROUP BY product_desc QUALIFY place <= 5
"""

TOP_PRODUCTS_BY_MARGIN = f"""
SELECT product_desc, (row_number() OVER (ORDER BY total_margin DESC, product_desc))::INT AS place,
       total_margin
FROM (SELECT product_desc, coalesce(fsum(net_margin), 0) AS total_margin
      FROM ({NAMED_SALES}) GROUP BY product_desc)
QUALIFY place <= 5
"""

PRODUCT_MONTH_TREND = f"""
SELECT product_desc, month_sale, count(*) AS n_sales, count(net_margin) AS n_margins,
       avg(net_margin) AS mean_margin,
       mean_margin - 1.96 * stddev_samp(net_margin) / sqrt(n_margins) AS ci_low,
       mean_margin + 1.96 * stddev_samp(net_margin) / sqrt(n_margins) AS ci_high
FROM ({NAMED_SALES}) GROUP BY product_desc, month_sale
"""

_CORRELATIONS = f"""
WITH named AS ({NAMED_SALES}), calendar AS ({_CALENDAR}),
slots AS (
    SELECT product_desc, unnest((SELECT list(month_end) FROM calendar)) AS month_end
    FROM (SELECT DISTINCT product_desc FROM named)),
series AS (
    SELECT product_desc, row_number() OVER (PARTITION BY product_desc ORDER BY month_end) AS t,
           count(pk_sale) - avg(count(pk_sale)) OVER (PARTITION BY product_desc) AS x,
           count(*) OVER (PARTITION BY product_desc) AS n
    FROM slots LEFT JOIN (SELECT *, last_day(month_sale) AS month_end FROM named)
         USING (product_desc, month_end)
    GROUP BY product_desc, month_end),
products AS (
    SELECT a.product_desc, a.n, (a.t - b.t)::INT AS lag_months, sum(a.x * b.x) AS total
    FROM series a JOIN series b ON a.product_desc = b.product_desc AND a.t >= b.t
    GROUP BY ALL)
SELECT product_desc, n, lag_months, total / squares AS acf
FROM products JOIN (SELECT product_desc, total AS squares FROM products WHERE lag_months = 0)
     USING (product_desc)
WHERE squares > 0
"""

SALES_AUTOCORRELATION = f"""
SELECT product_desc, lag_months, acf,
       CASE WHEN lag_months = 0 THEN 0
            ELSE 1.96 * sqrt((2 * sum(acf * acf) OVER earlier - 1) / n) END AS band
FROM ({_CORRELATIONS})
WHERE lag_months <= ceil(10 * log10(n))
WINDOW earlier AS (PARTITION BY product_desc ORDER BY lag_months
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
