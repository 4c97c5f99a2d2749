"""DuckDB reference SQL for the exploration panel reports."""

from patronscope.jobs.exploration_sql import EXPLORATION_PANEL

_WITH_PANEL = f"WITH panel AS MATERIALIZED ({EXPLORATION_PANEL})"
_SALARIES = "SELECT salary_imp AS v FROM panel WHERE salary_imp <= 300000"
_AGES = "SELECT age::DOUBLE AS v FROM panel WHERE age IS NOT NULL"


def _histogram(values: str, bins: int) -> str:
    return f"""
    {_WITH_PANEL}, observed AS ({values}),
    edges AS (
        SELECT unnest(range({bins}))::INT AS bin, low, high
        FROM (SELECT min(v) - 0.5 * (min(v) = max(v))::INT AS low,
                     max(v) + 0.5 * (min(v) = max(v))::INT AS high
              FROM observed HAVING count(*) > 0))
    SELECT bin, low + bin * (high - low) / {bins} AS bin_start,
           low + (bin + 1) * (high - low) / {bins} AS bin_end,
           (SELECT count(*) FROM observed
            WHERE (v - low) * {bins} >= bin * (high - low)
                  AND ((v - low) * {bins} < (bin + 1) * (high - low) OR bin = {bins} - 1)) AS n_rows
    FROM edges
    """


SALARY_HISTOGRAM = _histogram(_SALARIES, 50)
AGE_HISTOGRAM = _histogram(_AGES, 100)

DENSITY_CURVES = f"""
{_WITH_PANEL},
observed AS (
    SELECT 'salary' AS variable, v FROM ({_SALARIES}) UNION ALL SELECT 'age', v FROM ({_AGES})),
grid AS (
    SELECT *, low + point_no * (high - low) / 199 AS x
    FROM (SELECT variable, unnest(range(200))::INT AS point_no, min(v) AS low, max(v) AS high,
                 stddev_samp(v) * pow(count(*), -0.2) AS bandwidth
          FROM observed GROUP BY variable HAVING min(v) < max(v)))
SELECT variable, point_no, x,
       avg(exp(-0.5 * pow((x - v) / bandwidth, 2))) / bandwidth / sqrt(2 * pi()) AS density,
       bandwidth
FROM grid JOIN observed USING (variable) GROUP BY variable, point_no, x, bandwidth
"""

PANEL_VALUE_COUNTS = f"""
{_WITH_PANEL}
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name
                           ORDER BY count(*) DESC, text_value, number_value))::INT AS place,
       text_value, number_value, count(*) AS n_rows
FROM (SELECT 'entry_channel' AS column_name, entry_channel AS text_value,
             NULL::DOUBLE AS number_value FROM panel
      UNION ALL SELECT 'gender', gender, NULL FROM panel WHERE gender IS NOT NULL
      UNION ALL SELECT 'region_code', NULL, region_code FROM panel)
GROUP BY column_name, text_value, number_value
QUALIFY column_name <> 'region_code' OR place <= 40
"""

ENTRIES_BY_DATE = f"""
{_WITH_PANEL}
SELECT entry_date, count(*) AS n_rows, count(DISTINCT pk_cid) AS n_customers
FROM panel WHERE entry_date IS NOT NULL GROUP BY entry_date
"""


def _confidence_interval(column: str) -> str:
    margin = f"1.96 * stddev_samp({column}) / sqrt(n_values)"
    return f"""count({column}) AS n_values, avg({column}) AS mean_value,
               mean_value - {margin} AS ci_low, mean_value + {margin} AS ci_high"""


REGION_MEAN_INTERVALS = _WITH_PANEL + " UNION ALL ".join(
    f"SELECT region_code, '{name}' AS measure, {_confidence_interval(name)} FROM panel GROUP BY region_code"
    for name in ("salary_imp", "active_customer")
)

CHANNEL_SALARY_INTERVALS = f"""
{_WITH_PANEL} SELECT entry_channel, {_confidence_interval("salary_imp")} FROM panel GROUP BY entry_channel
"""

MONTHLY_HOLDINGS = _WITH_PANEL + " UNION ALL ".join(
    f"""SELECT pk_partition, '{flag}' AS product, count(*) FILTER ({flag} = 1) AS holders
        FROM panel GROUP BY pk_partition"""
    for flag in (
        "pension_plan",
        "emc_account",
        "long_term_deposit",
        "debit_card",
        "securities",
        "credit_card",
    )
)

CATEGORY_BY_MONTH = f"""
{_WITH_PANEL}
SELECT pk_partition, count(*) FILTER (customer_category = 'Single Product') AS single_product,
       count(*) FILTER (customer_category = 'Multiple Products') AS multiple_products
FROM panel GROUP BY pk_partition
"""

SENIORITY_CATEGORY_CROSSTAB = f"""
{_WITH_PANEL}
SELECT customer_seniority, category AS customer_category,
       count(*) FILTER (own_category = category) AS n_rows, 100 * n_rows / count(*) AS row_percent
FROM (SELECT customer_seniority, customer_category AS own_category,
             unnest((SELECT list(DISTINCT customer_category) FROM panel)) AS category FROM panel)
GROUP BY customer_seniority, category
"""
