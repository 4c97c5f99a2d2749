"""Unoptimized, row-level DuckDB reference SQL for snapshots and per-customer features."""

from patronscope.queries.sales_sql import NAMED_SALES
from patronscope.sources.schemas import PRODUCT_FLAGS

HELD_FLAGS = ", ".join(
    f"coalesce({flag} = 1, false)::INT AS {flag}" for flag in PRODUCT_FLAGS
)
PRODUCT_COUNT = " + ".join(
    f"coalesce({flag} = 1, false)::INT" for flag in PRODUCT_FLAGS
)

SNAPSHOT_PAIRS = """
SELECT a.row_no AS activity_row, d.row_no AS demographics_row, pk_cid, pk_partition, entry_date,
       entry_channel,
       CASE WHEN isfinite(active_customer) THEN active_customer END AS active_customer,
       segment, CASE WHEN isfinite(region_code) THEN region_code END AS region_code, gender, age,
       CASE WHEN isfinite(salary) THEN salary END AS salary,
       (pk_partition - entry_date)::INT AS afiliation_days
FROM customer_activity a JOIN customer_demographics d USING (pk_cid, pk_partition)
WHERE deceased = 'N' AND country_id = 'ES'
"""


def with_imputed_salary(table: str) -> str:
    """Build SQL that adds ``salary_imp`` to ``table``."""
    return f"""
    SELECT * REPLACE (coalesce(salary_imp, favg(salary_imp) OVER ()) AS salary_imp)
    FROM (SELECT r.*, round_even(coalesce(salary, group_mean) * 100, 0) / 100 AS salary_imp
          FROM {table} r
          LEFT JOIN (SELECT age, region_code, favg(salary) AS group_mean FROM {table} GROUP BY ALL)
          USING (age, region_code))
    """


def top_values_sql(table: str, column: str, n: int) -> str:
    """Build SQL that selects a column's ``n`` most frequent values and their ranks."""
    return f"""
    SELECT {column} AS value, row_number() OVER (ORDER BY count(*) DESC, {column}) AS place
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY place <= {n}
    """


CLEAN_SNAPSHOTS = f"""
WITH pairs AS ({SNAPSHOT_PAIRS})
SELECT * EXCLUDE (gender, afiliation_days), afiliation_days FROM ({with_imputed_salary("pairs")})
"""


def _pooled_mode(column: str, top_n: int, fallback: str) -> str:
    return f"""
    SELECT pk_cid, count(*) AS n_values,
           first(value ORDER BY n DESC, value = {fallback}, place) AS value
    FROM (SELECT pk_cid, coalesce(top.value, {fallback}) AS value, min(place) AS place, count(*) AS n
          FROM snapshots LEFT JOIN ({top_values_sql("snapshots", column, top_n)}) top
               ON top.value = {column}
          GROUP BY 1, 2)
    GROUP BY pk_cid
    """


_SEGMENT_MODE = """
SELECT pk_cid, first(value ORDER BY n DESC, value) AS value
FROM (SELECT pk_cid, coalesce(segment, 'Other') AS value, count(*) AS n FROM snapshots GROUP BY ALL)
GROUP BY pk_cid
"""


def _customer_features(channel_sql: str, region_sql: str, segment_sql: str) -> str:
    return f"""
    WITH snapshots AS MATERIALIZED ({CLEAN_SNAPSHOTS})
    SELECT pk_cid, c.n_values AS entry_channel_nunique, c.value AS entry_channel_most_freq,
           avg(trunc(active_customer)) AS act_cust_most_freq,
           stddev_samp(trunc(active_customer)) AS act_cust_std,
           favg(salary_imp) AS salary, max(age) AS age, r.value AS region_code, s.value AS segment,
           CASE WHEN min(entry_date) >= DATE '2018-01-01' THEN 'New' ELSE 'Old' END
               AS customer_seniority,
           max(afiliation_days) AS afiliation_days, min(entry_date) AS entry_date
    FROM snapshots JOIN ({channel_sql}) c USING (pk_cid) JOIN ({region_sql}) r USING (pk_cid)
         JOIN ({segment_sql}) s USING (pk_cid)
    GROUP BY pk_cid, c.n_values, c.value, r.value, s.value
    """


CUSTOMER_FEATURES = _customer_features(
    _pooled_mode("entry_channel", 10, "'Others'"),
    _pooled_mode("region_code", 40, "99.0"),
    _SEGMENT_MODE,
)
_PROPENSITY_PROFILES = _customer_features(
    _pooled_mode("entry_channel", 10, "'ZZZ'"),
    _pooled_mode("region_code", 45, "99.0"),
    _pooled_mode("segment", 2, "'03 - Other'"),
)

HOLDING_STATISTICS = """
avg(n) AS mean_products_contracted, coalesce(stddev_samp(n), -1) AS std_products_contracted,
max(n) AS max_products_contracted, min(n) AS min_products_contracted
"""

HOLDING_FEATURES = f"""
SELECT pk_cid, {HOLDING_STATISTICS}
FROM (SELECT pk_cid, {PRODUCT_COUNT} AS n FROM customer_products) GROUP BY pk_cid
"""

HOLDING_STATES = f"""
SELECT DISTINCT pk_cid, {HELD_FLAGS}, {PRODUCT_COUNT} AS products_holding_sum FROM customer_products
"""

SALES_FEATURES = f"""
WITH named AS ({NAMED_SALES})
SELECT cid AS pk_cid, count(*) AS t_sales, count(product_desc) AS n_product,
       coalesce(fsum(net_margin), 0) AS t_net_margin, favg(net_margin) AS mean_net_margin,
       strftime(min(month_sale), '%Y%m%d')::INT AS first_sale,
       strftime(max(month_sale), '%Y%m%d')::INT AS last_sale,
       first(product_id ORDER BY times DESC, product_id) AS product_moda
FROM (SELECT *, count(*) OVER (PARTITION BY cid, product_id) AS times FROM named)
GROUP BY cid
"""


def _zero_filled(*columns: str) -> str:
    return ", ".join(f"coalesce({column}, 0) AS {column}" for column in columns)


_ZERO_FILLED = _zero_filled(
    "act_cust_most_freq",
    "salary",
    "age",
    "afiliation_days",
    "t_sales",
    "n_product",
    "t_net_margin",
    "mean_net_margin",
)
_WITH_HOLDINGS_AND_SALES = f"""
JOIN ({HOLDING_FEATURES}) USING (pk_cid) LEFT JOIN ({SALES_FEATURES}) USING (pk_cid)
"""

SEGMENTATION_FEATURES = f"""
SELECT * EXCLUDE (entry_date, first_sale, last_sale, product_moda)
         REPLACE ({_ZERO_FILLED}, coalesce(act_cust_std, 0) AS act_cust_std)
FROM ({CUSTOMER_FEATURES}) {_WITH_HOLDINGS_AND_SALES}
"""

PROPENSITY_FEATURES = f"""
SELECT * EXCLUDE (entry_date)
         REPLACE ({_ZERO_FILLED}, {_zero_filled("first_sale", "last_sale", "product_moda")},
                  coalesce(act_cust_std, -1) AS act_cust_std),
       coalesce(strftime(entry_date, '%Y%m%d')::INT, 0) AS entry_date_int
FROM ({_PROPENSITY_PROFILES}) {_WITH_HOLDINGS_AND_SALES}
"""

BUYER_FEATURES = f"""
{PROPENSITY_FEATURES}
WHERE mean_net_margin IS NOT NULL AND act_cust_most_freq IS NOT NULL AND salary IS NOT NULL
      AND age IS NOT NULL AND entry_date IS NOT NULL
"""

SEGMENTATION_SCALED = [
    "entry_channel_nunique",
    "act_cust_most_freq",
    "act_cust_std",
    "salary",
    "age",
    "afiliation_days",
    *(
        f"{statistic}_products_contracted"
        for statistic in ("mean", "std", "max", "min")
    ),
    "t_sales",
    "n_product",
    "t_net_margin",
    "mean_net_margin",
]
PROPENSITY_SCALED = [
    *SEGMENTATION_SCALED,
    "first_sale",
    "last_sale",
    "product_moda",
    "entry_date_int",
]


def scale_and_rank_sql(table: str, scaled_cols: list[str]) -> str:
    """Build SQL that selects ``pk_cid`` and the min-max scaled and ordinal-encoded features."""
    feature_exprs = (
        [
            f"""coalesce(({c} - min({c}) OVER ())::DOUBLE
                     / nullif(max({c}) OVER () - min({c}) OVER (), 0), 0) AS scaler__{c}"""
            for c in scaled_cols
        ]
        + [
            f"(dense_rank() OVER (ORDER BY {c}) - 1)::DOUBLE AS ordinal__{c}"
            for c in ("region_code", "customer_seniority")
        ]
    )
    return f"SELECT pk_cid, {', '.join(feature_exprs)} FROM {table}"


def _matrix(customers_sql: str, scaled_cols: list[str], one_hot_cols: list[str]) -> str:
    one_hot_queries = [
        f"""SELECT pk_cid, 'encoder__{c}_' || value, ({c} = value)::DOUBLE
            FROM (SELECT pk_cid, {c}, unnest((SELECT list(DISTINCT {c}) FROM customers)) AS value
                  FROM customers)""" for c in one_hot_cols
    ]
    return f"""
    WITH customers AS MATERIALIZED ({customers_sql})
    SELECT * FROM (UNPIVOT ({scale_and_rank_sql("customers", scaled_cols)})
                   ON COLUMNS(* EXCLUDE pk_cid) INTO NAME feature VALUE value)
    UNION ALL {" UNION ALL ".join(one_hot_queries)}
    """


SEGMENTATION_MATRIX = _matrix(
    SEGMENTATION_FEATURES, SEGMENTATION_SCALED, ["entry_channel_most_freq", "segment"]
)
PROPENSITY_MATRIX = _matrix(
    PROPENSITY_FEATURES,
    PROPENSITY_SCALED,
    ["entry_channel_most_freq", "segment", "product_moda"],
)

FEATURE_PREVIEW = f"""
SELECT feature, {", ".join(f"in_order[{rank}] AS customer_{rank}" for rank in range(1, 6))}
FROM (SELECT feature, list(value ORDER BY pk_cid) AS in_order
      FROM ({SEGMENTATION_MATRIX}) GROUP BY feature)
"""


def _rounded(*columns: str) -> str:
    return ", ".join(f"round_even({column} * 1e6, 0) AS {column}" for column in columns)


_PROFILE_DOUBLES = _rounded(
    "act_cust_most_freq", "act_cust_std", "salary", "region_code"
)
_HOLDING_DOUBLES = _rounded("mean_products_contracted", "std_products_contracted")
_SALES_DOUBLES = _rounded("t_net_margin", "mean_net_margin")

DISTINCT_FEATURE_ROWS = f"""
SELECT lowest AS pk_cid, n_customers
FROM (SELECT * EXCLUDE pk_cid REPLACE ({_PROFILE_DOUBLES}, {_HOLDING_DOUBLES}, {_SALES_DOUBLES}),
             min(pk_cid) AS lowest, count(*) AS n_customers
      FROM ({PROPENSITY_FEATURES}) GROUP BY ALL)
"""

DUPLICATE_FEATURE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows,
               count(*) - count(DISTINCT features) AS n_duplicates
        FROM (SELECT * EXCLUDE pk_cid REPLACE ({rounded_exprs}) FROM ({query})) features"""
    for name, query, rounded_exprs in [
        ("sales_features", SALES_FEATURES, _SALES_DOUBLES),
        ("customer_features", CUSTOMER_FEATURES, _PROFILE_DOUBLES),
    ]
)
