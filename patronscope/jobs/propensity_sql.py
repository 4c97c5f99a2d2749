"""DuckDB SQL equivalents of the labelled propensity tables."""

from patronscope.queries.customers_sql import (
    BUYER_FEATURES,
    PRODUCT_COUNT,
    PROPENSITY_FEATURES,
    PROPENSITY_SCALED,
    scale_and_rank_sql,
)

_LABELS = " UNION ".join(
    f"""SELECT '{product}' AS product, pk_cid, {PRODUCT_COUNT} AS products_holding_sum,
               coalesce({product} = 1, false)::INT AS label
        FROM customer_products"""
    for product in ("debit_card", "pension_plan", "emc_account", "long_term_deposit")
)


def _labelled_rows_sql(customers_query: str) -> str:
    features_query = scale_and_rank_sql(f"({customers_query})", PROPENSITY_SCALED)
    return f"SELECT * FROM ({_LABELS}) JOIN ({features_query}) USING (pk_cid)"


LABELLED_ROWS = _labelled_rows_sql(PROPENSITY_FEATURES)
LABELLED_BUYER_ROWS = _labelled_rows_sql(BUYER_FEATURES)
