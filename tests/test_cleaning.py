from datetime import date

import pytest

from patronscope.operators.categories import Pooling, group_modes, top_values
from patronscope.operators.imputation import GroupMeanImputer, impute_mode
from patronscope.plans.features import (
    PROPENSITY,
    SEGMENTATION,
    build_customer_table,
    build_rollups,
)
from patronscope.plans.snapshots import (
    Cleaning,
    customer_features,
    find_new_customers,
    snapshot_spells,
)
from patronscope.sources.schemas import ACTIVITY, CATALOG, DEMOGRAPHICS, HOLDINGS, SALES
from tests.made_up import FEBRUARY, JANUARY, MARCH, make_inputs
from tests.support import rows, table


def test_pooling_keeps_most_frequent_categories_and_breaks_ties_by_value(spark):
    df = table(
        spark,
        "x string",
        *((value,) for value in [*"bbbccaad", None, None, None, None]),
    )
    ranking = top_values(df, {"x": 2})["x"]
    assert ranking == ["b", "a"]
    pooled_df = df.select(Pooling(2, "-").vocabulary(ranking).pool("x"))
    assert "".join(row[0] for row in pooled_df.collect()) == "bbb--aa-----"


def test_vocabulary_does_not_duplicate_fallback_category():
    assert Pooling(2, "Others").vocabulary(["Others", "a", "b"]).values == [
        "a",
        "Others",
    ]


def test_group_modes_use_weights_and_skip_nulls(spark):
    df = table(
        spark,
        "g int, x string, n int",
        *[
            (1, "a", 1),
            (1, "a", 1),
            (1, "b", 3),
            (1, None, 9),
            (2, "z", 2),
            (2, "y", 2),
        ],
    )
    assert rows(group_modes(df, ["g"], ["x"], "n")) == [(1, "b", 3, 2), (2, "y", 2, 2)]


def test_mode_imputation_skips_all_null_column(spark):
    df = table(spark, "a int, b string", (2, None), (1, None), (None, None))
    imputed_df = impute_mode(df, top_values(df, {"a": 1, "b": 1}))
    assert rows(imputed_df) == [(1, None), (1, None), (2, None)]


def test_null_group_key_falls_back_to_global_mean_after_group_imputation(spark):
    df = table(
        spark,
        "id int, age int, region int, salary double",
        *[
            (1, 30, 1, 100.004),
            (2, 30, 1, None),
            (3, 40, None, 400.0),
            (4, 40, None, None),
        ],
    )
    imputer = GroupMeanImputer("salary", ["age", "region"], "filled")
    imputed_df = imputer.fill(df, imputer.fit(df))
    assert rows(imputed_df, "id", "filled") == [
        (1, 100.0),
        (2, 100.0),
        (3, 400.0),
        (4, 200.0),
    ]


def make_snapshot_tables(*snapshot_rows):
    return {ACTIVITY: snapshot_rows, DEMOGRAPHICS: snapshot_rows}


def test_mode_ties_break_by_global_frequency_if_pooled_else_by_smallest_value(spark):
    tables = make_snapshot_tables(
        {"pk_cid": 1, "pk_partition": JANUARY, "entry_channel": "a", "segment": "a"},
        {"pk_cid": 1, "pk_partition": FEBRUARY, "entry_channel": "b", "segment": "b"},
        {"pk_cid": 2, "pk_partition": JANUARY, "entry_channel": "b", "segment": "b"},
        {"pk_cid": 2, "pk_partition": FEBRUARY},
    )
    spells_df = snapshot_spells(make_inputs(spark, tables))
    features_df = customer_features(
        spells_df, Cleaning.fit(spells_df, SEGMENTATION.pooling)
    )
    expected = [(1, "b", "a"), (2, "b", "Other")]
    assert rows(features_df, "pk_cid", "entry_channel_most_freq", "segment") == expected


@pytest.mark.parametrize(
    ("profile", "deviation"), [(SEGMENTATION, 0.0), (PROPENSITY, -1.0)]
)
def test_customer_table_requires_holdings_but_not_sales(spark, profile, deviation):
    tables = make_snapshot_tables(
        *({"pk_cid": customer_id, "active_customer": 1.0} for customer_id in (1, 2, 3))
    )
    tables[HOLDINGS] = [{"pk_cid": 1}, {"pk_cid": 2}]
    tables[CATALOG] = [{"pk_product_id": 3819, "product_desc": "debit_card"}]
    tables[SALES] = [
        {"net_margin": 10},
        {"net_margin": 30},
        {"product_id": 1, "net_margin": 5},
    ]
    customers_df = build_customer_table(
        build_rollups(make_inputs(spark, tables)), profile
    )
    columns = [
        "pk_cid",
        "act_cust_std",
        "std_products_contracted",
        "n_product",
        "mean_net_margin",
    ]
    assert rows(customers_df, *columns) == [
        (1, deviation, -1, 2, 20),
        (2, deviation, -1, 0, 0),
    ]


def test_find_new_customers_uses_only_eligible_months(spark):
    tables = make_snapshot_tables(
        {"pk_cid": 1, "pk_partition": JANUARY},
        {"pk_cid": 1, "pk_partition": MARCH},
        {"pk_cid": 2, "pk_partition": MARCH},
        {"pk_cid": 3, "pk_partition": JANUARY, "country_id": "FR"},
        {"pk_cid": 3, "pk_partition": MARCH},
        {"pk_cid": 4, "pk_partition": date(2019, 4, 28), "deceased": "Y"},
    )
    assert rows(find_new_customers(make_inputs(spark, tables))) == [(2,), (3,)]
