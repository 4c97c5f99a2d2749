import math

import pytest

from patronscope.jobs.propensity import PROSPECTS_CSV_PATH, export_prospects
from patronscope.plans import prospects
from tests.support import rows, table


@pytest.fixture
def scored(spark):
    debit_card = [
        (1, 0, 0.9),
        (2, 0, 0.8),
        (3, 0, 1.0),
        (3, 0, 0.75),
        (3, 1, 0.0),
        (4, 1, 1.0),
    ]
    debit_card.append((5, 0, 1.0))
    schema = "product string, pk_cid long, label int, score double"
    return table(spark, schema, *(("debit_card", *row) for row in debit_card))


@pytest.fixture
def sales(spark):
    margins = [
        (3819, 1.0),
        (3819, 4.0),
        (3819, 5.0),
        (3819, math.nan),
        (8871, 7.0),
        (1, 99.0),
    ]
    return table(spark, "product_id long, net_margin double", *margins)


def test_prospects_are_non_holders_scoring_strictly_above_threshold(scored):
    expected = [(1, 0.9, 1, True), (3, 0.875, 2, False), (5, 1.0, 1, True)]
    assert rows(prospects.select_prospects(scored).drop("product")) == expected


def test_forecast_lists_every_product_using_rounded_and_unrounded_margins(
    scored, sales
):
    assert rows(
        prospects.profit_forecast(prospects.select_prospects(scored), sales)
    ) == [
        ("debit_card", 3819, 3.33, 3, 9.99, 10.0),
        ("emc_account", 8871, 7.0, 0, 0.0, 0.0),
        ("pension_plan", 1364, None, 0, None, None),
    ]


def test_profit_decreases_as_threshold_increases(scored, sales):
    result = prospects.profit_by_threshold(scored, sales, percents=[75, 80, 90])
    assert result.count() == 9
    assert rows(
        result.filter("n_future_customers > 0"), "cut_percent", "total_profit"
    ) == [
        (75, pytest.approx(40 / 3)),
        (80, pytest.approx(10.0)),
        (90, pytest.approx(10 / 3)),
    ]


def test_prospects_by_segment_excludes_unsegmented_customers(spark, scored, sales):
    segmented = table(spark, "pk_cid long, cluster int", (1, 0), (3, 0), (4, 0), (2, 1))
    result = prospects.prospects_by_segment(
        segmented, prospects.select_prospects(scored), sales
    )
    assert result.count() == 6
    debit_card = result.filter("product = 'debit_card'")
    expected = [(0, 3, 2, pytest.approx(0.8875)), (1, 1, 0, None)]
    assert (
        rows(debit_card, "cluster", "n_customers", "n_prospects", "mean_propensity")
        == expected
    )


def test_export_writes_header_only_csv_for_product_without_prospects(
    spark, scored, tmp_path
):
    export_prospects(prospects.select_prospects(scored), str(tmp_path))
    for product, row_count in [
        ("debit_card", 3),
        ("pension_plan", 0),
        ("emc_account", 0),
    ]:
        exported = spark.read.csv(
            f"{tmp_path}/{PROSPECTS_CSV_PATH}/{product}", header=True
        )
        assert "propensity" in exported.columns and exported.count() == row_count
