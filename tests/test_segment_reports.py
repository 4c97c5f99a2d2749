import pytest

from patronscope.jobs import segmentation
from patronscope.plans import segment_reports as reports
from patronscope.plans.sales import join_product_names
from patronscope.plans.segments import segment_centroids
from patronscope.sources.schemas import CATALOG, HOLDINGS, SALES
from tests.made_up import make_inputs
from tests.support import rows, table

SEGMENTS_SCHEMA = "pk_cid long, cluster int, age int, entry_channel_most_freq string"


@pytest.fixture
def segmented(spark):
    """Four customers in cluster 0, one in cluster 2, and none in clusters 1 and 3."""
    values = [
        (1, 0, 10, "b"),
        (2, 0, 20, "b"),
        (3, 0, 30, "a"),
        (4, 0, 40, "a"),
        (5, 2, 50, "a"),
    ]
    return table(spark, SEGMENTS_SCHEMA, *values).selectExpr(
        "*",
        "0.125D AS salary",
        "2.5D AS t_net_margin",
        "0L AS t_sales",
        "0 AS afiliation_days",
        "1D AS region_code",
        "'retail' AS segment",
        "'Old' AS customer_seniority",
    )


def test_summary_and_profile_break_ties_by_smallest_value(segmented):
    summary = reports.segment_summary(segmented)
    expected = [(0, 4, 25.0, "a"), (2, 1, 50.0, "a")]
    assert (
        rows(summary, "cluster", "n_customers", "average_age", "entry_channel")
        == expected
    )
    profile = rows(reports.segment_categorical_profile(segmented))
    assert len(profile) == 6 and (0, "entry_channel_most_freq", 2, "a", 2) in profile


def test_export_report_writes_ordered_csv_with_cluster_names(
    spark, segmented, tmp_path
):
    names = ["Young, few products", "b", "c", "d"]
    report = segmentation.export_report(segmented, str(tmp_path), cluster_names=names)
    stats = {row[:2]: row[2:] for row in rows(report)}
    assert len(stats) == 36
    assert stats["Age", "Perc. 25"] == (17.5, None, 50.0, None)
    assert stats["Age", "St desviation"] == (
        pytest.approx((500 / 3) ** 0.5),
        None,
        None,
        None,
    )
    assert stats["Cluster", "Size"] == (4, 0, 1, 0)
    assert rows(reports.segment_kpis(segmented), "cluster", "average_age")[0] == (
        0,
        25.0,
    )

    (csv_path,) = (tmp_path / segmentation.REPORT_CSV_PATH).glob("*.csv")
    header, first, *_, last = csv_path.read_text().splitlines()
    assert header == 'indicator,statistical,"Young, few products",b,c,d'
    assert first.startswith("Age,Mean,") and last.startswith("Cluster,Size,")


def test_holding_shares_and_sales_count_only_segmented_customers(spark, segmented):
    tables = {
        HOLDINGS: [
            {"pk_cid": customer_id, "loans": 1} for customer_id in (1, 1, 5, 99)
        ],
        SALES: [
            {"cid": customer_id, "net_margin": 2.0} for customer_id in (1, 1, 2, 99)
        ],
        CATALOG: [{"pk_product_id": 3819, "product_desc": "debit_card"}],
    }
    inputs = make_inputs(spark, tables)
    holding = reports.segment_product_holding(segmented, inputs.holdings)
    expected = [(0, "loans", 4, 1, 0.25, 0.625), (2, "loans", 1, 1, 1.0, 2.5)]
    assert (
        holding.count() == 30 and rows(holding.filter("lift IS NOT NULL")) == expected
    )
    sales = reports.segment_monthly_sales(
        segmented, join_product_names(inputs.sales, inputs.catalog)
    )
    assert rows(sales.drop("month_end")) == [(0, 3, 2, 6.0)]


def test_centroids_are_means_of_encoded_features(segmented):
    age_centroids = segment_centroids(segmented).filter("feature = 'scaler__age'")
    assert rows(age_centroids, "cluster", "centre") == [(0, 0.375), (2, 1.0)]


def test_refinement_reassigns_customers_and_preserves_cluster_ids(segmented, tmp_path):
    refined = segmentation.refine_segments(segmented, str(tmp_path))
    assert rows(refined) == [(1, 0, 0), (2, 0, 0), (3, 0, 2), (4, 0, 2), (5, 2, 2)]
    assignments = segmentation.assign_to_saved_segments(segmented, str(tmp_path))
    assert rows(assignments, "pk_cid", "cluster") == rows(refined, "pk_cid", "cluster")


def test_new_customers_do_not_affect_encoding_or_centroids(spark, segmented, tmp_path):
    new_customers = table(spark, "pk_cid long", (1,), (2,))
    assignments = segmentation.assign_new_customers(
        segmented, new_customers, str(tmp_path)
    )
    # The scaler is fit on ages 30 to 50, cluster 0's centroid is 0.25, and channel 'b' is unseen.
    assert rows(assignments) == [(1, 0, 1.25**2 + 1), (2, 0, 0.75**2 + 1)]
