"""Tests for parsing delivered CSV lines. The malformed lines are synthetic test data."""

import gzip
from datetime import date

import pytest
from patronscope.sources import deliveries
from patronscope.sources.schemas import ACTIVITY, CATALOG, EXPORT_LINES, SALES
from tests.made_up import to_arrow
from tests.support import rows, settings

EXPECTED_SALES_STATUSES = {
    "1,2,3,2019-07-01,4,5.5": "ok",
    '+1,-2.0,"3",2020-02-29,004,-.5E+2': "ok",
    '1,2,3,2019-07-01,4,"NA"': "ok",
    "1,2,3,2019-07-01,4,": "ok",
    "1,2,3,2019-07-01,4": "bad_shape",
    "1,2,3,2019-07-01,4,5,5": "bad_shape",
    '1,2,3,2019-07-01,4,"5': "bad_shape",
    '1,2,3,2019-07-01,4,"5" ': "bad_shape",
    "," * 20_000 + '"': "bad_shape",
    "1,2,3,2019-02-29,4,5": "bad_value",
    "1,2,3,01/07/2019,4,5": "bad_value",
    "1,2, 3,2019-07-01,4,5": "bad_value",
    "1,2,3.5,2019-07-01,4,5": "bad_value",
    "1,2,9223372036854775808,2019-07-01,4,5": "bad_value",
    "1,2,3,2019-07-01,4,1e999": "bad_value",
    "1,2,3,2019-07-01,4,Infinity": "bad_value",
    "1,2,,2019-07-01,4,nan": "bad_value",
    "1,2,NaN,2019-07-01,4,5": "missing_value",
}


def parse_feed_lines(spark, table, raw_lines):
    lines = to_arrow(
        EXPORT_LINES, [{"feed": table.name, "line_text": text} for text in raw_lines]
    )
    return deliveries.parse_feed(spark.createDataFrame(lines), table)


def test_each_line_gets_first_matching_status(spark):
    statuses = [
        status
        for _, status in rows(
            parse_feed_lines(spark, SALES, EXPECTED_SALES_STATUSES),
            "line_no",
            "verdict",
        )
    ]
    assert (
        dict(zip(EXPECTED_SALES_STATUSES, statuses, strict=True))
        == EXPECTED_SALES_STATUSES
    )


def test_string_fields_are_unquoted_and_otherwise_unchanged(spark):
    parsed = parse_feed_lines(
        spark, ACTIVITY, ['1,2,2019-07-28,NA,"a, ""b"" \\",1, na ']
    )
    expected = (1, 2, date(2019, 7, 28), None, 'a, "b" \\', 1.0, " na ")
    assert rows(deliveries.accepted_rows(parsed), *ACTIVITY.schema.names) == [expected]


def test_catalog_parsing_ignores_first_field(spark):
    parsed = parse_feed_lines(spark, CATALOG, ["anything,5,fund", "6,fund", ",7,"])
    expected = [(2, "ok"), (3, "bad_shape"), (4, "missing_value")]
    assert rows(parsed, "line_no", "verdict") == expected


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("sales_a.csv", "sales_b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, 3001))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = deliveries.read_csv_lines(spark, str(tmp_path))
    assert (
        lines.filter("line_no = line_text AND feed = 'product_sales'").count() == 6000
    )


def test_read_csv_lines_reads_every_data_file_or_raises(spark, tmp_path):
    feeds = {
        "Customer_Products_b.CSV": "customer_products",
        "sales_2019-07_a.csv": "product_sales",
        "sales_plan.csv": "unknown",
        "salesmen.csv": "unknown",
    }
    for name in [*feeds, "_SUCCESS"]:
        (tmp_path / name).write_text("header\n")
    assert (
        dict(rows(deliveries.read_csv_lines(spark, str(tmp_path)), "file_name", "feed"))
        == feeds
    )

    for name in ("_sales.csv", "sales.txt"):
        (tmp_path / name).write_text("header\n")
    with pytest.raises(ValueError, match="_sales.csv, sales.txt"):
        deliveries.read_csv_lines(spark, str(tmp_path))
