import math
import random
from datetime import date

from pyspark.sql import functions as F

from patronscope.functions.dates import date_key, seniority, tenure_days
from patronscope.functions.numeric import (
    stddev_from_sums,
    finite_or_null,
    round_half_even,
    round_to_bigint,
    stable_mean,
    stable_sum,
)
from patronscope.functions.products import holding_category, holding_count
from tests.support import table


def evaluate_expression(spark, expression, data_type, values):
    df = table(spark, f"x {data_type}", *((value,) for value in values))
    return [row[0] for row in df.select(expression).collect()]


def test_round_half_even_scales_first_and_rounds_ties_to_even(spark):
    values = [0.125, 1.015, 0.545, -0.375, 1e308, None]
    rounded = evaluate_expression(spark, round_half_even("x", 2), "double", values)
    assert rounded == [0.12, 1.01, 0.55, -0.38, 1e308, None]


def test_round_to_bigint_tolerates_floating_point_error(spark):
    values = [2.5, 2.5000004, 3.4999996, 2.50001, -2.5, -0.4]
    assert evaluate_expression(spark, round_to_bigint("x"), "double", values) == [
        2,
        2,
        4,
        3,
        -2,
        0,
    ]


def test_non_finite_numbers_become_null(spark):
    values = [math.nan, math.inf, -math.inf, -1.5]
    assert evaluate_expression(spark, finite_or_null("x"), "double", values) == [
        None,
        None,
        None,
        -1.5,
    ]


def test_stable_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(0)
    values = [round(rng.uniform(1e4, 1e6), 2) for _ in range(5000)]
    df = table(spark, "x double", *((value,) for value in values))
    sums = {df.repartition(n).agg(stable_sum("x")).first()[0] for n in (1, 3, 7)}
    assert sums == {math.fsum(values)}


def test_stable_mean_applies_weights_and_preserves_constant_values(spark):
    df = table(
        spark,
        "g int, x double, n int",
        *[
            (1, 0.1, 3),
            (1, 0.1, 4),
            (2, 1.0, 3),
            (2, 5.0, 1),
            (2, None, 9),
            (3, None, 1),
        ],
    )
    assert dict(df.groupBy("g").agg(stable_mean("x", "n")).collect()) == {
        1: 0.1,
        2: 2.0,
        3: None,
    }


def test_stddev_from_sums_avoids_overflow_on_large_counts(spark):
    n = 10**12
    sums = table(
        spark, "n long, s long, q long", (4, 2, 2), (1, 3, 9), (n, 3 * n, 9 * n)
    )
    stddev = stddev_from_sums(F.col("n"), F.col("s"), F.col("q"))
    assert [row[0] for row in sums.select(stddev).collect()] == [
        math.sqrt(1 / 3),
        None,
        0.0,
    ]


def test_date_functions(spark):
    dates = [date(2018, 1, 1), date(2017, 12, 31), None]
    assert evaluate_expression(spark, seniority("x"), "date", dates) == [
        "New",
        "Old",
        "Old",
    ]
    assert evaluate_expression(spark, date_key("x"), "date", dates) == [
        20180101,
        20171231,
        None,
    ]
    tenure = tenure_days(F.lit(date(2017, 12, 31)), "x")
    assert evaluate_expression(spark, tenure, "date", dates) == [-1, 0, None]


def test_holding_count_only_counts_flags_equal_to_one(spark):
    assert evaluate_expression(
        spark, holding_count(["x", "x"]), "int", [1, 0, 2, -1, None]
    ) == [2, 0, 0, 0, 0]


def test_holding_category_supports_separate_label_for_zero_products(spark):
    single = "Single Product"
    multiple = "Multiple Products"
    assert evaluate_expression(spark, holding_category("x"), "int", [0, 1, 2]) == [
        multiple,
        single,
        multiple,
    ]
    assert evaluate_expression(
        spark, holding_category("x", zero_label="None"), "int", [0]
    ) == ["None"]
