"""Small input tables for tests. All values, including the corrupted ones, are synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from patronscope.sources.inputs import Inputs
from patronscope.sources.schemas import (
    ACTIVITY,
    CATALOG,
    DEMOGRAPHICS,
    EXPORT_LINES,
    HOLDINGS,
    INPUT_TABLES,
    PRODUCT_FLAGS,
    SALES,
    TableSpec,
)

Tables = Mapping[TableSpec, Sequence[dict]]

JANUARY, FEBRUARY, MARCH = (date(2019, month, 28) for month in (1, 2, 3))
POOLED_ACCOUNT_ID = 7

_DEFAULTS = {
    "pk_cid": 1,
    "pk_partition": JANUARY,
    "country_id": "ES",
    "deceased": "N",
    "cid": 1,
    "month_sale": date(2019, 1, 1),
    "product_id": 3819,
    "file_name": "delivery.csv",
}


def to_arrow(table: TableSpec, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table from partial rows, filling omitted columns with defaults or nulls."""
    rows_with_defaults = [
        {**_DEFAULTS, "row_no": index, "pk_sale": index, "line_no": index + 2, **row}
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(table.schema.toNullable())
    )


def make_inputs(spark: SparkSession, tables: Tables) -> Inputs:
    return Inputs(
        lambda table: spark.createDataFrame(to_arrow(table, tables.get(table, [])))
    )


def write_tables(output_dir: Path, tables: Tables) -> str:
    output_dir.mkdir(exist_ok=True)
    for table in (*INPUT_TABLES, EXPORT_LINES):
        pq.write_table(
            to_arrow(table, tables.get(table, [])), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def make_null_customer_tables() -> Tables:
    """Build single-row tables for one eligible customer, with nulls wherever allowed."""
    return {
        ACTIVITY: [{}],
        DEMOGRAPHICS: [{}],
        HOLDINGS: [{}],
        SALES: [{}],
        CATALOG: [{"pk_product_id": 3819, "product_desc": "debit_card"}],
        EXPORT_LINES: [{"feed": "product_sales"}],
    }


_NON_FINITE_VALUES = [math.nan, math.inf, -math.inf, None]
_CHANNELS = [
    "Others",
    "web",
    "WEB",
    "a.b",
    "x`y",
    "",
    " ",
    'a,"b"',
    "two\nlines",
    "ZZZ",
]
_CHANNELS += [
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
]
_CHANNELS += ["\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}", "back\\slash", None]
_SEGMENTS = [
    "Other",
    "other",
    "03 - Other",
    "02. Retail",
    " padded ",
    "long" * 80,
    "a\r\nb",
    None,
]
_MONTHS = [date(2018, 12, 28), JANUARY, date(2019, 2, 1), FEBRUARY, MARCH]
_CATALOG = {
    3819: "debit_card",
    8871: "emc_account",
    5: "Fund",
    6: "fund",
    7: "fund",
    8: 'a, "b"',
}


def make_edge_case_tables(seed: int = 1) -> Tables:
    """Build tables with nulls, duplicates, special characters, invalid numbers and a skewed key."""
    draw = random.Random(seed)
    customer_ids = [-(2**40), -3, 0, POOLED_ACCOUNT_ID, 2**62]
    customer_ids += [draw.randrange(2**33) for _ in range(150)]
    tables = {table: [] for table in (ACTIVITY, DEMOGRAPHICS, HOLDINGS)}
    factories = {
        ACTIVITY: _random_activity,
        DEMOGRAPHICS: _random_demographics,
        HOLDINGS: _random_holdings,
    }
    for customer_id in customer_ids:
        months = _MONTHS[draw.randrange(len(_MONTHS)) :]
        for table, make_row in factories.items():
            base_values = make_row(draw)
            for month in months:
                for _ in range(draw.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                    values = make_row(draw) if draw.random() < 0.25 else base_values
                    tables[table].append(
                        {"pk_cid": customer_id, "pk_partition": month, **values}
                    )
    for month in _MONTHS:
        key = {"pk_cid": POOLED_ACCOUNT_ID, "pk_partition": month}
        tables[ACTIVITY].append(key)
        tables[DEMOGRAPHICS].append(key)
        tables[HOLDINGS] += [key | _random_holdings(draw) for _ in range(60)]
    for tied_customer_id in (11, 12, 13):
        for rows in tables.values():
            rows.append(
                {"pk_cid": tied_customer_id, "salary": 31000.1, "age": 30, "loans": 1}
            )
    for rows in tables.values():
        draw.shuffle(rows)

    sales = [
        _random_sale(draw, customer_ids) | {"row_no": row_no} for row_no in range(400)
    ]
    tables[SALES] = sales + draw.sample(sales, 20) + sales[:1] * 30
    tables[CATALOG] = [
        {"pk_product_id": i, "product_desc": name} for i, name in _CATALOG.items()
    ]

    def make_export_row(make_row) -> dict:
        month = draw.choice([FEBRUARY, MARCH, date(2019, 4, 28)])
        return {
            "pk_cid": draw.choice([*customer_ids[:40], 99]),
            "pk_partition": month,
            **make_row(draw),
        }

    exports = {
        table: [make_export_row(make_row) for _ in range(90)]
        for table, make_row in factories.items()
    }
    exports[SALES] = [_random_sale(draw, customer_ids) for _ in range(90)]
    exports[CATALOG] = tables[CATALOG] * 3
    lines = [
        line
        for table, rows in exports.items()
        for line in _make_export_lines(draw, table, rows)
    ]
    lines.append(
        {"file_name": "x.csv", "line_no": 2, "feed": "Product_Sales", "line_text": "1"}
    )
    tables[EXPORT_LINES] = lines + draw.sample(lines, 40)
    return tables


def _random_activity(draw: random.Random) -> dict:
    entry_dates = [
        date(2016, 2, 29),
        date(2017, 12, 31),
        date(2018, 1, 1),
        date(2019, 6, 1),
        None,
    ]
    return {
        "entry_date": draw.choice(entry_dates),
        "entry_channel": draw.choice(_CHANNELS + _CHANNELS[:5]),
        "active_customer": draw.choice(
            [0.0, 1.0] * 8 + [2.0, 0.5, -1.5] + _NON_FINITE_VALUES
        ),
        "segment": draw.choice(_SEGMENTS),
    }


def _random_demographics(draw: random.Random) -> dict:
    salaries = [round(draw.uniform(20_000, 400_000), 3) for _ in range(8)]
    regions = [*map(float, range(1, 56)), 2.5, *[99.0, 8.0] * 9]
    return {
        "country_id": draw.choice(["ES"] * 30 + ["es", "ES ", "FR", None]),
        "region_code": draw.choice(regions + _NON_FINITE_VALUES),
        "gender": draw.choice(["F", "M", "f", "", None]),
        "age": draw.choice([-2, 20, 20, 20, 44, 45, 45, 45, 73, 123, None]),
        "deceased": draw.choice(["N"] * 30 + ["n", "Y", None]),
        "salary": draw.choice(salaries + [300_000.0, -25_000.0] + _NON_FINITE_VALUES),
    }


def _random_holdings(draw: random.Random) -> dict:
    values = [0] * draw.choice([6, 30]) + [1, 1, 1, 2, -1, None]
    return {flag: draw.choice(values) for flag in PRODUCT_FLAGS} | {"em_account_pp": 0}


def _random_sale(draw: random.Random, customer_ids: Sequence[int]) -> dict:
    margins = [round(draw.uniform(-50, 900), 2) for _ in range(12)]
    months = [1, 2, 3, 5, 6, 7, 8, 10, 12]
    return {
        "pk_sale": draw.randrange(500),
        "cid": draw.choice(
            [
                draw.choice(customer_ids),
                draw.choice(customer_ids),
                POOLED_ACCOUNT_ID,
                404,
            ]
        ),
        "month_sale": date(2018, draw.choice(months), draw.choice([1, 1, 28])),
        "product_id": draw.choice([*_CATALOG, 1364, 9999]),
        "net_margin": draw.choice(margins + [0.0, 2.5] + _NON_FINITE_VALUES),
    }


_EDGE_CASE_FIELDS = [
    "",
    "NA",
    '"NaN"',
    "nan",
    " 1",
    "+7",
    "1.0",
    "1.00",
    "1e3",
    ".5",
    "5.",
    "1e999",
]
_EDGE_CASE_FIELDS += [
    "1d",
    "2147483648",
    "9" * 20,
    "2019-02-30",
    "2019-2-3",
    "0000-01-01",
]
_EDGE_CASE_FIELDS += ["1\n", "\N{ARABIC-INDIC DIGIT THREE}"]
_EDGE_CASE_FIELDS += ['"1"', '"open', 'in"side', '"a"b', "1,5", '"a,""b"""']


def _make_export_lines(
    draw: random.Random, table: TableSpec, rows: Sequence[dict]
) -> list[dict]:
    def format_csv_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    lines = []
    for index, row in enumerate(rows):
        fields = [
            str(index),
            *(format_csv_field(row[column]) for column in table.data_columns),
        ]
        if draw.random() < 0.4:
            fields[draw.randrange(len(fields))] = draw.choice(_EDGE_CASE_FIELDS)
        text = draw.choice(
            [",".join(fields)] * 20 + ["", None, ",".join(fields[1:]), '"x' * 3000]
        )
        file_name = f"{table.name}_{index % 2}.csv"
        lines.append(
            {
                "file_name": file_name,
                "line_no": index // 2 + 1,
                "feed": table.name,
                "line_text": text,
            }
        )
    return lines
