"""Input table schemas. Non-nullable columns are required in every delivered row."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Product flag columns of the holdings table. Order and spelling match the source data.
PRODUCT_FLAGS = (
    "short_term_deposit",
    "loans",
    "mortgage",
    "funds",
    "securities",
    "long_term_deposit",
    "em_account_pp",
    "credit_card",
    "payroll",
    "pension_plan",
    "payroll_account",
    "emc_account",
    "debit_card",
    "em_account_p",
    "em_acount",
)

# Customer-month key of the snapshot tables. It should be unique, but duplicates can occur.
SNAPSHOT_KEY = ["pk_cid", "pk_partition"]


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema. The name also identifies its file or directory and its feed."""

    name: str
    schema: StructType = field(compare=False)

    @property
    def data_columns(self) -> list[str]:
        """All column names except ``row_no``, the export's row index."""
        return [name for name in self.schema.names if name != "row_no"]


def _make_table_spec(
    name: str, required: dict[str, DataType], optional: dict[str, DataType]
) -> TableSpec:
    fields = [
        StructField(column, data_type, nullable=column in optional)
        for column, data_type in {**required, **optional}.items()
    ]
    return TableSpec(name, StructType(fields))


_SNAPSHOT_COLUMNS = {
    "row_no": LongType(),
    "pk_cid": LongType(),
    "pk_partition": DateType(),
}

ACTIVITY = _make_table_spec(
    "customer_activity",
    required=_SNAPSHOT_COLUMNS,
    optional={
        "entry_date": DateType(),
        "entry_channel": StringType(),
        "active_customer": DoubleType(),
        "segment": StringType(),
    },
)
DEMOGRAPHICS = _make_table_spec(
    "customer_demographics",
    required=_SNAPSHOT_COLUMNS,
    optional={
        "country_id": StringType(),
        "region_code": DoubleType(),
        "gender": StringType(),
        "age": IntegerType(),
        "deceased": StringType(),
        "salary": DoubleType(),
    },
)
HOLDINGS = _make_table_spec(
    "customer_products",
    required=_SNAPSHOT_COLUMNS,
    optional={flag: IntegerType() for flag in PRODUCT_FLAGS},
)
CATALOG = _make_table_spec(
    "product_catalog",
    required={"pk_product_id": LongType(), "product_desc": StringType()},
    optional={},
)
SALES = _make_table_spec(
    "product_sales",
    required={
        "row_no": LongType(),
        "pk_sale": LongType(),
        "cid": LongType(),
        "month_sale": DateType(),
        "product_id": LongType(),
    },
    optional={"net_margin": DoubleType()},
)
EXPORT_LINES = _make_table_spec(
    "export_lines",
    required={"file_name": StringType(), "line_no": LongType(), "feed": StringType()},
    optional={"line_text": StringType()},
)

INPUT_TABLES = (ACTIVITY, DEMOGRAPHICS, HOLDINGS, CATALOG, SALES)
