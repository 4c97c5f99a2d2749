"""Column expressions over the product flags in the holdings table."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronscope.functions.numeric import as_column
from patronscope.sources.schemas import PRODUCT_FLAGS

SINGLE_PRODUCT = "Single Product"
MULTIPLE_PRODUCTS = "Multiple Products"


def holding_count(flags: Sequence[str] = PRODUCT_FLAGS) -> Column:
    """Count the flags equal to 1. Null and any other value mean the product is not held."""
    return F.expr(" + ".join(f"int(`{flag}` <=> 1)" for flag in flags))


def product_flags_except(*excluded_flags: str) -> list[str]:
    return [flag for flag in PRODUCT_FLAGS if flag not in excluded_flags]


def is_held(flag: str) -> Column:
    """Return 1 if the flag equals 1, otherwise 0."""
    return holding_count([flag])


def holding_category(
    product_count: Column | str, zero_label: str = MULTIPLE_PRODUCTS
) -> Column:
    """Classify customers as single- or multi-product. Zero products maps to multi by default."""
    product_count = as_column(product_count)
    return (
        F.when(product_count == 1, SINGLE_PRODUCT)
        .when(product_count == 0, zero_label)
        .otherwise(MULTIPLE_PRODUCTS)
    )
