"""Date expressions for customer features."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronscope.functions.numeric import as_column

# Customers who first joined on or after this date are 'New'.
NEW_CUSTOMER_START_DATE = date(2018, 1, 1)


def date_key(column: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.date_format(column, "yyyyMMdd").cast("int")


def tenure_days(snapshot_date: Column | str, entry_date: Column | str) -> Column:
    """Return the days from entry date to snapshot date; negative if the entry date is later."""
    return F.datediff(snapshot_date, entry_date)


def seniority(
    first_entry_date: Column | str, new_from: date = NEW_CUSTOMER_START_DATE
) -> Column:
    """Classify a customer as 'New' or 'Old' by earliest entry date; 'Old' if the date is null."""
    return F.when(as_column(first_entry_date) >= new_from, "New").otherwise("Old")
