"""Calendar attributes of posting dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_attributes(date_column: Column | str) -> dict[str, Column]:
    """Return the full English month name, year and full English weekday name of a date."""
    return {
        "month_name": F.date_format(date_column, "MMMM"),
        "year_number": F.year(date_column),
        "day_of_week": F.date_format(date_column, "EEEE"),
    }


def month_start(date_column: Column) -> Column:
    """Truncate a date or timezone-naive timestamp to the first day of its month."""
    return F.trunc(date_column.cast("date"), "month")
