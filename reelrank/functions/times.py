"""Date and time expressions. Timestamps are timezone-naive UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    find_in_set,
    lit,
    timestamp_add,
    to_date,
    trunc,
    when,
)

# Month abbreviations used in the catalogue.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def start_of_day(day: date) -> Column:
    """Return the start of the day as a literal, so filters on it can be pushed down to Parquet scans."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp_col), "month")


def parse_unix_seconds(text: Column) -> Column:
    """Parse one to ten ASCII digits as a Unix timestamp; null for anything else, such as epoch milliseconds."""
    seconds = when(text.rlike(r"\A[0-9]{1,10}\z"), text.try_cast("bigint"))
    return timestamp_add("SECOND", seconds, start_of_day(date(1970, 1, 1)))


def parse_release_date(text: Column) -> Column:
    """Parse a valid date formatted exactly like ``07-Mar-1999``; null otherwise."""
    pattern = rf"\A[0-9]{{2}}-(?:{'|'.join(MONTHS)})-(?!0000)[0-9]{{4}}\z"
    month = find_in_set(text.substr(4, 3), lit(",".join(MONTHS))).cast("string")
    year_month_day = concat_ws("-", text.substr(8, 4), month, text.substr(1, 2))
    return when(text.rlike(pattern), year_month_day.try_cast("date"))
