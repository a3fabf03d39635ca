"""Column expressions for parsing, comparing and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Spark's casts accept more than the file formats do (surrounding whitespace, 'NaN', hex floats), so
# validate with a regex first. Possessive quantifiers keep matching linear on very long fields.
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TYPE_SUFFIX = "[dDfF]?"

# Derived scores are compared to nine decimal places, so that summation order can't break a tie.
COMPARISON_SCALE = 1e9


def parse_integer(text: Column, range_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as a bigint; null if malformed or if it overflows ``range_type``."""
    return when(text.rlike(rf"\A{_INTEGER}\z"), text.try_cast(range_type)).cast(
        "bigint"
    )


def parse_decimal(text: Column, type_suffix: bool = False) -> Column:
    """Parse a finite decimal number as a double, allowing surrounding spaces; null if invalid.

    With ``type_suffix`` the number may end in d, D, f or F, as in ``3d``.
    """
    pattern = rf"\A *+{_DECIMAL}{_TYPE_SUFFIX if type_suffix else ''} *+\z"
    value = text.try_cast("double")
    return when(text.rlike(pattern) & (F.abs(value) < float("inf")), value)


def score_sort_key(score: Column | str) -> Column:
    """Return a sort key that compares scores rounded to nine decimal places."""
    return rint(_as_column(score) * COMPARISON_SCALE)


def hash_fraction(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / 2**53


def format_score(score: Column | str) -> Column:
    """Format a score to three decimal places, rounding half away from zero and avoiding negative zero."""
    value = _as_column(score)
    return coalesce(
        value.try_cast("decimal(38, 3)").cast("string"), format_string("%.3f", value)
    )


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
