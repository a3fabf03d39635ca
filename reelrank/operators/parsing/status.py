"""The ``status`` column, in which an operator records why a row was rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reelrank.errors import BadInputError

OK = "ok"


def is_ok() -> Column:
    """Return a predicate matching rows whose status is ``ok``."""
    return col("status") == OK


def require_status(df: DataFrame, record_type: str, expected: str = OK) -> None:
    """Enforce strict mode: raise ``BadInputError`` with a sample row if any ``status`` differs from ``expected``."""
    invalid_row = df.filter(col("status") != expected).first()
    if invalid_row:
        raise BadInputError(
            f"bad {record_type} ({invalid_row.status}): {invalid_row.asDict(recursive=True)}"
        )
