"""String templating for columns."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit


def format_template(template: str, **values: Column) -> Column:
    """``str.format`` for columns: ``{name}`` resolves to ``values[name]``, falling back to the column of that name."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if field_name:
            parts.append(values.get(field_name, col(field_name)).cast("string"))
    return concat(*parts)
