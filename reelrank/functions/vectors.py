"""Arithmetic on ``array<double>`` values, which are given by column name or as a ``literal``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Short sums are unrolled because higher-order functions don't support code generation.
# Unrolling long sums would make the generated methods too large for the JVM to compile.
_MAX_UNROLLED_RANK = 16


def vector_literal(vector: Iterable[float]) -> str:
    """Return a full-precision SQL array literal for use with the functions in this module."""
    return f"array({', '.join(f'{float(element)!r}D' for element in vector)})"


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product, summed left to right."""
    return _sum_over_elements("{0} * {1}", left, right, rank)


def multiply_by_matrix(vector: str, columns: Iterable[Iterable[float]]) -> Column:
    """Multiply a vector by a constant matrix given in column-major order."""
    elements = (
        " + ".join(f"{vector}[{i}] * {float(x)!r}D" for i, x in enumerate(column))
        for column in columns
    )
    return expr(f"array({', '.join(elements)})")


def squared_distance(left: str, right: str, rank: int) -> Column:
    """Return the squared Euclidean distance."""
    return _sum_over_elements("({0} - {1}) * ({0} - {1})", left, right, rank)


def squared_norm(vector: str) -> Column:
    """Return the squared L2 norm of a vector of any length."""
    return expr(f"aggregate({vector}, 0D, (total, x) -> total + x * x)")


def is_finite(vector: str) -> Column:
    """Check that no element is infinite or NaN. Relies on Spark ordering NaN above all numbers."""
    return expr(
        f"array_min({vector}) > double('-inf') AND array_max({vector}) < double('inf')"
    )


def is_zero(vector: str) -> Column:
    """Check that all elements are zero."""
    return expr(f"array_min({vector}) = 0 AND array_max({vector}) = 0")


def _sum_over_elements(term_template: str, left: str, right: str, rank: int) -> Column:
    if rank <= _MAX_UNROLLED_RANK:
        return expr(
            " + ".join(
                term_template.format(f"{left}[{i}]", f"{right}[{i}]")
                for i in range(rank)
            )
        )
    terms = f"zip_with({left}, {right}, (x, y) -> {term_template.format('x', 'y')})"
    return expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
