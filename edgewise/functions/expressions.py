"""Helpers for expressions passed as either a Column or a SQL string."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str

INFINITY = float("inf")


def as_column(expression: Expression) -> Column:
    """Parse a SQL string into a Column, or return an existing Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def as_columns(expressions: Mapping[str, Expression]) -> dict[str, Column]:
    """Apply `as_column` to each value of a mapping."""
    return {name: as_column(expression) for name, expression in expressions.items()}


def aliased_columns(**expressions: Expression) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select`` and ``agg``."""
    return [
        as_column(expression).alias(name) for name, expression in expressions.items()
    ]


def is_finite(number: Expression) -> Column:
    """Check that a number is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(as_column(number)) < INFINITY


def stack(*rows: Mapping[str, Expression]) -> Column:
    """Explode each input row into one row per mapping. All mappings must have the same keys.

    Unlike a union of projections, this scans the input only once.
    """
    return F.inline(F.array(*(F.struct(*aliased_columns(**row)) for row in rows)))


def deterministic_sum(expression: str) -> str:
    """Build SQL for a fixed-point sum (nine decimal places) that is independent of row order."""
    return f"sum(bigint(({expression}) * 1e9 + 0.5D)) / 1e9"
