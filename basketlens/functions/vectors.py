"""Column expressions on short dense vectors stored as ``array<double>``.

Expressions are unrolled over the known width, which keeps them inside whole-stage code generation and
allows partial aggregation before the shuffle; higher-order array functions would be interpreted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_repeat, expr, lit


def elementwise(template: str, width: int) -> Column:
    """Build a vector by substituting each index for ``{i}`` in the SQL ``template``."""
    elements = ", ".join(template.format(i=i) for i in range(width))
    return expr(f"cast(array({elements}) as array<double>)")


def dot(left_col: str, right_col: str, width: int) -> Column:
    """Return the dot product of two vector columns."""
    return expr(
        " + ".join(
            ["0D", *(f"{left_col}[{i}] * {right_col}[{i}]" for i in range(width))]
        )
    )


def weighted_sum(vector_col: str, weight_col: str, width: int) -> Column:
    """Aggregate a group's vectors into their weighted sum."""
    return elementwise(f"sum({weight_col} * {vector_col}[{{i}}])", width)


def zeros(width: int) -> Column:
    """Return a zero vector of length ``width``."""
    return array_repeat(lit(0.0), width)
