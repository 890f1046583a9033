"""Column expressions on purchase lines."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, log2, when


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < math.inf, value)


def line_amount(
    quantity_col: str = "quantity", unit_price_col: str = "unit_price"
) -> Column:
    """Return quantity times unit price, or null if the result is not finite."""
    return finite_or_null(col(quantity_col) * col(unit_price_col))


def purchase_strength(amount: Column) -> Column:
    """Return ``log2(1 + amount)``, or null if undefined. Log scaling keeps large orders from dominating."""
    return when(amount > -1, log2(1 + amount))


def quantity_strength(quantity_col: str = "quantity") -> Column:
    """Return ``ln(quantity)``, a price-independent purchase strength."""
    return log(quantity_col)
