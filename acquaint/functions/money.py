"""Monetary expressions that use decimals so that sums are exact regardless of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

ORDER_VALUE_TYPE = "decimal(28,2)"
REVENUE_TYPE = "decimal(22,2)"


def round_to_cents(price_col: str) -> Column:
    """Round a floating-point price to cents, using HALF_UP on its decimal string representation.

    Prices that are null, non-finite or overflow ``decimal(18,2)`` are treated as 0.
    """
    return coalesce(col(price_col).try_cast("decimal(18,2)"), lit(0))


def sum_order_value(value: Column | str) -> Column:
    return F.sum(value).cast(ORDER_VALUE_TYPE)


def sum_revenue(amount: Column | str) -> Column:
    """Sum payment amounts, including negative amounts and treating nulls as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(REVENUE_TYPE)
