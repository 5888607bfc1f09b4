"""Monetary sums that do not depend on the order in which values are added or subtracted.

Amounts are doubles, which accumulate rounding errors, so they are summed as decimals. Amounts that
overflow the decimal type are summed separately so that the smaller ones do not lose precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when, zeroifnull


def decimal_component(amount: Column) -> Column:
    return amount.try_cast("decimal(28,10)")


def overflow_component(amount: Column) -> Column:
    return when(decimal_component(amount).isNull(), amount)


def combine_sums(decimal_sum: Column | str, overflow_sum: Column | str) -> Column:
    """Add the decimal and overflow sums as a double, returning 0 if there were no values."""
    return zeroifnull(decimal_sum).cast("double") + zeroifnull(overflow_sum)


def money_sum(amount: Column) -> Column:
    return combine_sums(
        F.sum(decimal_component(amount)), F.sum(overflow_component(amount))
    )
