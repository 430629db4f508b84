"""Deterministic sums of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

_MICROS_PER_UNIT = 1e6


def total(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum amounts per group, or `over` a window. Return a double, or null if there are no amounts.

    Summing fractional doubles depends on row order, but summing whole numbers is exact up to 9e15.
    Each amount is therefore split into whole units and micros, which is much faster than high-precision decimals.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    units = rint(amount)
    micros = amount * _MICROS_PER_UNIT
    # Remove floating-point error introduced by scaling. Amounts with sub-micro precision keep their fraction.
    micros = when(rint(micros) / _MICROS_PER_UNIT == amount, rint(micros)).otherwise(
        micros
    )
    sums = F.sum(units), F.sum(micros - units * _MICROS_PER_UNIT)
    total_units, total_micros = (
        value if over is None else value.over(over) for value in sums
    )
    return (total_units * _MICROS_PER_UNIT + total_micros) / _MICROS_PER_UNIT
