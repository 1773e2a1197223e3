"""Numeric station measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_full(bikes: Column, total_docks: Column) -> Column:
    """Bikes as a percentage of capacity, computed in single precision.

    The quotient and the product by 100 are IEEE float32, then
    ``floor(x + 0.5)``: 21 of 40 gives 52 and 23 of 40 gives 58, where a
    double-precision ``round`` would give 53 and 57.  Not clamped, so bikes
    above capacity exceed 100.  Zero capacity gives 0 for 0 bikes and null
    otherwise.
    """
    quotient = (bikes.cast("float") / total_docks.cast("float")).cast("float")
    scaled = (quotient * F.lit(100.0).cast("float")).cast("double")
    pct = F.floor(scaled + F.lit(0.5)).try_cast("int")
    return (
        F.when(total_docks == 0, F.when(bikes == 0, F.lit(0)))
        .otherwise(pct)
        .cast("int")
    )
