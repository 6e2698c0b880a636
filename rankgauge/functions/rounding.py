"""Rounding helpers for deterministic comparisons and report output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIXED_POINT_SCALE = 1e12


def to_fixed_point(value: Column) -> Column:
    """Convert a value to a fixed-point integer in units of 10^-12."""
    return F.rint(value * FIXED_POINT_SCALE).cast("long")


def round_float_noise(value: Column) -> Column:
    """Round to 12 decimals to remove floating-point noise.

    A sum of doubles depends on summation order, and therefore on partitioning. Rounding before
    ranking or comparing values preserves true ties.
    """
    return to_fixed_point(value) / FIXED_POINT_SCALE


def round_to_two_decimals(value: Column) -> Column:
    """Round half to even at 2 decimals, first removing floating-point noise so ties are exact."""
    return F.bround(F.bround(value, 9), 2)


def round_columns(df: DataFrame, *columns: str, decimals: int = 6) -> DataFrame:
    """Round the given columns half to even, as displayed in reports."""
    return df.withColumns({name: F.bround(name, decimals) for name in columns})


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if either operand is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
