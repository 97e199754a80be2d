"""Null-safe, deterministic arithmetic with exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName, to_column

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

_COARSE_SCALE = float(2**16)
_FINE_SCALE = float(2**30)
_FLOAT_TOLERANCE = 1e-8


def count_or_zero(count: ColumnOrName) -> Column:
    """Cast a count to long to avoid overflow on addition, replacing null with 0."""
    return F.coalesce(to_column(count).cast("long"), F.lit(0))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    denominator = to_column(denominator)
    return F.when(denominator > 0, to_column(numerator) / denominator)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Divide two integers and round half away from zero to `decimals` places.

    Like `safe_divide`, returns null unless the denominator is positive. Uses integer arithmetic
    because floating-point error can round exact ties such as 2300 / 160 the wrong way.
    """
    dividend = to_column(numerator).cast("long") * (2 * 10**decimals)
    divisor = to_column(denominator).cast("long")
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return F.when(
        divisor > 0,
        integer_divide(dividend + rounding_offset, divisor * 2) / 10**decimals,
    )


def round_half_away(value: Column, decimals: int) -> Column:
    """Round a double half away from zero, treating values within float tolerance of a tie as ties."""
    magnitude = F.floor(F.abs(value) * 10**decimals + (0.5 + _FLOAT_TOLERANCE))
    return F.when(value < 0, -magnitude).otherwise(magnitude) / 10**decimals


def stable_sum(value: ColumnOrName) -> Column:
    """Sum doubles so that, in practice, the result does not depend on row order.

    Each value is split into a multiple of 2^-16, which sums exactly, and a remainder whose rounding
    errors fall below the result's precision. The same rows therefore give the same sum, which
    tie-breaking, quartile boundaries and reproducible clustering rely on.
    """
    return combine_stable_parts(*map(F.sum, split_stable_parts(value)))


def split_stable_parts(value: ColumnOrName) -> tuple[Column, Column]:
    """Split a value into the coarse part and remainder that `stable_sum` sums separately."""
    value = to_column(value)
    coarse = F.rint(value * _COARSE_SCALE) * (1 / _COARSE_SCALE)
    return coarse, value - coarse


def combine_stable_parts(coarse: ColumnOrName, remainder: ColumnOrName) -> Column:
    """Combine the sums of the parts from `split_stable_parts` into a `stable_sum` result."""
    return to_column(coarse) + F.nanvl(remainder, F.lit(0.0))


def quantize_for_exact_sum(value: Column) -> Column:
    """Round a double to the nearest multiple of 2^-30, with an error below 1e-9.

    Quantized values sum exactly, and so in any order, for totals into the millions. This is
    cheaper than `stable_sum` when each value contributes to hundreds of sums.
    """
    return F.rint(value * _FINE_SCALE) * (1 / _FINE_SCALE)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign as a long; return null for anything else."""
    text = to_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double; return null for anything else (`n/a`, `NaN`, `1f`)."""
    text = to_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
