"""Fingerprints and surrogate keys, stable across runs and readable by other tools."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName, to_column

# Fingerprint input format. Must stay compatible with the existing history tables.
SEPARATOR = "|"
NULL_PLACEHOLDER = "None"


def md5_fingerprint(*values: ColumnOrName) -> Column:
    """Return the hex MD5 of the values as strings. Apply `format_plain_decimal` to doubles first."""
    strings = [
        F.coalesce(to_column(value).cast("string"), F.lit(NULL_PLACEHOLDER))
        for value in values
    ]
    return F.md5(F.concat_ws(SEPARATOR, *strings))


def surrogate_key(entity_id: ColumnOrName, ts: ColumnOrName) -> Column:
    """Build a string key from an entity ID and a timestamp. It is not hashed, so cannot collide."""
    return F.concat_ws(SEPARATOR, to_column(entity_id), F.unix_micros(ts))


def format_plain_decimal(value: ColumnOrName) -> Column:
    """Format a double as its shortest round-trip string, with a decimal point and no exponent."""
    value = to_column(value)
    text = value.cast("string")
    # The JVM's string is the shortest for up to 15 digits; beyond that it may have an extra digit.
    is_plain = ~text.contains("E") & (F.length(text) <= 16)
    sign = F.when(value < 0, "-").otherwise("")
    expanded = F.concat(
        sign, _expand_scientific_notation(_format_shortest_scientific(F.abs(value)))
    )
    return F.when(value.isNull() | is_plain, text).otherwise(expanded)


def _format_shortest_scientific(value: Column) -> Column:
    candidates = [F.format_string(f"%.{decimals}e", value) for decimals in (14, 15, 16)]
    return F.coalesce(
        *[F.when(text.try_cast("double") == value, text) for text in candidates]
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, r"\.|0*e.*", "")
    exponent = F.substring_index(scientific, "e", -1).try_cast("int")
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    fraction = F.coalesce(
        F.nullif(F.substr(digits, exponent + 2), F.lit("")), F.lit("0")
    )
    at_least_one = F.concat(
        F.rpad(digits, exponent + 1, F.lit("0")), F.lit("."), fraction
    )
    return F.when(exponent < 0, below_one).otherwise(at_least_one)
