"""Service indicators derived from station bike and dock counts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName, to_column
from spokeline.functions.numbers import is_true, safe_divide, rounded_ratio

CRITICAL_PERCENT = 10


def is_critical(
    count: ColumnOrName,
    capacity: ColumnOrName = "capacity",
    percent: int = CRITICAL_PERCENT,
) -> Column:
    """Check whether a count is strictly below `percent` of capacity; false if either is null."""
    return is_true(
        to_column(count).cast("long") * 100 < to_column(capacity).cast("long") * percent
    )


def availability_rate(
    count: ColumnOrName, capacity: ColumnOrName = "capacity"
) -> Column:
    """Return a count as a percentage of capacity, to two decimals and uncapped.

    The rate is 0 if the capacity is null or not positive.
    """
    percent = rounded_ratio(to_column(count).cast("long") * 100, capacity, 2)
    return F.when(to_column(capacity) > 0, percent).otherwise(0.0)


def is_fully_operational() -> Column:
    """Check whether a station is installed, renting and accepting returns."""
    return is_true(
        (F.col("is_installed") == 1)
        & (F.col("is_renting") == 1)
        & (F.col("is_returning") == 1)
    )


def can_rent(min_bikes: int = 1) -> Column:
    """Check whether a station is renting and has at least `min_bikes` bikes available."""
    return is_true(
        (F.col("num_bikes_available") >= min_bikes) & (F.col("is_renting") == 1)
    )


def population_per_dock(
    population: ColumnOrName, capacity: ColumnOrName = "capacity"
) -> Column:
    """Return the rounded population per dock, or null unless both inputs are positive."""
    return F.when(to_column(population) > 0, F.round(safe_divide(population, capacity)))


def bucket_label(
    value: ColumnOrName, upper_bounds: Sequence[float | None], labels: Sequence[str]
) -> Column:
    """Return the label of the first bucket whose upper bound is at least the value.

    Nulls and values above every bound get the last label.
    """
    value = to_column(value)
    matches = [
        F.when(value <= bound, label)
        for bound, label in zip(upper_bounds, labels)
        if bound is not None
    ]
    return F.coalesce(*matches, F.lit(labels[-1]))
