"""Parsing and encoding of multi-label strings, such as `(2:Résidentiel, Annexe)`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.functions import ColumnOrName, to_column

UNKNOWN_LABEL = "unknown"

_LIST_WRAPPER_PATTERN = r"\A\([0-9]+:|\)+\z"
_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def parse_labels(text: ColumnOrName) -> Column:
    """Parse a multi-label string into an array of distinct labels. Null becomes `["unknown"]`."""
    parts = F.split(F.regexp_replace(text, _LIST_WRAPPER_PATTERN, ""), ",")
    labels = F.array_distinct(
        F.transform(parts, lambda part: F.regexp_replace(part, _TRIM_PATTERN, ""))
    )
    return F.coalesce(labels, F.array(F.lit(UNKNOWN_LABEL)))


def multi_hot_weight(labels: ColumnOrName, label: str, weight: ColumnOrName) -> Column:
    """Return one multi-hot column: the full `weight` if `labels` contains `label`, else 0."""
    return F.when(F.array_contains(labels, label), to_column(weight)).otherwise(0.0)
