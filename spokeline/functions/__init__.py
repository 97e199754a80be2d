"""Column expressions: calendar, numbers, keys, indicators, labels and geometry."""

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value
