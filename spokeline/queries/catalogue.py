"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokeline.queries import (
    assets,
    feeds,
    loads,
    marts,
    network,
    quality,
    service,
    streams,
    territory,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        feeds,
        assets,
        marts,
        loads,
        quality,
        streams,
        service,
        network,
        territory,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
