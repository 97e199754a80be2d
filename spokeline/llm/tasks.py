"""Utilities for running NumPy code in Spark tasks with bounded memory."""

import ctypes
import re
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spokeline.llm.text import SLICE_BYTES, slices

MAX_CACHED_UNITS = 600_000
MAX_CACHED_UNIT_LENGTH = 64


def computed_columns(
    source: Column | str,
    schema: str,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    slice_size: int = SLICE_BYTES,
) -> dict[str, Column]:
    """Return the columns of `schema`, computed by applying `compute` to slices of `source`.

    Only `source` is sent to the Python worker, once for all output columns. Slicing keeps the
    intermediate arrays small regardless of Spark's batch size.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            release_freed_memory()
            for chunk in slices(batch, slice_size):
                results = compute(chunk)
                columns = [
                    _as_arrow(results[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    struct_col = F.arrow_udf(compute_slices, struct_type)(source)
    return {name: struct_col[name] for name in struct_type.names}


def release_freed_memory() -> None:
    """Return unused allocator memory to the OS so it does not accumulate in reused workers."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _as_arrow(values: Any, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


class BroadcastModel:
    """A bounded-size model, broadcast once per executor and deserialized once per worker.

    Unlike a plain broadcast, the model's code is serialized with it, so executors do not need
    this package installed.
    """

    def __init__(self, spark: SparkSession, model: Any):
        self._parcel = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(model)}
        )

    @property
    def value(self) -> Any:
        payload = self._parcel.value
        if "model" not in payload:
            payload["model"] = cloudpickle.loads(payload.pop("packed"))
        return payload["model"]


class UnitCache:
    """A cache of tokenizer results for short text units, which are mostly words.

    Once full, it accepts no new entries. The frequent words are already cached by then.
    """

    def __init__(self, capacity: int = MAX_CACHED_UNITS):
        self._capacity = capacity
        self._known: dict[bytes, Any] = {}

    def look_up(
        self, units: pa.Array, compute: Callable[[list[str]], Sequence[Any]]
    ) -> tuple[list[Any], np.ndarray]:
        """Return one result per distinct unit, and each input unit's index into those results."""
        dict_encoded = units.dictionary_encode()
        keys = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, keys))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        computed = compute([keys[i].decode(errors="replace") for i in miss_indices])
        for i, result in zip(miss_indices, computed, strict=True):
            results[i] = result
            if (
                len(self._known) < self._capacity
                and len(keys[i]) <= MAX_CACHED_UNIT_LENGTH
            ):
                self._known[keys[i]] = result
        return results, dict_encoded.indices.to_numpy()


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or Hadoop URI to an Arrow file system and a path within it."""
    if not location.startswith("/"):
        location = re.sub("^s3[an]:", "s3:", location).replace(" ", "%20")
    return fs.FileSystem.from_uri(location)
