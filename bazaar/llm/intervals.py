"""Hand out numbered rows by a plan of intervals that fits in one small array."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def hand_out(df: DataFrame, number: str, ends: np.ndarray, columns: dict[str, np.ndarray], step: str | None = None) -> DataFrame:
    """Add ``columns`` from the interval that holds each row's ``number``.

    Interval i goes from ``ends[i - 1]`` (0 for the first) up to ``ends[i]``,
    exclusive. The column named by ``step`` grows by one with each number inside
    an interval. The plan travels with the tasks: its callers bound its length.
    """
    starts = np.r_[0, ends[:-1]] if len(ends) else ends

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(number).to_numpy()
            at = np.searchsorted(ends, numbers, side="right")
            for name, values in columns.items():
                batch = batch.append_column(name, pa.array(values[at] + (numbers - starts[at] if name == step else 0), pa.int64()))
            yield batch

    schema = reduce(lambda s, name: s.add(name, "long"), columns, StructType(list(df.schema)))
    return df.mapInArrow(run, schema)
