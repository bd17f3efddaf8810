"""Python functions over texts that hold few rows at a time, whatever the size of Spark's Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 500


def small_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """The rows of all batches in frames of at most ROWS rows, each made when it is asked for."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS).to_pandas()


def map_in_small_frames(rows: DataFrame, function: Callable[[Iterable[pd.DataFrame]], Iterable[pd.DataFrame]],
                        schema: pa.Schema) -> DataFrame:
    """Like mapInPandas, but only a few texts at a time become Python strings."""
    names = {pa.int64(): "long", pa.int32(): "int", pa.list_(pa.int64()): "array<long>"}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in function(small_frames(batches)):
            yield pa.RecordBatch.from_pandas(frame, schema=schema, preserve_index=False)

    return rows.mapInArrow(run, ", ".join(f"{field.name} {names[field.type]}" for field in schema))
