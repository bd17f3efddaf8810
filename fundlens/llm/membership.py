"""A bit table of hash keys, to keep rows without a match out of a join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

BITS_PER_KEY = 16
SLICE_BITS = 1 << 20
MAX_BITS = 1 << 29  # 64 MB; with more keys the table rules out fewer rows, and the join still decides


def possible_members(keys: DataFrame) -> Callable[[Column], Column]:
    """A condition on 64-bit hashes that is false only for those surely not in the one column of `keys`."""
    keys = cut_lineage(keys.toDF("key"))
    size = min(MAX_BITS, max(SLICE_BITS, 1 << (BITS_PER_KEY * keys.count()).bit_length()))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(SLICE_BITS, np.uint8)
        held[group["bit"].to_numpy() % SLICE_BITS] = 1
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "bits": [np.packbits(held).tobytes()]})

    bit = F.col("key").bitwiseAND(F.lit(size - 1))
    slices = keys.select(bit.alias("bit")).distinct().withColumn("slice", F.shiftright("bit", SLICE_BITS.bit_length() - 1))
    table = np.zeros((size // SLICE_BITS, SLICE_BITS // 8), np.uint8)
    # at most MAX_BITS in one job; an iterator would start a job for every partition
    for row in slices.groupBy("slice").applyInPandas(fill, "slice long, bits binary").collect():
        table[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    sent = keys.sparkSession.sparkContext.broadcast(table.ravel())

    @F.pandas_udf("boolean")
    def held(values: pd.Series) -> pd.Series:
        bits = values.to_numpy(np.int64) & (size - 1)
        return pd.Series((sent.value[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1 == 1)

    return held
