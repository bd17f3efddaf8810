"""Joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_join(many: DataFrame, one: DataFrame, key: str, spread_by: Column, salts: int = 256,
                how: str = "inner") -> DataFrame:
    """Join `many` to `one` (unique by `key`), dealing the rows of each key out over up to `salts` parts.

    A row of `one` is repeated only for the parts that its key really has in
    `many`, so rare keys cost nothing extra. `many` is read twice: keep it materialised.
    """
    many = many.withColumn("_salt", F.pmod(spread_by, F.lit(salts)).cast("int"))
    parts = many.select(key, "_salt").distinct().join(one, key)
    return many.join(parts, [key, "_salt"], how).drop("_salt")
