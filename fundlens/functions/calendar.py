"""Date spines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive, one row each, in column ``date``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
