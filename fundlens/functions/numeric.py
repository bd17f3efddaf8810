"""Exact decimal arithmetic for report measures.

Spark rewrites ``avg`` over decimals to run in double precision, which can
be off by one in the last place; the report rounds half away from zero on
the exact quotient instead, so means are built as ``sum / count`` on
decimals and rounded with ``round`` (never ``bround``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.schemas import SUMMARY_RATE, WIDE_AMOUNT


def exact_mean(total: Column, count: Column, places: int, out_type=SUMMARY_RATE) -> Column:
    """``round(total / count, places)`` half-up on decimals; NULL when count is 0."""
    quotient = F.try_divide(total, count.cast("decimal(20,0)"))
    return F.round(quotient, places).cast(out_type)


def wide_sum(col: str | Column) -> Column:
    """Sum of a bigint column in decimal(38,0), immune to overflow."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(WIDE_AMOUNT))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end`` (0.9 s to 1.1 s is 1)."""
    return (F.unix_seconds(F.date_trunc("second", end).cast("timestamp"))
            - F.unix_seconds(F.date_trunc("second", start).cast("timestamp")))
