"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["deposit_snapshots", "loan_snapshots", "funding_lines", "funding_line_changes", "run_log", "deposit_ledger",
          "loan_ledger"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql, ordered=False):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
        got, want = sorted(got, key=key), sorted(want, key=key)
    got_n, want_n = Counter(got), Counter(want)
    missing = list((want_n - got_n).elements())
    extra = list((got_n - want_n).elements())
    assert len(got) == len(want) and not missing and not extra, (
        f"rows: spark {len(got)} duckdb {len(want)}; missing {missing[:5]}; extra {extra[:5]}")
    if ordered:
        assert got == want


def counting_rows(frame):
    """The same frame, and an accumulator of the rows that were worked out for it, passes over them added up."""
    passed = frame.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    return frame.mapInArrow(count, frame.schema), passed
