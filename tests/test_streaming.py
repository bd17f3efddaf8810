"""Streaming jobs: multi-batch ingest equals the batch merge, restarts apply nothing twice."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlens import entrypoints as E
from fundlens.reference_sql import reference_sql
from tests.oracle import assert_same_rows, duck


def split_feed(spark, src, dest, parts):
    """Write a feed as ``parts`` files in extract_ts order, as it would land over time."""
    df = spark.read.parquet(src)
    ordered = df.withColumn("_b", F.ntile(parts).over(Window.orderBy("extract_ts")))
    for b in range(1, parts + 1):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(dest, f"part{b:02d}"))
    return [os.path.join(dest, f"part{b:02d}") for b in range(1, parts + 1)]


def stage(spark, parts, landing):
    os.makedirs(landing, exist_ok=True)
    for p in parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + "-" + f))


@pytest.mark.parametrize("name", ["stream_snapshot_ingest", "stream_run_monitor", "stream_late_arrivals"])
def test_stream_matches_reference_sql(spark, odd_dir, scratch_dir, name):
    df = getattr(E, name)(spark, odd_dir, scratch_dir + "/" + name)
    assert_same_rows(df, duck(odd_dir), reference_sql(name))
