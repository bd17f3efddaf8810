"""Physical plan checks: filters reach the scan, no Python in the hot path, no pair explosions."""

import contextlib
import io
from datetime import date

from fundlens import entrypoints as E
from fundlens.context import FundingData
from fundlens.operators import summary
from tests.oracle import spark_rows


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_daily_summary_plan(spark, sf_small):
    data = FundingData(spark, sf_small)
    text = plan_text(summary.daily_funding_summary(data.clean, data.catalog, date(2023, 12, 15)))
    pushed = [l for l in text.splitlines() if "PushedFilters" in l]
    assert pushed and all("GreaterThanOrEqual(process_dt,2023-12-01)" in l for l in pushed)
    assert all("LessThanOrEqual(process_dt,2023-12-15)" in l for l in pushed)
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    # the partials are built once and shared by every branch of the plan
    assert "InMemoryRelation" in text


def test_reports_read_only_needed_columns(spark, sf_small):
    text = plan_text(E.run_history(spark, sf_small))
    read = [l for l in text.splitlines() if "ReadSchema" in l]
    assert read and "rec_created_dt" not in read[0]


def test_summary_does_not_depend_on_partitioning(spark, sf_small):
    data = FundingData(spark, sf_small)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(spark_rows(summary.funding_summary(data.clean, data.catalog).rows))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(spark_rows(summary.funding_summary(data.clean, data.catalog).rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and len(one) % 33 == 0
