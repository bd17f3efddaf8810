"""Defaults for omitted feed columns, date spines and report reconciliation."""

from datetime import date

from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.functions.calendar import calendar
from fundlens.operators.quality import reconcile_report
from fundlens.sources import feeds


def test_omitted_columns_get_defaults_but_explicit_nulls_stay(spark, scratch_dir):
    cols = ["process_dt", "account_id", "customer_id", "balance", "day_past_due", "extract_ts"]
    # made-up loan rows with an explicit NULL day_past_due in the second row
    rows = spark.createDataFrame([(date(2023, 1, 1), 1, 9, 100, 3, None), (date(2023, 1, 1), 2, 9, 5, None, None)],
                                 "process_dt date, account_id bigint, customer_id bigint, balance bigint, "
                                 "day_past_due int, extract_ts timestamp_ntz")
    rows.write.option("header", True).csv(scratch_dir + "/feed")
    df = feeds.read_feed(spark, scratch_dir + "/feed", schemas.LOAN_BOOK, fmt="csv", columns=cols)
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schemas.LOAN_FEED]
    got = {r["account_id"]: (r["funding_id"], r["day_past_due"]) for r in df.collect()}
    assert got == {1: (-1, 3), 2: (-1, None)}
    no_dpd = feeds.read_feed(spark, scratch_dir + "/feed", schemas.LOAN_BOOK, fmt="csv",
                             columns=cols).drop("day_past_due")
    assert feeds.apply_defaults(no_dpd, schemas.LOAN_BOOK).where(F.col("day_past_due") == 0).count() == 2


def test_calendar_is_inclusive(spark):
    days = [r[0] for r in calendar(spark, date(2023, 2, 27), date(2023, 3, 2)).collect()]
    assert days == [date(2023, 2, 27), date(2023, 2, 28), date(2023, 3, 1), date(2023, 3, 2)]


def test_reconcile_report_lists_every_difference(spark):
    a = spark.createDataFrame([("DP", 10, 1.0), ("LN", 5, 2.0), ("X", 1, 1.0)], "code string, balance bigint, rate double")
    e = spark.createDataFrame([("DP", 10, 1.0), ("LN", 6, 2.004), ("Y", 1, 1.0)], "code string, balance bigint, rate double")
    got = {(r["code"], r["measure"]) for r in reconcile_report(a, e, ["code"], ["balance", "rate"], 0.01).collect()}
    assert got == {("LN", "balance"), ("X", "balance"), ("X", "rate"), ("Y", "balance"), ("Y", "rate")}
