"""Ledger comparison and reports on the time between snapshots, against DuckDB and on hand-made rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlens import entrypoints as E
from fundlens import schemas
from fundlens.context import FundingData
from fundlens.operators import intervals, ledger
from fundlens.reference_sql import reference_sql
from tests.oracle import assert_same_rows, duck

NAMES = ["ledger_breaks", "reconcile_report_to_ledger", "accrued_interest_by_month", "skipped_account_balances",
         "month_end_balance_bridge", "maturing_deposit_outcomes", "published_run_lineage"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, odd_dir, name):
    assert_same_rows(getattr(E, name)(spark, odd_dir), duck(odd_dir), reference_sql(name))


@pytest.fixture(scope="module")
def data(spark, sf_small):
    return FundingData(spark, sf_small)


def clean(spark, *rows):
    """Made-up clean deposit rows from (date, account, balance, rate) and further columns by name."""
    base = dict(book="deposit", account_type="Business", customer_id=1, customer_type="Business", funding_id=-1,
                transfer_rate=Decimal("2.00"), extract_ts=datetime(2024, 1, 1))
    full = [base | dict(process_dt=d, account_id=a, balance=b, interest_rate=Decimal(r)) | more for d, a, b, r, more in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.SNAPSHOT_COLUMNS) for r in full], schemas.SNAPSHOT)


def test_a_gap_over_a_month_end_accrues_by_calendar_day(spark, data):
    rows = clean(spark, (date(2023, 1, 30), 1, 36500, "1.00", {}), (date(2023, 3, 2), 1, 73000, "1.00", {}))
    found = {(r.month.month): (r.account_days, r.interest, r.margin)
             for r in intervals.accrued_interest_by_month(rows, data.catalog).collect()}
    assert found == {1: (2, Decimal("2.00"), Decimal("2.00")), 2: (28, Decimal("28.00"), Decimal("28.00")),
                     3: (2, Decimal("3.00"), Decimal("3.00"))}


def test_half_a_cent_rounds_away_from_zero(spark, data):
    rows = clean(spark, (date(2023, 1, 1), 1, 365, "0.50", {}), (date(2023, 1, 1), 2, -365, "0.50", {"maturity_date": date(2023, 1, 9)}))
    assert {r.interest for r in intervals.accrued_interest_by_month(rows, data.catalog).collect()} == {Decimal("0.01"), Decimal("-0.01")}


def test_bridge_adds_up_on_every_row(data):
    bridge = intervals.month_end_balance_bridge(data.clean, data.catalog, data.published_summary)
    causes = sum((F.col(c) for c in ("opened", "closed", "moved", "changed", "feed_gap")), F.col("opening"))
    assert bridge.where(causes != F.col("closing")).count() == 0
    assert bridge.groupBy("process_dt", "book").agg(F.sum("moved").alias("m")).where("m <> 0").count() == 0


def test_an_account_does_not_renew_itself(spark):
    day = date(2023, 1, 5)
    same = dict(open_date=day, maturity_date=day)
    rows = clean(spark, (date(2023, 1, 1), 1, 10, "1.00", same), (date(2023, 1, 9), 2, 20, "1.00", {"customer_id": 2} | same),
                 (date(2023, 1, 9), 3, 40, "1.00", {"customer_id": 2, "open_date": day}))
    found = intervals.maturing_deposit_outcomes(rows).collect()
    assert [(r.accounts, int(r.early), int(r.renewed), int(r.paid_out)) for r in found] == [(2, 0, 20, 10)]


def test_breaks_add_up_and_one_altered_balance_flags_one_line(spark, data):
    breaks = ledger.ledger_breaks(data.clean, data.ledger).groupBy("ledger_dt", "book").agg(F.sum("difference").alias("d"))
    booked = data.ledger.groupBy("ledger_dt", "book").agg(F.sum("ledger_balance").alias("b"))
    held = data.clean.groupBy(F.col("process_dt").alias("ledger_dt"), "book").agg(F.sum("balance").alias("h"))
    off = booked.join(held, ["ledger_dt", "book"], "left").join(breaks, ["ledger_dt", "book"], "left").fillna(0)
    assert off.where("d <> h - b").count() == 0
    day = date(2023, 12, 15)
    lines = ledger.reconcile_report_to_ledger(data.published_summary, data.clean, data.ledger, data.catalog)
    altered = data.published_summary.withColumn("balance", F.col("balance") + F.when(
        (F.col("process_dt") == day) & (F.col("funding_id") == 4), 1).otherwise(0))
    changed = ledger.reconcile_report_to_ledger(altered, data.clean, data.ledger, data.catalog)
    assert [(r.ledger_dt, r.funding_id) for r in changed.exceptAll(lines).collect()] == [(day, 4)]
