"""The reporting mart, restated figures and re-runs of stale dates."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fundlens import entrypoints as E
from fundlens.context import FundingData
from fundlens.operators import summary
from fundlens.operators.quality import days_needing_rerun
from fundlens.operators.restatements import as_of_last_run, published_restatements
from fundlens.operators.snapshots import merge_snapshot_corrections
from fundlens.plans import jobs
from fundlens.plans.mart import ReportingMart
from fundlens.plans.store import SummaryStore
from tests.oracle import counting_rows, spark_rows


@pytest.fixture(scope="module")
def data(spark, sf_small):
    return FundingData(spark, sf_small)


def same(a, b):
    return sorted(spark_rows(a), key=str) == sorted(spark_rows(b), key=str)


def test_mart_serves_what_was_published(spark, data, sf_small, scratch_dir):
    late = F.col("extract_ts") >= "2023-07-01"
    mart = ReportingMart(spark, scratch_dir)
    mart.refresh(data.inputs.deposits.where(~late), data.inputs.loans.where(~late), data.inputs.lines)
    half = mart.summary.count()
    mart.refresh(data.inputs.deposits.where(late), data.inputs.loans.where(late), data.inputs.lines)
    assert 0 < half < mart.summary.count()
    assert same(mart.summary, data.published_summary)
    assert same(mart.report_view, data.report_view)
    assert same(mart.kpis, E.treasury_kpis_daily(spark, sf_small))
    assert mart.checks.where("check LIKE '%balance' AND NOT ok").count() == 0
    assert {r.table_name: r.rows for r in mart.overview().collect()}["deposits"] == data.clean.where("book = 'deposit'").count()

    # an altered stored figure shows in the view and the KPIs, not only in the feeds' reports
    day = date(2023, 12, 15)
    altered = mart.summary.where(F.col("process_dt") == day).withColumn(
        "balance", F.when(F.col("funding_code") == "DP", F.lit(5_000_000_000)).otherwise(F.col("balance")))
    mart.store.replace_dates(altered, "altered", datetime(2024, 1, 1))
    mart.rebuild_reports()
    shown = E.book_size(spark, sf_small, mart_dir=scratch_dir).where(F.col("process_dt") == day).first()
    assert shown.deposits_bn == 5.0
    assert mart.kpis.where(F.col("process_dt") == day).first().deposits_bn == 5.0


def test_restated_figures_equal_separate_runs(spark, data):
    sides = as_of_last_run(data.raw, data.inputs.run_log, data.catalog).collect()
    moved = sorted({r.process_dt for r in sides if r.published != r.current})
    assert moved
    for day in (moved[0], moved[-1], max(r.process_dt for r in sides if r.published == r.current)):
        rows = [r for r in sides if r.process_dt == day]
        then = data.raw.where(F.col("extract_ts") <= F.lit(rows[0].last_ok).cast("timestamp_ntz"))
        for side, raw in (("published", then), ("current", data.raw)):
            clean = merge_snapshot_corrections(raw, data.catalog).clean
            plain = {(r.funding_id, r.balance, r.avg_balance_mtd, r.acct_cnt, r.interest_rate, r.vof_cof_rate, r.margin)
                     for r in summary.daily_funding_summary(clean, data.catalog, day).collect()}
            assert {(r.funding_id, *r[side]) for r in rows if r[side]} == plain


def test_stale_dates_are_run_again(spark, data, scratch_dir):
    store = SummaryStore(spark, scratch_dir)
    jobs.restore_published(store, data.raw, data.inputs.run_log, data.catalog)
    before = store.read().count()
    found = {r.process_dt: r for r in jobs.republish_stale_days(store, data.raw, data.clean, data.catalog, data.inputs.run_log).collect()}
    refused = {d for d, r in found.items() if r.outcome == "refused"}
    assert before < store.read().count() and all(found[d].changed_lines == 0 for d in refused)
    valid = data.published_summary
    assert same(store.read().where(~F.col("process_dt").isin(list(refused))), valid)
    again = days_needing_rerun(data.raw, data.inputs.run_log.unionByName(store.read_log()))
    assert {r.process_dt for r in again.collect()} == refused


def test_restatements_read_the_feeds_once(data):
    raw, passed = counting_rows(data.raw)
    assert published_restatements(raw, data.inputs.run_log, data.catalog).count() > 0
    assert passed.value == data.raw.count()
