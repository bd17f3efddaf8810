"""Publishing jobs: backfill, daily runs, backdates, failures and the run log."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fundlens import entrypoints as E
from fundlens.context import FundingData
from fundlens.functions import rules
from fundlens.operators import summary
from fundlens.plans import jobs
from fundlens.plans.store import SummaryStore
from fundlens.sources.lines import LineCatalog
from tests.oracle import counting_rows, spark_rows


@pytest.fixture(scope="module")
def data(spark, sf_small):
    return FundingData(spark, sf_small)


def test_backfill_equals_computed_summary_and_single_days(spark, data, scratch_dir):
    store = SummaryStore(spark, scratch_dir)
    start, end = date(2023, 11, 20), date(2023, 12, 10)
    outcome = jobs.backfill_funding_range(store, data.clean, data.catalog, start, end)
    published = sorted(spark_rows(outcome.published))
    assert published == sorted(spark_rows(E.backfill_summary(spark, data.data_dir, start, end)))
    for d in (date(2023, 11, 20), date(2023, 12, 1), date(2023, 12, 10)):
        single = spark_rows(E.daily_funding_summary(spark, data.data_dir, d))
        assert sorted(single) == sorted(r for r in published if r[0] == d)
    log = store.read_log().collect()
    assert len(log) == (end - start).days + 1
    assert {r["is_successful"] for r in log if r["process_dt"] in outcome.written_dates} == {True}


def test_daily_run_twice_is_idempotent_and_logged(spark, data, scratch_dir):
    store = SummaryStore(spark, scratch_dir)
    d = date(2023, 12, 15)
    first = spark_rows(jobs.run_daily_funding(store, data.clean, data.catalog, d).published)
    second = spark_rows(jobs.run_daily_funding(store, data.clean, data.catalog, d).published)
    assert sorted(first) == sorted(second)
    assert len(first) == 33
    log = store.read_log().orderBy("log_id").collect()
    assert [r["is_successful"] for r in log] == [True, True]
    assert [r["log_id"] for r in log] == [1, 2]
    assert all(r["error_log"] is None for r in log)


def test_failed_day_keeps_published_rows_and_logs(spark, data, scratch_dir):
    store = SummaryStore(spark, scratch_dir)
    good = date(2023, 12, 15)
    jobs.run_daily_funding(store, data.clean, data.catalog, good)
    before = sorted(spark_rows(store.read()))
    # a date far outside the feeds has no input at all
    with pytest.raises(jobs.RunFailed, match="no input for 2030-01-01"):
        jobs.run_daily_funding(store, data.clean, data.catalog, date(2030, 1, 1), now=datetime(2030, 1, 2))
    assert sorted(spark_rows(store.read())) == before
    last = store.read_log().orderBy(F.desc("log_id")).first()
    assert last["is_successful"] is False and last["error_log"].startswith("ERROR: no input")
    # one clock for start and end
    assert datetime(2030, 1, 2) <= last["end_time"] < datetime(2030, 1, 2, 1)


def test_unclassified_rows_stop_the_day(spark, data, scratch_dir):
    day = date(2023, 12, 15)
    code = data.clean.where((F.col("process_dt") == day) & (F.col("funding_id") == -1)).select(rules.rule_code()).first()[0]
    fewer = LineCatalog([line for line in data.catalog.lines if line.funding_code != code])
    assert summary.daily_funding_summary(data.clean, fewer, day).count() == 0
    with pytest.raises(jobs.RunFailed, match="no report line"):
        jobs.run_daily_funding(SummaryStore(spark, scratch_dir), data.clean, fewer, day)


def test_default_date_is_the_day_before_the_run(spark, data, scratch_dir):
    store = SummaryStore(spark, scratch_dir)
    outcome = jobs.run_daily_funding(store, data.clean, data.catalog, now=datetime(2023, 12, 16, 6, 0))
    assert outcome.written_dates == [date(2023, 12, 15)]
    log = store.read_log().first()
    assert log["process_dt"] is None


def test_backdate_replaces_only_its_date(spark, data, scratch_dir):
    store = SummaryStore(spark, scratch_dir)
    jobs.backfill_funding_range(store, data.clean, data.catalog, date(2023, 12, 1), date(2023, 12, 5))
    before = store.read_published().select("process_dt", "run_id").distinct().collect()
    jobs.backdate_funding_day(store, data.clean, data.catalog, date(2023, 12, 3))
    after = dict((r[0], r[1]) for r in store.read_published().select("process_dt", "run_id").distinct().collect())
    for d, run in before:
        if d == date(2023, 12, 3):
            assert after[d] != run
        else:
            assert after[d] == run


def test_resume_rewrites_only_incomplete_dates(spark, data, scratch_dir):
    store = SummaryStore(spark, scratch_dir)
    start, end = date(2023, 12, 1), date(2023, 12, 6)
    jobs.backfill_funding_range(store, data.clean, data.catalog, start, end)
    expected = sorted(spark_rows(store.read()))
    runs = dict(store.read_published().select("process_dt", "run_id").distinct().collect())
    # leave one date half written, as a run stopped mid-write would
    half = store.read_published().where((F.col("process_dt") == date(2023, 12, 4)) & (F.col("funding_id") < 9))
    store.replace_dates(half.select(*E.summary.SUMMARY_COLUMNS), "interrupted", datetime.now())
    jobs.resume_backfill(store, data.clean, data.catalog, start, end)
    assert sorted(spark_rows(store.read())) == expected
    after = dict(store.read_published().select("process_dt", "run_id").distinct().collect())
    assert all(after[d] == runs[d] for d in runs if d != date(2023, 12, 4))
    log = store.read_log().count()
    jobs.resume_backfill(store, data.clean, data.catalog, start, end)
    assert store.read_log().count() == log
    assert dict(store.read_published().select("process_dt", "run_id").distinct().collect()) == after


def test_resume_without_a_range_merges_the_feeds_once(spark, data, scratch_dir):
    days = data.clean.where(F.col("process_dt").between(date(2023, 12, 1), date(2023, 12, 3)))
    clean, passed = counting_rows(days)
    outcome = jobs.resume_backfill(SummaryStore(spark, scratch_dir), clean, data.catalog)
    assert len(outcome.written_dates) == 3
    assert passed.value == days.count()
