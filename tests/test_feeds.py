"""Feed loads: typed, merged, partitioned, and idempotent on re-load."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlens import entrypoints as E
from fundlens import schemas
from fundlens.context import FundingData
from fundlens.sources import feeds
from fundlens.sources.versioned import VersionedStore
from tests.oracle import  spark_rows


def test_batches_in_any_order_equal_one_load(spark, sf_small, scratch_dir):
    data = FundingData(spark, sf_small)
    feed = data.inputs.loans.withColumn("part", F.ntile(4).over(Window.orderBy("extract_ts")))
    whole = spark_rows(feeds.ingest_feed(spark, data.inputs.loans, schemas.LOAN_BOOK, data.catalog, scratch_dir + "/whole"))
    for part in (2, 1, 4, 2, 3):  # out of order, one batch twice
        batch = feed.where(F.col("part") == part).drop("part")
        loaded = feeds.ingest_feed(spark, batch, schemas.LOAN_BOOK, data.catalog, scratch_dir + "/parts")
    assert sorted(spark_rows(loaded), key=str) == sorted(whole, key=str)


def test_a_stopped_load_changes_nothing(spark, sf_small, scratch_dir, monkeypatch):
    data = FundingData(spark, sf_small)
    first = data.inputs.loans.where("extract_ts < '2023-02-01'")
    before = spark_rows(feeds.ingest_feed(spark, first, schemas.LOAN_BOOK, data.catalog, scratch_dir))

    def stop(*_, **__):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(VersionedStore, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            feeds.ingest_feed(spark, data.inputs.loans, schemas.LOAN_BOOK, data.catalog, scratch_dir)
    assert sorted(spark_rows(feeds.read_loaded(spark, scratch_dir, schemas.LOAN_BOOK)), key=str) == sorted(before, key=str)


def test_csv_feed_reads_with_declared_schema(spark, sf_small, scratch_dir):
    src = feeds.read_feed(spark, sf_small + "/loan_snapshots.parquet", schemas.LOAN_BOOK)
    src.write.option("header", True).csv(scratch_dir + "/loans_csv")
    back = feeds.read_feed(spark, scratch_dir + "/loans_csv", schemas.LOAN_BOOK, fmt="csv")
    assert back.schema == src.schema
    assert back.count() == src.count()


def test_reports_from_loaded_tables_equal_reports_from_raw(spark, sf_small, scratch_dir):
    from datetime import date

    from fundlens.operators import summary
    E.ingest_deposit_feed(spark, sf_small, scratch_dir + "/loaded/deposits")
    E.ingest_loan_feed(spark, sf_small, scratch_dir + "/loaded/loans")
    raw = FundingData(spark, sf_small)
    loaded = FundingData(spark, sf_small, loaded_dir=scratch_dir + "/loaded")
    d = date(2023, 12, 15)
    a = summary.daily_funding_summary(raw.clean, raw.catalog, d)
    b = summary.daily_funding_summary(loaded.clean, loaded.catalog, d)
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))


def test_reports_see_reloaded_tables_in_the_same_session(spark, sf_small, odd_dir, scratch_dir):
    from fundlens.operators import summary
    from fundlens.operators.positions import position_partials
    target = scratch_dir + "/loaded"
    totals = []
    for source in (sf_small, odd_dir):
        E.ingest_deposit_feed(spark, source, target + "/deposits")
        E.ingest_loan_feed(spark, source, target + "/loans")
        data = FundingData(spark, source, loaded_dir=target)
        cached = summary.funding_summary(data.clean, data.catalog).rows
        uncached = summary.summary_from_partials(position_partials(data.clean, data.catalog), data.catalog).rows
        assert sorted(spark_rows(cached)) == sorted(spark_rows(uncached))
        totals.append(cached.groupBy().sum("acct_cnt").first()[0])
    assert totals[0] != totals[1]


def test_dates_of_one_batch_are_read_without_a_merge(spark, odd_dir, scratch_dir):
    """Each batch holds a key once, so only dates that came in several batches are merged again."""
    data = FundingData(spark, odd_dir)
    table = feeds.SnapshotTable(spark, scratch_dir, data.catalog)
    late = F.col("extract_ts") >= "2023-07-01"
    for batch, merges in ((data.raw.where(~late), False), (data.raw.where(late), True)):
        table.apply(batch)
        plan = table.merged().clean._jdf.queryExecution().sparkPlan().toString()
        assert ("Aggregate" in plan) == merges
    assert sorted(spark_rows(table.merged().clean), key=str) == sorted(spark_rows(data.clean), key=str)
