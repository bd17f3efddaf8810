"""Every report and job of fundlens as a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables ``deposit_snapshots``,
``loan_snapshots``, ``funding_lines``, ``funding_line_changes`` and
``run_log`` (Parquet).  Each function returns a lazy DataFrame; jobs that
publish tables write them first and return what they published.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.context import FundingData
from fundlens import schemas
from fundlens.operators import (classify, customers, dimension, intervals, kpis, ledger, models, positions, pricing,
                                quality, report, restatements, runlog, sketches, summary, terms, vintages)
from fundlens.plans import jobs, mart
from fundlens.plans.store import SummaryStore
from fundlens.session import work_dir
from fundlens.operators.snapshots import merge_snapshot_corrections as merge_corrections
from fundlens.operators.snapshots import unify_books
from fundlens.sources import csv_feeds, feeds
from fundlens.streaming import monitors
from fundlens.streaming import snapshots as streaming_snapshots
from fundlens.sources.tables import table_path


def _report_date(data: FundingData, report_date: date | None) -> date:
    d = report_date or data.latest_business_date()
    if d is None:
        raise ValueError("the snapshot feeds share no business date")
    return d


# -- clean rows and classification ---------------------------------------------

def merge_snapshot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean current snapshot rows of both books."""
    return FundingData(spark, data_dir).clean


def classify_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenor bucket code of every clean deposit row."""
    return classify.classify_deposits(FundingData(spark, data_dir).clean)


def classify_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket code of every clean loan row."""
    return classify.classify_loans(FundingData(spark, data_dir).clean)


def assign_funding_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line of every clean row."""
    data = FundingData(spark, data_dir)
    return classify.assign_funding_ids(data.clean, data.catalog)


def segment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segment line of every clean row."""
    data = FundingData(spark, data_dir)
    return classify.segment_accounts(data.clean, data.catalog)


def classification_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose source-supplied line differs from the rules' line."""
    data = FundingData(spark, data_dir)
    return classify.classification_drift(data.clean, data.catalog)


def bucket_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose bucket changes between consecutive snapshots."""
    return classify.bucket_migrations(FundingData(spark, data_dir).clean)


def overdue_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans entering or leaving overdue between consecutive snapshots."""
    return classify.overdue_transitions(FundingData(spark, data_dir).clean)


# -- positions and the summary -------------------------------------------------

def tenor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every tenor bucket per book and date."""
    return positions.tenor_positions(FundingData(spark, data_dir).partials)


def segment_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every customer segment per book and date."""
    data = FundingData(spark, data_dir)
    return positions.segment_positions(data.partials, data.catalog)


def book_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-book totals per date."""
    data = FundingData(spark, data_dir)
    return positions.book_totals(data.partials, data.catalog)


def balance_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance-weighted rates per bucket, segment and book and date."""
    data = FundingData(spark, data_dir)
    return positions.balance_weighted_rates(data.clean, data.catalog)


def mtd_average_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date average balance of every line and date."""
    data = FundingData(spark, data_dir)
    return positions.mtd_average_balances(data.partials, data.catalog)


def daily_funding_summary(spark: SparkSession, data_dir: str,
                          report_date: date | None = None) -> DataFrame:
    """The 33-line summary of one report date (default: the latest shared business date)."""
    data = FundingData(spark, data_dir)
    return summary.daily_funding_summary(data.clean, data.catalog, _report_date(data, report_date))


def backfill_summary(spark: SparkSession, data_dir: str, start: date | None = None,
                     end: date | None = None) -> DataFrame:
    """The summary of every date in a range (default: all business dates), not written."""
    data = FundingData(spark, data_dir)
    return summary.funding_summary(data.clean, data.catalog, start, end).rows


# -- report, view and KPIs -------------------------------------------------------

def funding_report(spark: SparkSession, data_dir: str, report_date: date | None = None) -> DataFrame:
    """The printed report of one date in report order."""
    data = FundingData(spark, data_dir)
    day = summary.daily_funding_summary(data.clean, data.catalog, _report_date(data, report_date))
    return report.funding_report(day, data.inputs.lines)


def report_view_rows(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """The reporting view of all summary dates (computed, not written)."""
    return FundingData(spark, data_dir, mart_dir=mart_dir).report_view


def tag_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance-sheet side and tenor-leaf flag of every report line."""
    return report.tag_report_lines(FundingData(spark, data_dir).inputs.lines)


def as_of_caption(spark: SparkSession, data_dir: str, first: date | None = None,
                  last: date | None = None, mart_dir: str | None = None) -> DataFrame:
    """As-of date and subtitle of a selection of summary dates."""
    return report.as_of_caption(FundingData(spark, data_dir, mart_dir=mart_dir).published_summary, first, last)


def data_freshness(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Rows per published date and the newest date."""
    return report.data_freshness(FundingData(spark, data_dir, mart_dir=mart_dir).published_summary)


def month_end_funding_pack(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Summary rows of the last published date of each month."""
    return report.month_end_funding_pack(FundingData(spark, data_dir, mart_dir=mart_dir).published_summary)


def _kpis(spark, data_dir, mart_dir, *names):
    return kpis.kpis(FundingData(spark, data_dir, mart_dir=mart_dir).report_view, *names)


def book_size(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Deposit and loan book sizes in billions per date."""
    return _kpis(spark, data_dir, mart_dir, "deposits_bn", "loans_bn")


def loan_to_deposit(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Loan-to-deposit ratio per date."""
    return _kpis(spark, data_dir, mart_dir, "ldr")


def ldr_band(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Traffic-light band of the loan-to-deposit ratio per date."""
    return _kpis(spark, data_dir, mart_dir, "ldr", "band")


def book_rates(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Average customer rate of each book per date."""
    return _kpis(spark, data_dir, mart_dir, "deposit_rate", "loan_rate")


def net_interest_spread(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Loan rate minus deposit rate per date."""
    return _kpis(spark, data_dir, mart_dir, "spread")


def ftp_margins(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Transfer-pricing margin of each book per date."""
    return _kpis(spark, data_dir, mart_dir, "deposit_margin", "loan_margin")


def casa_ratio(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Share of demand deposits in the deposit book per date."""
    return _kpis(spark, data_dir, mart_dir, "casa_share")


def short_tenor_share(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Share of deposits with original tenor up to six months per date."""
    return _kpis(spark, data_dir, mart_dir, "short_share")


def treasury_kpis_daily(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """All headline treasury KPIs per date."""
    return kpis.treasury_kpis_daily(FundingData(spark, data_dir, mart_dir=mart_dir).report_view)


def tenor_mix(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Tenor mix of each book per date."""
    return kpis.tenor_mix(FundingData(spark, data_dir, mart_dir=mart_dir).report_view)


def segment_mix(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Business versus Individual share of each book per date."""
    return kpis.segment_mix(FundingData(spark, data_dir, mart_dir=mart_dir).report_view)


def funding_trend(spark: SparkSession, data_dir: str, sundays_only: bool = False, mart_dir: str | None = None) -> DataFrame:
    """Daily book sizes and spread over the whole history."""
    return kpis.funding_trend(FundingData(spark, data_dir, mart_dir=mart_dir).report_view, sundays_only)


def ldr_breach_streaks(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Runs of consecutive red-band loan-to-deposit days."""
    return kpis.ldr_breach_streaks(FundingData(spark, data_dir, mart_dir=mart_dir).report_view)


# -- positions -----------------------------------------------------------------
# (defined above)

# -- data quality ----------------------------------------------------------------

def input_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of each book on every calendar date and the run status."""
    return quality.input_presence(FundingData(spark, data_dir).partials)


def unclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a valid line in each date's month-to-date window."""
    data = FundingData(spark, data_dir)
    return quality.unclassified_rows(data.partials, data.catalog)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source control totals per book and calendar date."""
    return quality.control_totals(FundingData(spark, data_dir).partials)


def post_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each raw feed."""
    return quality.post_load_checks(FundingData(spark, data_dir).raw)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once by the raw feeds."""
    return quality.duplicate_keys(FundingData(spark, data_dir).raw)


def snapshot_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows breaking each table constraint, per book."""
    data = FundingData(spark, data_dir)
    return quality.snapshot_constraint_violations(data.raw, data.catalog)


def reconcile_summary_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published date checked against control totals and its own breakdowns."""
    data = FundingData(spark, data_dir)
    return quality.reconcile_summary_to_source(data.published_summary,
                                               quality.control_totals(data.partials), data.catalog)


def days_needing_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business dates whose published figures are missing or stale."""
    data = FundingData(spark, data_dir)
    return quality.days_needing_rerun(data.raw, data.inputs.run_log)


# -- run-log monitoring ------------------------------------------------------------

def latest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest run's start time and outcome."""
    return runlog.latest_run_status(FundingData(spark, data_dir).inputs.run_log)


def failed_run_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unsuccessful runs."""
    return runlog.failed_run_count(FundingData(spark, data_dir).inputs.run_log)


def latest_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in seconds of the latest run."""
    return runlog.latest_run_duration(FundingData(spark, data_dir).inputs.run_log)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run, newest first."""
    return runlog.run_history(FundingData(spark, data_dir).inputs.run_log)


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive failed runs per job and their recovery."""
    return runlog.run_failure_streaks(FundingData(spark, data_dir).inputs.run_log)


# -- publishing jobs ---------------------------------------------------------------

def _store(spark: SparkSession, publish_dir: str | None, label: str) -> SummaryStore:
    return SummaryStore(spark, publish_dir or work_dir(spark, label))


def _range_rows(published: DataFrame, start: date | None, end: date | None) -> DataFrame:
    out = published
    if start is not None:
        out = out.where(F.col("process_dt") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("process_dt") <= F.lit(end))
    return out


def run_daily_funding(spark: SparkSession, data_dir: str, report_date: date | None = None,
                      publish_dir: str | None = None, now: datetime | None = None) -> DataFrame:
    """Daily run over a data folder; returns the published rows of the run's date.

    Without a date the run takes the day before its start (``now``, by default
    the present).  A refused date raises ``jobs.RunFailed``.
    """
    data = FundingData(spark, data_dir)
    now = now or datetime.now()
    outcome = jobs.run_daily_funding(_store(spark, publish_dir, "daily"), data.clean, data.catalog, report_date, now)
    d = report_date or (now.date() - timedelta(days=1))
    return _range_rows(outcome.published, d, d)


def backfill_funding_range(spark: SparkSession, data_dir: str, start: date | None = None,
                           end: date | None = None, publish_dir: str | None = None) -> DataFrame:
    """Publish every valid date of a range (default: all business dates); returns them."""
    data = FundingData(spark, data_dir)
    store = _store(spark, publish_dir, "backfill")
    outcome = jobs.backfill_funding_range(store, data.clean, data.catalog, start, end)
    return _range_rows(outcome.published, start, end)


def backdate_funding_day(spark: SparkSession, data_dir: str, report_date: date | None = None,
                         publish_dir: str | None = None) -> DataFrame:
    """Re-run one past date of a published table; returns the whole table afterwards.

    Without ``publish_dir`` the table is first published by a backfill of
    all dates; without a date the latest published date is re-run.
    """
    data = FundingData(spark, data_dir)
    store = _store(spark, publish_dir, "backdate")
    if publish_dir is None:
        jobs.backfill_funding_range(store, data.clean, data.catalog)
    d = report_date or store.read().agg(F.max("process_dt")).first()[0]
    if d is None:
        return store.read()
    return jobs.backdate_funding_day(store, data.clean, data.catalog, d).published


def resume_backfill(spark: SparkSession, data_dir: str, publish_dir: str, start: date | None = None,
                    end: date | None = None) -> DataFrame:
    """Finish a backfill left incomplete in ``publish_dir``; returns the range afterwards."""
    data = FundingData(spark, data_dir)
    store = SummaryStore(spark, publish_dir)
    outcome = jobs.resume_backfill(store, data.clean, data.catalog, start, end)
    return _range_rows(outcome.published, start, end)


def publish_report_view(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the reporting view of all summary dates as a table; returns what was written."""
    target = path or work_dir(spark, "report-view")
    return jobs.publish_report_view(FundingData(spark, data_dir).report_view, target)


def refresh_reporting_mart(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Load both feeds, publish every date and build the stored reports; one row per stored table.

    Pass the folder as ``mart_dir`` to the reports and KPIs to read the stored figures.
    """
    inputs = FundingData(spark, data_dir).inputs
    built = mart.ReportingMart(spark, mart_dir or work_dir(spark, "mart"))
    built.refresh(inputs.deposits, inputs.loans, inputs.lines)
    return built.overview()


def published_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late and corrected rows have moved each published figure since its last run."""
    data = FundingData(spark, data_dir)
    return restatements.published_restatements(data.raw, data.inputs.run_log, data.catalog)


def republish_stale_days(spark: SparkSession, data_dir: str, publish_dir: str | None = None) -> DataFrame:
    """Re-run every date that late rows made stale; lists the dates with their outcome.

    Without ``publish_dir`` the published table is first restored as the logged runs left it.
    """
    data = FundingData(spark, data_dir)
    store = _store(spark, publish_dir, "republish")
    if publish_dir is None:
        jobs.restore_published(store, data.raw, data.inputs.run_log, data.catalog)
    return jobs.republish_stale_days(store, data.raw, data.clean, data.catalog,
                                     data.inputs.run_log.unionByName(store.read_log()))


def published_run_lineage(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """The run that wrote each published date."""
    data = FundingData(spark, data_dir, mart_dir=mart_dir)
    return runlog.published_run_lineage(data.published_summary, data.inputs.run_log)


# -- comparison with the general ledger ------------------------------------------------

def ledger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose snapshot and ledger balances disagree on a closing date."""
    data = FundingData(spark, data_dir)
    return ledger.ledger_breaks(data.clean, data.ledger)


def reconcile_report_to_ledger(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Every line of the published report beside the ledger on its closing dates."""
    data = FundingData(spark, data_dir, mart_dir=mart_dir)
    return ledger.reconcile_report_to_ledger(data.published_summary, data.clean, data.ledger, data.catalog)


# -- balances over time -------------------------------------------------------------------

def accrued_interest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest and transfer income accrued daily, per month, book and line."""
    data = FundingData(spark, data_dir)
    return intervals.accrued_interest_by_month(data.clean, data.catalog)


def skipped_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of the accounts that the feed skipped on each date."""
    return intervals.skipped_account_balances(FundingData(spark, data_dir).clean)


def month_end_balance_bridge(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Causes of each line's change between month-end reports."""
    data = FundingData(spark, data_dir, mart_dir=mart_dir)
    return intervals.month_end_balance_bridge(data.clean, data.catalog, data.published_summary)


def maturing_deposit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of the deposits maturing in each month."""
    return intervals.maturing_deposit_outcomes(FundingData(spark, data_dir).clean)


# -- customer, liquidity and approximate analytics -----------------------------------

def depositor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 depositors per date and their share of the deposit book."""
    return customers.depositor_concentration(FundingData(spark, data_dir).clean)


def customer_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits, loans and net position of each customer per date."""
    return customers.customer_net_position(FundingData(spark, data_dir).clean)


def maturity_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances by remaining days to maturity per book and date."""
    return customers.maturity_ladder(FundingData(spark, data_dir).clean)


def deposit_flows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and run-off accounts per book and month."""
    return customers.deposit_flows_by_month(FundingData(spark, data_dir).clean)


def deposit_rollover_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollover chains of renewed term deposits."""
    return customers.deposit_rollover_chains(FundingData(spark, data_dir).clean)


def approx_monthly_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active accounts per book and month."""
    return sketches.approx_monthly_active_accounts(FundingData(spark, data_dir).clean)


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate balance percentiles per book and date."""
    return sketches.approx_balance_quantiles(FundingData(spark, data_dir).clean)


def approx_top_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least 1% of all deposit balance-days."""
    return sketches.approx_top_depositors(FundingData(spark, data_dir).clean)


# -- the report-line dimension --------------------------------------------------------

def import_csv_feeds(spark: SparkSession, data_dir: str, deposits_csv: str, loans_csv: str,
                     report_dir: str | None = None) -> DataFrame:
    """Merge both books from exported CSV files into clean rows.

    Damaged lines load nothing: they go to the table ``damaged`` under ``report_dir``, and ``files``
    counts loaded and damaged lines per file.
    """
    report_dir = report_dir or work_dir(spark, "csv-import")
    books = {schemas.DEPOSIT_BOOK: csv_feeds.read_csv_feed(spark, deposits_csv, schemas.DEPOSIT_BOOK),
             schemas.LOAN_BOOK: csv_feeds.read_csv_feed(spark, loans_csv, schemas.LOAN_BOOK)}
    for name in ("damaged", "files"):
        deposits, loans = (getattr(feed, name).withColumn("book", F.lit(book)) for book, feed in books.items())
        deposits.unionByName(loans).write.parquet(f"{report_dir}/{name}")
    raw = unify_books(*(feed.rows for feed in books.values()))
    return merge_corrections(raw, FundingData(spark, data_dir).catalog).clean


def load_report_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Validate and publish the line dimension with the unknown member; returns the table."""
    target = path or work_dir(spark, "lines")
    dimension.load_report_lines(FundingData(spark, data_dir).inputs.lines).write.mode("overwrite").parquet(target)
    return spark.read.schema(schemas.FUNDING_LINES).parquet(target)


def apply_line_changes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Apply the edits feed to the line dimension; writes the lines and the skipped edits."""
    target = path or work_dir(spark, "line-changes")
    inputs = FundingData(spark, data_dir).inputs
    result = dimension.apply_line_changes(inputs.lines, inputs.line_changes)
    result.lines.write.mode("overwrite").parquet(f"{target}/lines")
    result.skipped.write.mode("overwrite").parquet(f"{target}/skipped")
    return spark.read.schema(schemas.FUNDING_LINES).parquet(f"{target}/lines")


# -- feed loads -------------------------------------------------------------------

def ingest_deposit_feed(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load the deposit feed into the typed deposit table; returns the loaded rows."""
    data = FundingData(spark, data_dir)
    feed = feeds.read_feed(spark, table_path(data_dir, "deposit_snapshots"), schemas.DEPOSIT_BOOK)
    return feeds.ingest_feed(spark, feed, schemas.DEPOSIT_BOOK, data.catalog, path or work_dir(spark, "deposits"))


def ingest_loan_feed(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load the loan feed into the typed loan table; returns the loaded rows."""
    data = FundingData(spark, data_dir)
    feed = feeds.read_feed(spark, table_path(data_dir, "loan_snapshots"), schemas.LOAN_BOOK)
    return feeds.ingest_feed(spark, feed, schemas.LOAN_BOOK, data.catalog, path or work_dir(spark, "loans"))


# -- streaming ----------------------------------------------------------------------

def stream_snapshot_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Stream both feeds into the current snapshot table; returns the clean rows."""
    data = FundingData(spark, data_dir)
    return streaming_snapshots.stream_snapshot_ingest(
        spark, table_path(data_dir, "deposit_snapshots"), table_path(data_dir, "loan_snapshots"),
        data.catalog, out_path or work_dir(spark, "stream-ingest"))


def stream_funding_positions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Stream both feeds and keep bucket, segment and book positions current."""
    data = FundingData(spark, data_dir)
    return streaming_snapshots.stream_funding_positions(
        spark, table_path(data_dir, "deposit_snapshots"), table_path(data_dir, "loan_snapshots"),
        data.catalog, out_path or work_dir(spark, "stream-positions"))


def stream_run_monitor(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Live run monitor over the run log stream."""
    return monitors.stream_run_monitor(spark, table_path(data_dir, "run_log"),
                                       out_path or work_dir(spark, "stream-runs"))


def stream_late_arrivals(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Lateness of snapshot rows per book and business date, from the feed streams."""
    return monitors.stream_late_arrivals(spark, table_path(data_dir, "deposit_snapshots"),
                                         table_path(data_dir, "loan_snapshots"),
                                         out_path or work_dir(spark, "stream-late"))


# -- forward-looking analytics ------------------------------------------------------

def overdue_risk_scores(spark: SparkSession, data_dir: str, train_before: date = date(2023, 10, 1),
                        score_date: date = date(2023, 11, 30)) -> DataFrame:
    """Risk of current loans falling overdue within 30 days."""
    return models.overdue_risk_scores(FundingData(spark, data_dir).clean, train_before, score_date)


def forecast_book_balances(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Forecast of daily deposit and loan book totals for the next four weeks."""
    return models.forecast_book_balances(FundingData(spark, data_dir).partials, days)


def summary_date_status(spark: SparkSession, data_dir: str, start: date | None = None,
                        end: date | None = None) -> DataFrame:
    """Check outcome of every calendar date of a backfill range and why a date is refused."""
    data = FundingData(spark, data_dir)
    return summary.funding_summary(data.clean, data.catalog, start, end).status


def quarantined_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw key the merge rejects, with the kept row and the reasons."""
    return FundingData(spark, data_dir).merged.rejected


def liquidity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits minus loans per remaining-maturity band and date, and cumulated in maturity order."""
    return customers.liquidity_gap(customers.maturity_ladder(FundingData(spark, data_dir).clean))


# -- terms and pricing -----------------------------------------------------------------

def account_terms_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Write the periods of equal terms of every account to the history table; returns them."""
    stored = terms.TermsHistory(spark, history_dir or work_dir(spark, "terms"))
    stored.update(FundingData(spark, data_dir).clean)
    return stored.read()


def new_business_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of newly opened accounts per month and line, beside the rate of the stock."""
    data = FundingData(spark, data_dir)
    return pricing.new_business_rates(data.clean, data.catalog)


def month_end_rate_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repricing and mix effects behind each month's change of a book's average rate."""
    data = FundingData(spark, data_dir)
    return pricing.month_end_rate_bridge(data.clean, data.catalog, data.published_summary)


def interest_outlook(spark: SparkSession, data_dir: str, shock: Decimal = Decimal("1.00")) -> DataFrame:
    """Interest of the next twelve months: rates unchanged, renewed at today's rates, and with a rise of `shock` points."""
    data = FundingData(spark, data_dir)
    return pricing.interest_outlook(data.clean, data.catalog, shock)


def loan_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans ever overdue by opening month and age."""
    return vintages.loan_vintages(FundingData(spark, data_dir).clean)
