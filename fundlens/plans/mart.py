"""The reporting mart: both feeds loaded once, every date published from the loaded tables,
and the reports and KPIs built from what was published.

Reports that read the mart show the stored figures, also where the feeds have
changed since.  The summary, the lines, the reporting view, the KPIs and the
run log lie in one versioned store.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.operators import dimension, kpis, quality, report
from fundlens.operators.positions import position_partials
from fundlens.plans import jobs
from fundlens.plans.store import SummaryStore
from fundlens.sources import feeds
from fundlens.sources.lines import LineCatalog


class ReportingMart:
    """The stored tables of one mart folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.store = SummaryStore(spark, f"{self.path}/published")

    @property
    def lines(self) -> DataFrame:
        return self.store.tables.read("lines", schemas.FUNDING_LINES)

    @property
    def summary(self) -> DataFrame:
        return self.store.read()

    @property
    def report_view(self) -> DataFrame:
        return self.store.tables.read("report_view", report.report_view(self.summary, self.lines).schema)

    @property
    def kpis(self) -> DataFrame:
        return self.store.tables.read("kpis", kpis.treasury_kpis_daily(self.report_view).schema)

    @property
    def checks(self) -> DataFrame:
        """Published dates tied to the loaded tables' control totals, as of the last refresh."""
        catalog = LineCatalog([])
        empty = quality.control_totals(position_partials(self.spark.createDataFrame([], schemas.SNAPSHOT), catalog))
        return self.store.tables.read("checks", quality.reconcile_summary_to_source(self.summary, empty, catalog).schema)

    def loaded(self, book: str) -> DataFrame:
        """The loaded table of one book."""
        folder = "deposits" if book == schemas.DEPOSIT_BOOK else "loans"
        return feeds.read_loaded(self.spark, f"{self.path}/{folder}", book)

    def rebuild_reports(self) -> None:
        """Build the reporting view and the KPIs again from the stored summary and lines."""
        tables = self.store.tables
        view = report.report_view(self.summary, self.lines)
        tables.commit(tables.stage("report_view", view, dated=False),
                      tables.stage("kpis", kpis.treasury_kpis_daily(view), dated=False))

    def refresh(self, deposits: DataFrame, loans: DataFrame, lines: DataFrame, now: datetime | None = None) -> dict[date, str]:
        """Take in both feeds (or their next batches), publish every date and rebuild the reports.

        Returns the refused dates with their reason; they hold no rows.  Each
        date's run is logged.
        """
        tables = self.store.tables
        tables.commit(tables.stage("lines", dimension.load_report_lines(lines), dated=False))
        catalog = LineCatalog.from_frame(self.lines)
        feeds.ingest_feed(self.spark, deposits, schemas.DEPOSIT_BOOK, catalog, f"{self.path}/deposits")
        feeds.ingest_feed(self.spark, loans, schemas.LOAN_BOOK, catalog, f"{self.path}/loans")
        clean = feeds.read_loaded_books(self.spark, self.path)
        published = {r[0] for r in self.summary.select("process_dt").distinct().collect()}
        outcome = jobs.publish_range(self.store, clean, catalog, None, None, jobs.BACKFILL, now=now, clear_refused=published)
        self.rebuild_reports()
        totals = quality.control_totals(position_partials(clean, catalog))
        checks = quality.reconcile_summary_to_source(self.summary, totals, catalog)
        tables.commit(tables.stage("checks", checks, dated=False))
        return outcome.failed_dates

    def overview(self) -> DataFrame:
        """One row per stored table: its rows, its first and last date, and its total balance."""
        tables = {"deposits": self.loaded(schemas.DEPOSIT_BOOK), "loans": self.loaded(schemas.LOAN_BOOK), "lines": self.lines,
                  "summary": self.summary, "report_view": self.report_view, "kpis": self.kpis}
        rows = None
        for name, table in tables.items():
            dt = F.col("process_dt") if "process_dt" in table.columns else F.lit(None).cast("date")
            balance = F.col("balance") if "balance" in table.columns else F.lit(None)
            row = table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.min(dt).alias("first_dt"),
                            F.max(dt).alias("last_dt"), F.sum(balance.cast(schemas.WIDE_AMOUNT)).cast(schemas.WIDE_AMOUNT).alias("balance_total"))
            rows = row if rows is None else rows.unionByName(row)
        return rows
