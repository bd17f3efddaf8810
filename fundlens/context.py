"""Shared, lazily built inputs of the reports over one data folder."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators.ledger import account_ledger
from fundlens.operators.positions import position_partials
from fundlens.operators.snapshots import MergedSnapshots, merge_snapshot_corrections, unify_books
from fundlens.sources.lines import LineCatalog
from fundlens.sources.tables import FundingInputs, read_table


class FundingData:
    """Raw tables, line catalog, clean rows and partials of one data folder.

    Each derived frame is built once per instance and stays lazy, so a
    report only pays for the stages it uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str, loaded_dir: str | None = None,
                 mart_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.loaded_dir = loaded_dir or mart_dir
        self.mart_dir = mart_dir
        self.inputs = FundingInputs.load(spark, data_dir)

    @cached_property
    def catalog(self) -> LineCatalog:
        return LineCatalog.from_frame(self.inputs.lines)

    @cached_property
    def raw(self) -> DataFrame:
        """Both raw feeds stacked, before merging."""
        return unify_books(self.inputs.deposits, self.inputs.loans)

    @cached_property
    def merged(self) -> MergedSnapshots:
        return merge_snapshot_corrections(self.raw, self.catalog)

    @property
    def clean(self) -> DataFrame:
        """Clean rows: merged from the raw feeds, or read from already loaded tables.

        With ``loaded_dir`` (the output folders ``deposits`` and ``loans`` of
        the feed loads) the merge has been paid once at load time and the
        reports scan the partitioned clean tables directly.
        """
        if self.loaded_dir:
            from fundlens.sources.feeds import read_loaded_books
            return read_loaded_books(self.spark, self.loaded_dir)
        return self.merged.clean

    @cached_property
    def partials(self) -> DataFrame:
        from fundlens.operators.summary import reused
        return reused(position_partials(self.clean, self.catalog))

    @cached_property
    def ledger(self) -> DataFrame:
        """Accounting's closing balance per book, closing date and account."""
        return account_ledger(read_table(self.spark, self.data_dir, "deposit_ledger"),
                              read_table(self.spark, self.data_dir, "loan_ledger"))

    @cached_property
    def published_summary(self) -> DataFrame:
        """The summary of every valid date from the first to the last business date.

        With ``mart_dir`` these are the figures stored there, whatever the feeds say now.
        """
        if self.mart_dir:
            return self._mart.summary
        from fundlens.operators.summary import summary_from_partials
        return summary_from_partials(self.partials, self.catalog).rows

    @cached_property
    def _mart(self):
        from fundlens.plans.mart import ReportingMart
        return ReportingMart(self.spark, self.mart_dir)

    @cached_property
    def report_view(self) -> DataFrame:
        if self.mart_dir:
            return self._mart.report_view
        from fundlens.operators.report import report_view
        return report_view(self.published_summary, self.inputs.lines)

    def latest_business_date(self) -> date | None:
        """Greatest date on which both raw feeds deliver keyed rows."""
        def dates(df):
            return df.where(F.col("account_id").isNotNull()).select("process_dt").distinct()
        row = dates(self.inputs.deposits).intersect(dates(self.inputs.loans)) \
            .agg(F.max("process_dt").alias("d")).first()
        return row["d"] if row else None
