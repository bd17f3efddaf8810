"""The daily sources-and-uses-of-funds summary, for one date or a range.

One plan serves a single report date and a whole backfill:

1. read clean rows from the first of the start month to the end date;
2. aggregate them once into additive partials per date, book, line and
   segment (``position_partials``) - the only fact-sized stage;
3. spread each partial to the report lines it counts in (its tenor leaf,
   its segment leaf, and every section and group of its book) and sum per
   date and line;
4. take the month-to-date average as a running mean of daily line totals
   over the month, before any zero-filling, so a line that had rows
   earlier in the month but none on the day drops out for the day while its
   earlier balances still count in the book's average;
5. check every date (both books present, nothing unclassified in the
   month-to-date window, no line with rows whose balances or rates are all
   NULL) and zero-fill the lines without rows on the valid dates.

Rates are unweighted means over accounts, half-up to 6 places, and the
margin is transfer rate minus customer rate for both books.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.numeric import exact_mean
from fundlens.functions.rules import month_start
from fundlens.operators.positions import MEASURES, position_partials, sum_measures
from fundlens.schemas import (DEPOSIT_BOOK, LOAN_BOOK, MTD_AVERAGE, SUMMARY_COLUMNS,
                              SUMMARY_RATE)
from fundlens.sources.lines import UNKNOWN_ID, LineCatalog


def reused(df: DataFrame) -> DataFrame:
    """Keep a small intermediate that several branches of one plan read.

    Each branch of the summary needs different columns of the partials, so
    column pruning would otherwise plan the fact-sized stages once per
    branch.  The partials hold a few dozen rows per date; caching them is
    cheap and lost blocks are recomputed from lineage.  Callers that run
    many reports in one long session can release them with
    ``spark.catalog.clearCache()``.
    """
    # A marker unique to this call keeps the cached plan from matching a later call over the same
    # paths, which would otherwise be served from this cache after the files had changed.
    marked = df.withColumn("_cached_for", F.lit(uuid.uuid4().hex)).persist(StorageLevel.MEMORY_AND_DISK)
    return marked.drop("_cached_for")

# Reasons a date is refused, in the order they are checked.
NO_INPUT = "no_input"
NO_DEPOSITS = "no_deposits"
NO_LOANS = "no_loans"
UNCLASSIFIED = "unclassified_rows"
NULL_MEASURE = "null_measure"


@dataclass(frozen=True)
class SummaryResult:
    """Summary rows of the valid dates and the check outcome of every date."""

    rows: DataFrame
    status: DataFrame


def window_rows(clean: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Clean rows needed for dates ``start``..``end``: from the start month's first day."""
    out = clean
    if start is not None:
        out = out.where(F.col("process_dt") >= F.lit(start.replace(day=1)))
    if end is not None:
        out = out.where(F.col("process_dt") <= F.lit(end))
    return out


def mtd_window(snapshots: DataFrame, report_date: date | None = None) -> DataFrame:
    """Rows from the first of the report date's month through the report date (default: yesterday)."""
    d = report_date or (date.today() - timedelta(days=1))
    return window_rows(snapshots, d, d)


def line_day_measures(partials: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Summed partials per (process_dt, funding_id) for every report line with rows."""
    targets = catalog.summary_targets(F.col("book"), F.col("line_id"), F.col("segment_code"))
    return (partials.select("process_dt", F.explode(targets).alias("funding_id"), *MEASURES)
                    .where(F.col("funding_id").isNotNull())
                    .groupBy("process_dt", "funding_id").agg(*sum_measures()))


def with_mtd_average(line_day: DataFrame) -> DataFrame:
    """Add the month-to-date average of each line's non-NULL daily totals."""
    running = (Window.partitionBy("funding_id", month_start("process_dt"))
                     .orderBy("process_dt")
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.when(F.col("bal_n") > 0, F.col("bal_sum"))
    mtd = F.try_divide(F.sum(total).over(running), F.count(total).over(running).cast("decimal(20,0)"))
    return line_day.withColumn("avg_balance_mtd", F.round(mtd, 2).cast(MTD_AVERAGE))


def date_status(partials: DataFrame, line_day: DataFrame, catalog: LineCatalog,
                start: date | None, end: date | None, require_classified: bool) -> DataFrame:
    """Checks of every calendar date of the range, with the refusal reason (NULL if ok).

    A range that starts after the last date with rows has no dates.
    """
    if start is not None and end is not None and start > end:
        raise ValueError(f"the range starts on {start}, after its end {end}")
    unknown = (F.col("line_id") == UNKNOWN_ID) | ~catalog.is_known_id(F.col("line_id"))
    per_day = partials.groupBy("process_dt").agg(
        F.sum(F.when(F.col("book") == DEPOSIT_BOOK, F.col("n_rows")).otherwise(0)).alias("deposit_rows"),
        F.sum(F.when(F.col("book") == LOAN_BOOK, F.col("n_rows")).otherwise(0)).alias("loan_rows"),
        F.sum(F.when(unknown, F.col("n_rows")).otherwise(0)).alias("unclassified_day"))
    null_lines = line_day.groupBy("process_dt").agg(F.count_if(
        (F.col("n_rows") > 0) & ((F.col("bal_n") == 0) | (F.col("ir_n") == 0) | (F.col("tr_n") == 0))
    ).alias("null_measure_lines"))
    # The calendar of the range; without bounds, from the first to the last date with rows.  It is
    # derived from the per-day counts (not a subquery) so the fact stages are not planned twice.
    bounds = per_day.agg(F.min("process_dt").alias("first"), F.max("process_dt").alias("last"))
    if start is not None:
        bounds = bounds.withColumn("first", F.lit(start))
    if end is not None:
        bounds = bounds.withColumn("last", F.lit(end))
    # It starts with the month, so that a date without rows still counts the earlier rows of its month.
    spine = bounds.where(F.col("first") <= F.col("last")).select(
        "first", F.explode(F.sequence(month_start("first"), "last")).alias("process_dt"))
    month_to_date = (Window.partitionBy(month_start("process_dt")).orderBy("process_dt")
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = (spine.join(per_day, "process_dt", "left").join(null_lines, "process_dt", "left")
                   .na.fill(0, ["deposit_rows", "loan_rows", "unclassified_day", "null_measure_lines"])
                   .withColumn("unclassified_rows", F.sum("unclassified_day").over(month_to_date))
                   .where(F.col("process_dt") >= F.col("first")))
    dep, loan = F.col("deposit_rows"), F.col("loan_rows")
    reason = (F.when((dep == 0) & (loan == 0), F.lit(NO_INPUT))
               .when(dep == 0, F.lit(NO_DEPOSITS))
               .when(loan == 0, F.lit(NO_LOANS)))
    if require_classified:
        reason = reason.when(F.col("unclassified_rows") > 0, F.lit(UNCLASSIFIED))
    reason = reason.when(F.col("null_measure_lines") > 0, F.lit(NULL_MEASURE))
    return joined.select("process_dt", dep.cast("bigint").alias("deposit_rows"),
                         loan.cast("bigint").alias("loan_rows"),
                         F.col("unclassified_rows").cast("bigint"),
                         F.col("null_measure_lines").cast("bigint"),
                         reason.alias("reason"))


def summary_from_partials(partials: DataFrame, catalog: LineCatalog, start: date | None = None,
                          end: date | None = None, require_classified: bool = True) -> SummaryResult:
    """The summary of dates ``start``..``end`` from position partials.

    ``partials`` must cover the month-to-date window of the range (from the
    first day of the start month).  Without bounds the range is the first
    to the last date of the partials.
    """
    measures = line_day_measures(partials, catalog)
    # The checks read the same line measures unfiltered (the date spine limits them), so the
    # fact-sized stages below the partials are planned once and shared by every branch.
    status = date_status(partials, measures, catalog, start, end, require_classified)
    line_day = with_mtd_average(measures)
    if start is not None:
        line_day = line_day.where(F.col("process_dt") >= F.lit(start))
    if end is not None:
        line_day = line_day.where(F.col("process_dt") <= F.lit(end))
    ir = exact_mean(F.col("ir_sum"), F.col("ir_n"), 6)
    tr = exact_mean(F.col("tr_sum"), F.col("tr_n"), 6)
    measured = line_day.select(
        "process_dt", F.col("funding_id").cast("int").alias("funding_id"),
        F.when(F.col("bal_n") > 0, F.col("bal_sum")).cast("bigint").alias("balance"),
        "avg_balance_mtd",
        F.col("n_rows").cast("int").alias("acct_cnt"),
        ir.alias("interest_rate"), tr.alias("vof_cof_rate"),
        (tr - ir).cast(SUMMARY_RATE).alias("margin"))
    grid = (status.where(F.col("reason").isNull())
                  .select("process_dt", F.explode(catalog.report_id_array()).alias("funding_id")))
    zero = F.lit(0)
    rows = (grid.join(measured, ["process_dt", "funding_id"], "left")
                .select("process_dt", "funding_id",
                        catalog.code_column(F.col("funding_id")).alias("funding_code"),
                        F.coalesce("balance", zero.cast("bigint")).alias("balance"),
                        F.coalesce("avg_balance_mtd", zero.cast(MTD_AVERAGE)).alias("avg_balance_mtd"),
                        F.coalesce("acct_cnt", zero.cast("int")).alias("acct_cnt"),
                        F.coalesce("interest_rate", zero.cast(SUMMARY_RATE)).alias("interest_rate"),
                        F.coalesce("vof_cof_rate", zero.cast(SUMMARY_RATE)).alias("vof_cof_rate"),
                        F.coalesce("margin", zero.cast(SUMMARY_RATE)).alias("margin"))
                .select(*SUMMARY_COLUMNS))
    return SummaryResult(rows=rows, status=status)


def funding_summary(clean: DataFrame, catalog: LineCatalog, start: date | None = None,
                    end: date | None = None, require_classified: bool = True) -> SummaryResult:
    """The daily summary of every date in ``start``..``end`` from clean rows."""
    partials = reused(position_partials(window_rows(clean, start, end), catalog))
    return summary_from_partials(partials, catalog, start, end, require_classified)


def daily_funding_summary(clean: DataFrame, catalog: LineCatalog, report_date: date) -> DataFrame:
    """The summary rows of one report date (none when the date fails its checks)."""
    return funding_summary(clean, catalog, report_date, report_date).rows
