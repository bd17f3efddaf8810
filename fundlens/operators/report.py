"""The printed report, the reporting view and summary housekeeping queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.rules import month_start
from fundlens.schemas import SUMMARY_COLUMNS

DISPLAY_RATE = "decimal(12,2)"
INDENT = "   "  # three spaces per hierarchy level in displayed line names


def _lines_dim(lines: DataFrame) -> DataFrame:
    """The line dimension for joins; it is a few dozen rows, so it is broadcast."""
    return F.broadcast(lines.select("funding_id", "funding_code", "funding_name", "funding_parent_id",
                                    "funding_level", "sort_order"))


def display_rates() -> list:
    ir = F.round("interest_rate", 2).cast(DISPLAY_RATE)
    vof = F.round("vof_cof_rate", 2).cast(DISPLAY_RATE)
    return [ir.alias("interest_rate"), vof.alias("vof_cof_rate"), (vof - ir).cast(DISPLAY_RATE).alias("margin")]


def report_view(summary: DataFrame, lines: DataFrame) -> DataFrame:
    """Every summary row with its indented line name and rates rounded for display.

    The displayed margin is the difference of the rounded rates, so it can
    differ by 0.01 from the stored margin.
    """
    dim = _lines_dim(lines).drop("funding_code")
    name = F.concat(F.repeat(F.lit(INDENT), F.greatest(F.col("funding_level"), F.lit(0))), F.col("funding_name"))
    return (summary.join(dim, "funding_id")
                   .select("process_dt", "funding_id", "funding_code", name.alias("funding_name"),
                           "funding_level", "sort_order", "avg_balance_mtd", "balance", "acct_cnt",
                           *display_rates()))


def funding_report(day_summary: DataFrame, lines: DataFrame) -> DataFrame:
    """The printed report of one date, in report order."""
    dim = _lines_dim(lines).drop("funding_code")
    return (day_summary.join(dim, "funding_id")
                       .select("sort_order", "funding_code", "funding_name",
                               F.round("avg_balance_mtd", 0).cast("decimal(20,0)").alias("avg_balance_mtd"),
                               "balance", *display_rates(),
                               F.when(F.col("acct_cnt") != 0, F.col("process_dt")).alias("data_date"))
                       .orderBy("sort_order", "funding_code"))


def tag_report_lines(lines: DataFrame) -> DataFrame:
    """Side of the balance sheet and tenor-leaf flag of every line."""
    code = F.col("funding_code")
    side = F.when(F.left(F.trim(code), F.lit(2)) == "DP", F.lit("deposits")).otherwise(F.lit("loans"))
    tenor_leaf = F.when((F.col("funding_level") == 2) & (F.substring(code, 3, 2) == "01"), 1).otherwise(0)
    return lines.select("funding_id", "funding_code", side.alias("side"), tenor_leaf.cast("int").alias("is_tenor_leaf"))


def as_of_caption(summary: DataFrame, first: date | None = None, last: date | None = None) -> DataFrame:
    """Latest published date within the selection and the report subtitle."""
    sel = summary
    if first is not None:
        sel = sel.where(F.col("process_dt") >= F.lit(first))
    if last is not None:
        sel = sel.where(F.col("process_dt") <= F.lit(last))
    latest = sel.agg(F.max("process_dt").alias("as_of")).where(F.col("as_of").isNotNull())
    caption = F.concat(F.lit("Figures for "), F.date_format("as_of", "dd/MM/yyyy"),
                       F.lit(" · unit: VND · rates % a year"))
    return latest.select("as_of", caption.alias("caption"))


def data_freshness(summary: DataFrame) -> DataFrame:
    """Rows written per business date and which date is the newest."""
    per_day = summary.groupBy("process_dt").agg(F.count(F.lit(1)).alias("rows"))
    newest = summary.select(F.max("process_dt")).scalar()
    return per_day.select("process_dt", "rows", (F.col("process_dt") == newest).alias("is_latest"))


def month_end_funding_pack(summary: DataFrame) -> DataFrame:
    """The summary rows of the last published date of every month."""
    per_month = Window.partitionBy(month_start("process_dt"))
    return (summary.withColumn("_last", F.max("process_dt").over(per_month))
                   .where(F.col("process_dt") == F.col("_last"))
                   .select(month_start("process_dt").alias("month"), *SUMMARY_COLUMNS))
