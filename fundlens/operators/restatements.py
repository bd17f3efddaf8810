"""The summary as it stood at many past times, worked out in one pass over the feeds.

A row version holds from its extract until the next extract of the same
account and date.  Each report date asks for the rows as of its own last
successful run, and a month has at most a few dozen such times.  So every
version is entered in the totals at the first time that sees it and taken out
again at the first that doesn't; adding up the entries to a given time gives
the totals as of then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.numeric import exact_mean
from fundlens.functions.rules import month_start
from fundlens.operators.classify import with_lines
from fundlens.operators.positions import MEASURES, PARTIAL_KEYS
from fundlens.operators.quality import last_good_runs
from fundlens.operators.snapshots import MERGE_ORDER, VALUES, check_versions
from fundlens.operators.summary import reused
from fundlens.schemas import (DEPOSIT_BOOK, LOAN_BOOK, MTD_AVERAGE, SNAPSHOT_COLUMNS, SUMMARY_RATE, WIDE_AMOUNT)
from fundlens.sources.lines import UNKNOWN_ID, LineCatalog

FIGURES = ["balance", "avg_balance_mtd", "acct_cnt", "interest_rate", "vof_cof_rate"]


def version_intervals(raw: DataFrame) -> DataFrame:
    """Every version of every account and date, with the time until which it was the latest."""
    keys = [*MERGE_ORDER, "extract_ts"]
    row = F.struct(*VALUES)
    versions = raw.where(F.col("account_id").isNotNull()).groupBy(*keys).agg(F.max(row).alias("hi"), F.min(row).alias("lo"))
    # The least row is only needed for the comparison, so it isn't moved on to the window.
    versions = versions.select(*keys, "hi", (~F.col("hi").eqNullSafe(F.col("lo"))).alias("conflict"))
    following = F.lead("extract_ts").over(Window.partitionBy(*MERGE_ORDER).orderBy("extract_ts"))
    return versions.withColumn("until", following).select(
        *[F.col(f"hi.{c}").alias(c) if c in VALUES else F.col(c) for c in SNAPSHOT_COLUMNS], "conflict", "until")


def _dated_entries(raw: DataFrame, times: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Summed measures per date, book, line and segment that join (or leave) the totals at each time of the month.

    ``times`` holds one row per month: its run times in order.  The number after the last one stands for now.
    """
    versions = version_intervals(raw).join(times, month_start("process_dt") == F.col("month"))

    def seen_from(ts: Column) -> Column:
        # most rows came before the month's first run, which needs no look at the others
        return F.when(ts <= F.get("times", F.lit(0)), F.lit(0)).otherwise(F.size(F.filter("times", lambda t: t < ts)))

    placed = versions.withColumn("enters", seen_from(F.col("extract_ts"))).withColumn(
        "leaves", F.when(F.col("until").isNotNull(), seen_from(F.col("until"))))
    visible = placed.where(F.col("leaves").isNull() | (F.col("enters") < F.col("leaves")))
    clean = check_versions(visible, catalog, keep=["enters", "leaves"]).clean
    moves = F.array_compact(F.array(F.struct(F.col("enters").alias("at"), F.lit(1).alias("sign")),
                                    F.when(F.col("leaves").isNotNull(), F.struct(F.col("leaves").alias("at"), F.lit(-1).alias("sign")))))
    rows = with_lines(clean, catalog).select("*", F.explode(moves).alias("m"))
    sign = F.col("m.sign")

    def total(name: str) -> Column:
        return F.sum(F.col(name).cast(WIDE_AMOUNT if name == "balance" else "decimal(10,2)") * sign)

    def known(name: str) -> Column:
        return F.sum(F.when(F.col(name).isNotNull(), sign).otherwise(0))

    return rows.groupBy(*PARTIAL_KEYS, F.col("m.at").alias("at")).agg(
        F.sum(sign).alias("n_rows"), total("balance").alias("bal_sum"), known("balance").alias("bal_n"),
        total("interest_rate").alias("ir_sum"), known("interest_rate").alias("ir_n"),
        total("transfer_rate").alias("tr_sum"), known("transfer_rate").alias("tr_n"))


def _summaries(partials: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Summary rows of each (report_dt, side) from the partials of its month to date.

    The same rules as the daily summary; each report date has its own view of
    the earlier days, so nothing is shared between the dates.  The input holds
    a few dozen rows per day seen from each report date.
    """
    report = ["report_dt", "side"]
    on_day = F.col("process_dt") == F.col("report_dt")
    unknown = (F.col("line_id") == UNKNOWN_ID) | ~catalog.is_known_id(F.col("line_id"))
    checks = partials.groupBy(*report).agg(
        F.sum(F.when(on_day & (F.col("book") == DEPOSIT_BOOK), F.col("n_rows")).otherwise(0)).alias("deposits"),
        F.sum(F.when(on_day & (F.col("book") == LOAN_BOOK), F.col("n_rows")).otherwise(0)).alias("loans"),
        F.sum(F.when(unknown, F.col("n_rows")).otherwise(0)).alias("unclassified"))
    targets = catalog.summary_targets(F.col("book"), F.col("line_id"), F.col("segment_code"))
    days = (partials.select(*report, "process_dt", F.explode(targets).alias("funding_id"), *MEASURES)
                    .where(F.col("funding_id").isNotNull())
                    .groupBy(*report, "process_dt", "funding_id").agg(*(F.sum(m).alias(m) for m in MEASURES)))
    day_total = F.when(F.col("bal_n") > 0, F.col("bal_sum"))
    lines = days.groupBy(*report, "funding_id").agg(
        F.round(F.try_divide(F.sum(day_total), F.count(day_total).cast("decimal(20,0)")), 2).cast(MTD_AVERAGE).alias("avg"),
        *(F.max(F.when(on_day, F.col(m))).alias(m) for m in MEASURES)).where(F.col("n_rows") > 0)
    empty = (F.col("bal_n") == 0) | (F.col("ir_n") == 0) | (F.col("tr_n") == 0)
    null_lines = lines.groupBy(*report).agg(F.count_if(empty).alias("null_lines"))
    valid = checks.join(null_lines, report, "left").where(
        (F.col("deposits") > 0) & (F.col("loans") > 0) & (F.col("unclassified") == 0) & (F.coalesce("null_lines", F.lit(0)) == 0))
    grid = valid.select(*report, F.explode(catalog.report_id_array()).alias("funding_id"))
    ir, tr = exact_mean(F.col("ir_sum"), F.col("ir_n"), 6), exact_mean(F.col("tr_sum"), F.col("tr_n"), 6)
    figures = dict(balance=F.col("bal_sum").cast("bigint"), avg_balance_mtd=F.col("avg"), acct_cnt=F.col("n_rows").cast("int"),
                   interest_rate=ir, vof_cof_rate=tr, margin=(tr - ir).cast(SUMMARY_RATE))
    return grid.join(lines, [*report, "funding_id"], "left").select(
        *report, "funding_id", *(F.coalesce(c, F.lit(0)).cast(t).alias(n) for (n, c), t in zip(
            figures.items(), ("bigint", MTD_AVERAGE, "int", SUMMARY_RATE, SUMMARY_RATE, SUMMARY_RATE))))


def as_of_last_run(raw: DataFrame, run_log: DataFrame, catalog: LineCatalog) -> DataFrame:
    """For every date with a successful run, its summary as of that run and as of now.

    One row per (process_dt, funding_id) that either has, with ``last_ok`` and
    the structs ``published`` and ``current``; a side whose date fails its
    checks is NULL throughout.
    """
    runs = last_good_runs(run_log).withColumn("month", month_start("process_dt"))
    times = runs.groupBy("month").agg(F.sort_array(F.collect_set("last_ok")).alias("times"))
    entries = reused(_dated_entries(raw, times, catalog))  # a few dozen rows a day; without it each check reads the feeds again
    place = F.array_position("times", F.col("last_ok")).cast("int") - 1
    views = runs.join(times, "month").select(
        F.col("process_dt").alias("report_dt"), "month", F.explode(F.array(
            F.struct(F.lit("published").alias("side"), place.alias("upto")),
            F.struct(F.lit("current").alias("side"), F.size("times").alias("upto")))).alias("v")).select("report_dt", "month", "v.*")
    seen = reused(entries.withColumn("month", month_start("process_dt")).join(views, "month")
                   .where((F.col("process_dt") <= F.col("report_dt")) & (F.col("at") <= F.col("upto")))
                   .groupBy("report_dt", "side", *PARTIAL_KEYS).agg(*(F.sum(m).alias(m) for m in MEASURES))
                   .where(F.col("n_rows") > 0))
    row = F.struct(*FIGURES, "margin")
    both = _summaries(seen, catalog).groupBy("report_dt", "funding_id").agg(
        F.max(F.when(F.col("side") == "published", row)).alias("published"),
        F.max(F.when(F.col("side") == "current", row)).alias("current"))
    return both.join(runs.select(F.col("process_dt").alias("report_dt"), "last_ok"), "report_dt").select(
        F.col("report_dt").alias("process_dt"), "funding_id", "last_ok", "published", "current")


def differs(left: Column, right: Column) -> Column:
    """Whether any published figure of two summary rows differs; NULLs are equal."""
    out = F.lit(False)
    for name in FIGURES:
        out = out | ~left[name].eqNullSafe(right[name])
    return out


def published_restatements(raw: DataFrame, run_log: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Every published figure that late or corrected rows have moved since its date's last successful run."""
    short = dict(zip(FIGURES, ("balance", "avg_mtd", "acct_cnt", "rate", "transfer_rate")))
    sides = as_of_last_run(raw, run_log, catalog)
    return sides.where(differs(F.col("published"), F.col("current"))).select(
        "process_dt", "funding_id", "last_ok",
        *(F.col(side)[name].alias(f"{side}_{label}") for name, label in short.items() for side in ("published", "current")))
