"""Run-log monitoring: status cards, history and failure streaks of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.numeric import whole_seconds_between
from fundlens.operators.quality import SUMMARY_PROCEDURES, run_business_date


def _ok() -> F.Column:
    return F.coalesce(F.col("is_successful"), F.lit(False))


def _latest_rows(log: DataFrame) -> DataFrame:
    latest = log.select(F.max("start_time")).scalar()
    return log.where(F.col("start_time") == latest)


def latest_run_status(log: DataFrame) -> DataFrame:
    """Latest start time and 'OK' only if every run started then succeeded."""
    status = F.when(F.bool_and(_ok()), F.lit("OK")).otherwise(F.lit("FAILED"))
    return _latest_rows(log).agg(F.max("start_time").alias("start_time"), status.alias("status"))


def failed_run_count(log: DataFrame) -> DataFrame:
    """Runs that did not succeed; NULL when there are none."""
    n = F.count_if(~_ok())
    return log.agg(F.when(n > 0, n).cast("bigint").alias("failed"))


def latest_run_duration(log: DataFrame) -> DataFrame:
    """Seconds from the latest start to the greatest end among runs started then."""
    return _latest_rows(log).agg(
        whole_seconds_between(F.max("start_time"), F.max("end_time")).cast("bigint").alias("seconds"))


def run_history(log: DataFrame) -> DataFrame:
    """Every run with its result label and duration, newest first."""
    return (log.select("log_id", "procedure_name", "process_dt", "start_time",
                       F.when(F.col("is_successful"), F.lit("OK")).otherwise(F.lit("Error")).alias("result"),
                       whole_seconds_between(F.col("start_time"), F.col("end_time")).cast("bigint").alias("seconds"),
                       "error_log")
               .orderBy(F.col("start_time").desc(), F.col("log_id").desc()))


def run_failure_streaks(log: DataFrame) -> DataFrame:
    """Maximal runs of consecutive unsuccessful executions per job, and the recovery time.

    Every success opens a new group, and the failures after it share its
    group number; a streak recovers at the next success (group + 1).  The
    group number is a running count of successes in (start_time, log_id)
    order, computed in two levels so that no job's whole history sits in one
    task: a running count inside each job-day, plus the successes of the
    job's earlier days from a per-day summary (one row per job and day).
    The streaks themselves are aggregations, combined map-side.
    """
    ok = F.coalesce(F.col("is_successful") == F.lit(True), F.lit(False))
    rows = log.select("procedure_name", "log_id", "start_time", ok.alias("_ok"),
                      F.to_date("start_time").alias("_day"))
    in_day = (Window.partitionBy("procedure_name", "_day").orderBy("start_time", "log_id")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_local", F.sum(F.col("_ok").cast("int")).over(in_day))
    days = rows.groupBy("procedure_name", "_day").agg(F.sum(F.col("_ok").cast("int")).alias("_day_ok"))
    before = (Window.partitionBy("procedure_name").orderBy("_day")
                    .rowsBetween(Window.unboundedPreceding, -1))
    offsets = days.select("procedure_name", "_day",
                          F.coalesce(F.sum("_day_ok").over(before), F.lit(0)).alias("_offset"))
    numbered = (rows.join(offsets, ["procedure_name", "_day"])
                    .withColumn("_grp", F.col("_offset") + F.col("_local")))
    pos = F.struct("start_time", "log_id")
    streaks = (numbered.where(~F.col("_ok"))
                       .groupBy("procedure_name", "_grp")
                       .agg(F.min_by("log_id", pos).alias("first_log_id"),
                            F.max_by("log_id", pos).alias("last_log_id"),
                            F.count(F.lit(1)).alias("runs"),
                            F.min("start_time").alias("first_start"),
                            F.max("start_time").alias("last_start")))
    recoveries = (numbered.where(F.col("_ok"))
                          .select("procedure_name", (F.col("_grp") - 1).alias("_grp"),
                                  F.col("start_time").alias("recovered_at")))
    return (streaks.join(recoveries, ["procedure_name", "_grp"], "left")
                   .select("procedure_name", "first_log_id", "last_log_id", "runs", "first_start",
                           "last_start", "recovered_at"))


def published_run_lineage(summary: DataFrame, run_log: DataFrame) -> DataFrame:
    """The run that wrote each published date: its latest successful summary run, NULLs if none is logged."""
    runs = run_log.where(F.col("procedure_name").isin(SUMMARY_PROCEDURES) & F.col("is_successful"))
    writer = runs.groupBy(run_business_date().alias("process_dt")).agg(
        F.max(F.struct("start_time", "log_id", "procedure_name", "end_time")).alias("w"))
    return summary.select("process_dt").distinct().join(writer, "process_dt", "left").select(
        "process_dt", F.col("w.log_id").alias("log_id"), F.col("w.procedure_name").alias("procedure_name"),
        F.col("w.start_time").alias("started_at"), F.col("w.end_time").alias("written_at"))
