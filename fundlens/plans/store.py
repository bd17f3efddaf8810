"""The published summary table and the run log of the publishing jobs.

Both live in one versioned store: a run's rows and its log records become
visible together, whole dates at a time, and a run stopped on the way changes
nothing that readers see.  Each row carries the ``run_id`` of the run that
wrote it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens import schemas
from fundlens.functions.rules import day_key
from fundlens.sources.versioned import WHOLE, Staged, VersionedStore

PUBLISHED = T.StructType(schemas.SUMMARY.fields + [
    T.StructField("day_key", T.IntegerType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("rec_created_dt", T.TimestampNTZType(), True),
])
MAX_LOG_FILES = 50  # beyond this many appends the log is rewritten as one


def new_run_id() -> str:
    return uuid.uuid4().hex


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


@dataclass
class RunRecord:
    procedure_name: str
    process_dt: date | None
    start_time: datetime
    end_time: datetime | None
    is_successful: bool | None
    error_log: str | None


def error_text(message: str, detail: str | None = None, context: str | None = None) -> str:
    """``ERROR: m | DETAIL: d | CONTEXT: c``; an empty detail or missing context is left out."""
    parts = [f"ERROR: {message}"]
    if detail:
        parts.append(f"DETAIL: {detail}")
    if context:
        parts.append(f"CONTEXT: {context}")
    return " | ".join(parts)


class SummaryStore:
    """Published summary and run log under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.tables = VersionedStore(spark, self.path)

    # summary ---------------------------------------------------------------
    def read_published(self) -> DataFrame:
        return self.tables.read("summary", PUBLISHED)

    def read(self) -> DataFrame:
        """The published summary in its report columns."""
        return self.read_published().select(*schemas.SUMMARY_COLUMNS)

    def stage_dates(self, rows: DataFrame, run_id: str, created: datetime) -> Staged:
        """Write summary rows that will replace their dates whole; other dates stay untouched."""
        return self.tables.stage("summary", rows.select(
            *schemas.SUMMARY_COLUMNS, day_key().alias("day_key"), F.lit(run_id).alias("run_id"),
            F.lit(created.isoformat()).cast("timestamp_ntz").alias("rec_created_dt")))

    def replace_dates(self, rows: DataFrame, run_id: str, created: datetime) -> None:
        """Replace every date present in ``rows`` whole, in one step."""
        self.tables.commit(self.stage_dates(rows, run_id, created))

    def publish(self, rows: DataFrame | None, run_id: str, created: datetime, records: list[RunRecord],
                drop: Iterable[date] = ()) -> None:
        """Replace dates, empty the ones to ``drop`` and log the run, all in one step."""
        staged = [] if rows is None else [self.stage_dates(rows, run_id, created)]
        staged += self._stage_log(records)
        drop = list(drop)
        if staged or drop:
            self.tables.commit(*staged, drop={"summary": drop})

    def date_completeness(self, expected_ids: list[int]) -> DataFrame:
        """Per published date: whether it holds every expected line from exactly one run."""
        pub = self.read_published()
        return pub.groupBy("process_dt").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("funding_id").alias("lines"),
            F.count_distinct("run_id").alias("runs"),
            F.count_if(~F.col("funding_id").isin(expected_ids)).alias("unexpected"),
        ).select("process_dt",
                 ((F.col("rows") == len(expected_ids)) & (F.col("lines") == len(expected_ids))
                  & (F.col("runs") == 1) & (F.col("unexpected") == 0)).alias("complete"))

    # run log ---------------------------------------------------------------
    def read_log(self) -> DataFrame:
        return self.tables.read("run_log", schemas.RUN_LOG)

    def _stage_log(self, records: list[RunRecord]) -> list[Staged]:
        if not records:
            return []
        log = self.read_log()
        top = log.agg(F.max("log_id")).first()[0] or 0
        rows = [(top + i + 1, r.procedure_name, r.process_dt, r.start_time, r.end_time, r.is_successful,
                 r.error_log, r.end_time or r.start_time) for i, r in enumerate(records)]
        new = self.spark.createDataFrame(rows, schemas.RUN_LOG).coalesce(1)
        crowded = self.tables.layers("run_log").get(WHOLE, 0) >= MAX_LOG_FILES
        return [self.tables.stage("run_log", log.unionByName(new).coalesce(1) if crowded else new,
                                  append=not crowded, dated=False)]

    def append_log(self, records: list[RunRecord]) -> None:
        """Append run records with ids following the current maximum."""
        if records:
            self.tables.commit(*self._stage_log(records))
