"""Streaming monitors of the run log and of feed lateness (stateful aggregations)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.operators.quality import run_business_date
from fundlens.streaming.snapshots import raw_stream, stream_source_path


def run_monitor(log: DataFrame) -> DataFrame:
    """Runs, failures and latest outcome per business date and job (works on streams)."""
    not_ok = F.when(F.col("is_successful") == F.lit(True), 0).otherwise(1)
    return (log.groupBy(run_business_date().alias("business_dt"), "procedure_name")
               .agg(F.count(F.lit(1)).alias("runs"), F.sum(not_ok).cast("bigint").alias("failures"),
                    F.max(F.struct(F.col("start_time").alias("t"), not_ok.alias("bad"))).alias("_last"))
               .select("business_dt", "procedure_name", "runs", "failures",
                       F.col("_last.t").alias("last_start"), (F.col("_last.bad") == 0).alias("last_ok")))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Raw rows, late rows and the greatest lateness per book and business date (works on streams)."""
    due = F.to_timestamp(F.date_add("process_dt", 1)).cast("timestamp_ntz")
    lateness_s = F.unix_micros(F.col("extract_ts").cast("timestamp")) - F.unix_micros(due.cast("timestamp"))
    return (raw.withColumn("_late_us", lateness_s)
               .groupBy("book", "process_dt")
               .agg(F.count(F.lit(1)).alias("raw_rows"),
                    F.count_if(F.col("_late_us") > 24 * 3600 * 1_000_000).alias("late_rows"),
                    (F.max("_late_us") / 3_600_000_000.0).alias("max_lateness_hours")))


def _run_complete(agg: DataFrame, out_path: str) -> DataFrame:
    """Run a streaming aggregation over all available input; keep the final table in ``out_path``."""
    spark = agg.sparkSession
    table = os.path.join(out_path, "result")
    query = (agg.writeStream.outputMode("complete")
             .foreachBatch(lambda df, _epoch: df.write.mode("overwrite").parquet(table))
             .option("checkpointLocation", os.path.join(out_path, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table)


def stream_run_monitor(spark: SparkSession, run_log_path: str, out_path: str) -> DataFrame:
    log = spark.readStream.schema(schemas.RUN_LOG).parquet(stream_source_path(spark, run_log_path))
    return _run_complete(run_monitor(log), out_path)


def stream_late_arrivals(spark: SparkSession, deposits_path: str, loans_path: str, out_path: str) -> DataFrame:
    return _run_complete(late_arrivals(raw_stream(spark, deposits_path, loans_path)), out_path)
