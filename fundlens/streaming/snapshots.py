"""Continuous ingest of the snapshot feeds and live positions.

Both raw feeds are read as file streams with their declared schemas.  Each
micro-batch goes into the current snapshot table (``SnapshotTable``), whose
merge gives the same state however the rows are batched and however often a
batch is applied.  So a restart may repeat a batch, late rows correct their
dates, and no row is ever dropped for arriving late.  Positions of the dates
that a batch touches are replaced in the same commit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fundlens import schemas
from fundlens.operators.positions import all_positions, position_partials
from fundlens.operators.snapshots import unify_books
from fundlens.operators.summary import reused
from fundlens.sources.current import SnapshotTable
from fundlens.sources.lines import LineCatalog


def snapshot_table(spark: SparkSession, path: str, catalog: LineCatalog, with_positions: bool = False) -> SnapshotTable:
    """The snapshot table that a stream keeps under ``path``."""
    def positions(merged):
        return all_positions(reused(position_partials(merged.clean, catalog)), catalog)
    return SnapshotTable(spark, path, catalog, totals={"positions": positions} if with_positions else None)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """Path a file stream can watch: a landing folder as is, a single file as a one-file pattern."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    head, name = os.path.split(path.rstrip("/"))
    return os.path.join(head, f"{name[:-1]}[{name[-1]}]")


def raw_stream(spark: SparkSession, deposits_path: str, loans_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Both raw feeds as one stream with ``book`` and ``transfer_rate``."""
    def read(path, schema):
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(stream_source_path(spark, path))
    return unify_books(read(deposits_path, schemas.DEPOSIT_FEED), read(loans_path, schemas.LOAN_FEED))


def run_snapshot_stream(spark: SparkSession, deposits_path: str, loans_path: str, catalog: LineCatalog,
                        out_path: str, with_positions: bool = False, files_per_batch: int | None = None) -> SnapshotTable:
    """Process all available feed files and stop; restartable from ``out_path``'s checkpoint."""
    state = snapshot_table(spark, out_path, catalog, with_positions)
    query = (raw_stream(spark, deposits_path, loans_path, files_per_batch).writeStream
             .foreachBatch(lambda df, _epoch: state.apply(df))
             .option("checkpointLocation", os.path.join(out_path, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state


def stream_snapshot_ingest(spark, deposits_path, loans_path, catalog, out_path, files_per_batch=None) -> DataFrame:
    """Clean current rows after ingesting every available feed file."""
    state = run_snapshot_stream(spark, deposits_path, loans_path, catalog, out_path, False, files_per_batch)
    return state.merged().clean


def stream_funding_positions(spark, deposits_path, loans_path, catalog, out_path, files_per_batch=None) -> DataFrame:
    """Tenor, segment and book positions kept current as feed files arrive."""
    state = run_snapshot_stream(spark, deposits_path, loans_path, catalog, out_path, True, files_per_batch)
    return state.tables.read("positions", schemas.POSITIONS)
