"""Versioned tables: files are only ever added, and one small commit record says which of them are current.

Writers stage new files beside the old ones, then commit them.  Readers follow
the latest commit record, so they see a change whole or not at all, and a run
stopped at any point leaves only files that nobody reads.  One commit can
switch several tables of a store together.  A store takes one writer at a
time; a second one that commits meanwhile gets an error.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = ""  # partition name of tables that aren't split by date


@dataclass(frozen=True)
class Staged:
    """Files written but not yet current: the table, their folder and the partitions they hold."""

    table: str
    load: str
    partitions: tuple[str, ...]
    append: bool


class VersionedStore:
    """A folder of tables that change together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._read_stream = jvm.org.apache.commons.io.IOUtils.toString

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [f.getPath().getName() for f in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def version(self) -> int:
        """Number of the latest commit; 0 before the first."""
        return max((int(n[:-5]) for n in self._names(f"{self.path}/_commits") if n.endswith(".json")), default=0)

    def _record(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        if not version:
            return {}
        stream = self._fs.open(self._path(f"{self.path}/_commits/{version:010d}.json"))
        try:
            return json.loads(self._read_stream(stream, "UTF-8"))
        finally:
            stream.close()

    def current(self, version: int | None = None) -> dict[str, dict[str, list[str]]]:
        """For each table and partition, the folders that hold its rows."""
        return self._record(version).get("tables", {})

    def stage(self, table: str, rows: DataFrame, append: bool = False, dated: bool = True,
              in_place: bool = False) -> Staged:
        """Write rows beside the current ones.  Once committed they replace the partitions they touch, or join them.

        Tables are split by ``process_dt`` unless ``dated`` is off.  The rebalance hint splits a date with very
        many rows over several tasks and files, and merges small ones. Rows that were read from a dated table and
        only filtered or mapped already lie together by date: ``in_place`` writes them without moving them.
        """
        load = f"v{uuid.uuid4().hex}"
        folder = f"{self.path}/{table}/load={load}"
        if dated and in_place:
            rows.write.partitionBy("process_dt").parquet(folder, compression="zstd")
        elif dated:
            # every date costs a file, so even a small table is worth several tasks
            conf, key = rows.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
            before = conf.get(key)
            conf.set(key, "1KB")
            try:
                rows.hint("rebalance", F.col("process_dt")).write.partitionBy("process_dt").parquet(folder, compression="zstd")
            finally:
                conf.set(key, before)
        else:
            rows.write.parquet(folder, compression="zstd")
        found = tuple(n for n in self._names(folder) if n.startswith("process_dt=")) if dated else (WHOLE,)
        return Staged(table, load, found, append)

    def commit(self, *staged: Staged, drop: dict[str, Iterable[date | str]] | None = None) -> int:
        """Make staged files current, and dates (or partition names) to ``drop`` empty, all in one step."""
        version = self.version()
        record = self._record(version)
        tables, sizes = record.get("tables", {}), record.get("sizes", {})
        for table, dates in (drop or {}).items():
            for d in dates:
                tables.get(table, {}).pop(d if isinstance(d, str) else f"process_dt={d.isoformat()}", None)
        for part in staged:
            held = tables.setdefault(part.table, {})
            for name in part.partitions:
                held[name] = (held.get(name, []) if part.append else []) + [part.load]
            sizes[part.load] = len(part.partitions)
        used = {load for held in tables.values() for loads in held.values() for load in loads}
        sizes = {load: n for load, n in sizes.items() if load in used}
        record = self._path(f"{self.path}/_commits/{version + 1:010d}.json")
        draft = self._path(f"{self.path}/_commits/_{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        out.write(json.dumps({"tables": tables, "sizes": sizes}).encode())
        out.close()
        if self._fs.exists(record) or not self._fs.rename(draft, record):
            raise RuntimeError(f"another writer committed version {version + 1} of {self.path}")
        return version + 1

    def layers(self, table: str) -> dict[str, int]:
        """How many folders each partition of a table is spread over."""
        return {name: len(loads) for name, loads in self.current().get(table, {}).items()}

    def read(self, table: str, schema: T.StructType, partitions: Iterable[str] | None = None,
             version: int | None = None, staged: Staged | None = None) -> DataFrame:
        """The current rows of a table, of some partitions only if given; with ``staged``, only that one's rows."""
        held = {p: [staged.load] for p in staged.partitions} if staged else self.current(version).get(table, {})
        if partitions is not None:
            held = {p: held[p] for p in partitions if p in held}
        loads: dict[str, list[str]] = {}  # per folder, the partitions that it still holds
        for name, folders in held.items():
            for load in folders:
                loads.setdefault(load, []).append(name)
        if not loads:
            return self.spark.createDataFrame([], schema)
        root = f"{self.path}/{table}"
        rows = (self.spark.read.schema(T.StructType(schema.fields + [T.StructField("load", T.StringType())]))
                    .option("basePath", root).parquet(*[f"{root}/load={load}" for load in loads]))
        sizes = self._record(version).get("sizes", {})
        if any(len(names) < sizes.get(load, 0) for load, names in loads.items()):
            # some dates of a load were replaced since; this prunes their folders
            rows = rows.where(" OR ".join(
                f"(load = '{load}' AND process_dt IN ({', '.join('DATE' + repr(n.removeprefix('process_dt=')) for n in names)}))"
                for load, names in loads.items()))
        return rows.select(*schema.fieldNames())
