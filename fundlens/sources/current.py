"""The current snapshot table: kept up to date from batches of raw rows.

Every batch adds the versions it brings.  The rows of the dates it touches are
then worked out again from all versions seen so far and replace the old ones,
in the same commit.  So batches may come in any order and size, or twice, and
a stop at any point loses nothing: the table is always what one merge of all
batches would give.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens import schemas
from fundlens.operators.snapshots import (MergedSnapshots, fold_versions, merged_from_versions, raw_versions,
                                          version_schema)
from fundlens.session import cut_lineage
from fundlens.sources.lines import LineCatalog
from fundlens.sources.versioned import VersionedStore

QUARANTINE = T.StructType(schemas.SNAPSHOT.fields + [T.StructField("reason", T.StringType())])
NO_ACCOUNT = "null_account_id"
MAX_LAYERS = 8  # a date spread over more batches than this is rewritten as one


class SnapshotTable:
    """Versions, quarantine and derived tables of one or both books.

    ``derive`` names further tables and how to get their rows from the merged
    rows of the touched dates, one by one; those of ``totals`` add rows up.
    """

    def __init__(self, spark: SparkSession, path: str, catalog: LineCatalog,
                 derive: dict[str, Callable[[MergedSnapshots], DataFrame]] | None = None,
                 totals: dict[str, Callable[[MergedSnapshots], DataFrame]] | None = None):
        self.tables = VersionedStore(spark, path)
        self.catalog = catalog
        self.totals = totals or {}
        self.derive = {"quarantine": lambda merged: merged.rejected} | (derive or {}) | self.totals

    def apply(self, batch: DataFrame) -> None:
        """Take in a batch of unified raw rows."""
        tables, schema = self.tables, version_schema()
        no_account = batch.where(F.col("account_id").isNull()).distinct()
        staged = [tables.stage("no_account", no_account, append=True)]
        incoming = tables.stage("versions", raw_versions(batch), append=True)
        dates, layers = incoming.partitions, tables.layers("versions")
        if dates:
            state = tables.read("versions", schema, staged=incoming)
            known = any(d in layers for d in dates)
            if known:
                state = cut_lineage(fold_versions(tables.read("versions", schema, dates).unionByName(state)))
            if any(layers.get(d, 0) >= MAX_LAYERS for d in dates):
                incoming = tables.stage("versions", state)
            merged = merged_from_versions(state, self.catalog)
            for name, rows in self.derive.items():
                part = tables.stage(name, rows(merged), in_place=not known and name not in self.totals)
                # a touched date that has no rows left must lose its old ones
                staged.append(part)
        gone = {name: [d for d in dates if d not in next(s.partitions for s in staged if s.table == name)]
                for name in self.derive} if dates else {}
        tables.commit(incoming, *staged, drop=gone)

    def merged(self) -> MergedSnapshots:
        """Clean and rejected rows of everything taken in so far."""
        tables, schema, layers = self.tables, version_schema(), self.tables.layers("versions")
        several = [d for d, n in layers.items() if n > 1]
        # one batch holds each key once, so only dates of several batches need a merge
        state = tables.read("versions", schema, [d for d in layers if d not in set(several)])
        if several:
            state = state.unionByName(fold_versions(tables.read("versions", schema, several)))
        return merged_from_versions(state, self.catalog)

    def quarantine(self) -> DataFrame:
        """Every rejected key and every row without an account, with the reasons."""
        rejected = self.tables.read("quarantine", QUARANTINE)
        no_account = self.tables.read("no_account", schemas.SNAPSHOT).distinct()
        return rejected.unionByName(no_account.withColumn("reason", F.lit(NO_ACCOUNT)))
