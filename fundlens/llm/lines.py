"""Line dedup across documents: cuckoo filters in front of exact, reversible reference counts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..operators.skew import spread_join

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
KEYS_PER_SHARD = 100_000
MAX_FILTER_BYTES = 64 << 20
SPACE = " \t\n\x0b\x0c\r"


class CuckooFilter:
    """Approximate set of 16-byte keys with deletion: four 16-bit fingerprints per bucket."""

    SLOTS = 4

    def __init__(self, expected: int):
        self.size = 1 << max(2, int(np.ceil(np.log2(max(1, expected) / (0.8 * self.SLOTS)))))
        self.table = np.zeros((self.size, self.SLOTS), np.uint16)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        halves = keys.view("<u8").reshape(-1, 2)
        prints = (halves[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = (halves[:, 0] % np.uint64(self.size)).astype(np.int64)
        return prints, first, first ^ self._jump(prints)

    def _jump(self, prints):
        return (np.asarray(prints, np.int64) * 0x5BD1E995) % self.size

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False when the filter is too full and must be rebuilt larger."""
        for mark, one, two in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in (one, two):
                room = np.flatnonzero(self.table[bucket] == 0)
                if len(room):
                    self.table[bucket, room[0]] = mark
                    break
            else:
                bucket = two
                for kick in range(500):
                    slot = kick % self.SLOTS
                    mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
                    bucket ^= int(self._jump(mark))
                    room = np.flatnonzero(self.table[bucket] == 0)
                    if len(room):
                        self.table[bucket, room[0]] = mark
                        break
                else:
                    return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted before."""
        for mark, one, two in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in (one, two):
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """For each key: False if it is surely absent."""
        prints, one, two = self._places(keys)
        return ((self.table[one] == prints[:, None]) | (self.table[two] == prints[:, None])).any(axis=1)

    @classmethod
    def build(cls, keys: np.ndarray) -> CuckooFilter:
        expected = max(1, len(keys) // 16)
        made = cls(expected)
        while not made.insert(keys):
            expected *= 2
            made = cls(expected)
        return made


def line_key(line: str, min_length: int = MIN_LENGTH) -> bytes | None:
    """Digest of a line without outer white space and ASCII case; None for lines too short to count."""
    line = line.strip(SPACE)
    return hashlib.md5(line.encode().lower()).digest() if len(line) >= min_length else None


def line_references(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The exact reference table: one row (key, doc_id, n = 1) per distinct long line of a document."""

    def keys(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, doc_id) for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"])
                    for key in {line_key(x, min_length) for x in (text or "").split("\n")} - {None}]
            yield pd.DataFrame(rows, columns=["key", "doc_id"]).astype({"doc_id": "Int64"}).assign(n=1)

    return documents.select("doc_id", "text").mapInPandas(keys, "key binary, doc_id long, n long")


def update_references(references: DataFrame, inserted: DataFrame | None = None,
                      deleted: DataFrame | None = None) -> DataFrame:
    """References after documents came or went; deleting what was inserted restores the earlier table."""
    for documents, sign in ((inserted, 1), (deleted, -1)):
        if documents is not None:
            references = references.unionByName(line_references(documents).withColumn("n", F.lit(sign).cast("long")))
    return references.groupBy("key", "doc_id").agg(F.sum("n").alias("n")).filter("n > 0")


def shared_lines(references: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Keys held by enough documents, with the largest doc_id, which keeps its lines."""
    return references.groupBy("key").agg(F.sum("n").alias("n_documents"), F.max("doc_id").alias("keeper")).filter(
        F.col("n_documents") >= min_documents)


def build_filters(shared: DataFrame, shards: int) -> DataFrame:
    """One cuckoo filter per shard of the keys."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        table = CuckooFilter.build(np.frombuffer(b"".join(group["key"]), np.uint8).reshape(-1, 16)).table
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "cells": [table.tobytes()]})

    shard = F.pmod(F.conv(F.substring(F.hex("key"), 1, 8), 16, 10).cast("long"), F.lit(shards)).cast("int")
    return shared.select("key", shard.alias("shard")).groupBy("shard").applyInPandas(build, "shard int, cells binary")


def _possible(references: DataFrame, shared: DataFrame, n_shared: int) -> DataFrame:
    """References that the filters can't rule out; all of them where the filters would be too large to send."""
    if n_shared * 8 > MAX_FILTER_BYTES:
        return references
    shards = n_shared // KEYS_PER_SHARD + 1
    filters = {}
    for row in build_filters(shared, shards).collect():  # at most MAX_FILTER_BYTES
        filters[row["shard"]] = bytes(row["cells"])
    sent = references.sparkSession.sparkContext.broadcast(filters)

    def screen(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready = {}
        for shard, cells in sent.value.items():
            ready[shard] = made = CuckooFilter(0)
            made.table = np.frombuffer(cells, np.uint16).reshape(-1, CuckooFilter.SLOTS)
            made.size = len(made.table)
        for batch in batches:
            keys = np.frombuffer(b"".join(batch["key"]), np.uint8).reshape(-1, 16)
            shard = np.ascontiguousarray(keys[:, :4]).view(">u4").ravel() % shards
            keep = np.zeros(len(keys), bool)
            for number, made in ready.items():
                rows = np.flatnonzero(shard == number)
                if len(rows):
                    keep[rows] = made.contains(np.ascontiguousarray(keys[rows]))
            yield batch[keep].astype({"doc_id": "Int64"})

    return references.mapInPandas(screen, references.schema)


def dedup_lines(documents: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop long lines that many documents share, except in the document with the largest doc_id.

    Returns doc_id, text (the lines that stay), n_lines, n_dropped and the columns to `carry`. Each row
    counts as a document; a null or empty text is one empty line. Rows without
    a doc_id count too but never keep a shared line unless no holder has one.
    Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(*carry).alias("carried"))
    references = line_references(documents, min_length)
    shared = cut_lineage(shared_lines(references, min_documents))
    possible = cut_lineage(_possible(references, shared, shared.count()))
    drops = spread_join(possible, shared, "key", F.hash("doc_id")).filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    per_document = drops.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("key").alias("drop"))
    joined = documents.join(per_document, F.col("doc_id").eqNullSafe(F.col("of")), "left")

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def clean(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, drops):
            lines = kept = (text or "").split("\n")
            if drop is not None:
                gone = set(map(bytes, drop))
                kept = [x for x in lines if line_key(x, min_length) not in gone]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return joined.select("doc_id", "carried", clean("text", "drop").alias("cleaned")).select(
        "doc_id", "cleaned.*", *(F.col("carried")[name].alias(name) for name in carry))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of the remaining text of every document."""
    return dedup_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
