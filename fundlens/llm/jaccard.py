"""Exact near-duplicate join on the Jaccard similarity of word n-grams."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.skew import spread_join
from ..session import cut_lineage
from .batches import map_in_small_frames
from .hashing import span_hashes
from .membership import possible_members

COUNTERS = 1 << 20
SLICES = 64
CAP = (1 << 31) - 1  # counts only rank the n-grams, so the most common ones may tie
SLICE_BITS = 3
BLOCK_GRAMS = 1 << 20
SKETCH_BITS = 512
WIDE_BITS = 4096  # for sets of at least LONG_SET n-grams, which fill a small sketch
LONG_SET = 1000
PAIRS_PER_PART = 500
MAX_BROADCAST_PAIRS = 1_000_000  # about 50 MB; more pairs are joined by a shuffle


_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def ngrams(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a text; a shorter text is one n-gram."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    in_word = np.zeros(len(data) + 2, bool)
    np.logical_not(_IS_SPACE[data], out=in_word[1:-1])
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    if not len(edges):
        return np.empty(0, np.uint64)
    codes, = span_hashes(data, [(edges[::2], edges[1::2])])
    width = min(size, len(codes))
    mixed = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(codes) - width + 1 + i]
    return np.unique(mixed)


def _set_id(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.md5(grams.tobytes()).digest()[:8], "little", signed=True)


def parity_sketch(grams: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Whether each of `bits` hash buckets holds an odd number of n-grams, packed into 64-bit integers.

    An n-gram that only one of two sets has flips one bit, so two sketches never differ in more bits than the sets
    differ in n-grams.
    """
    buckets = (grams >> np.uint64(65 - bits.bit_length())).astype(np.int64)
    return np.packbits((np.bincount(buckets, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def _may_be_similar(x: str, y: str, percent: int, bits: int = SKETCH_BITS) -> Column:
    """False only for two sets (columns n and sketch under `x` and `y`) that differ in too many n-grams."""
    differing = " + ".join(f"bit_count({x}.sketch[{i}] ^ {y}.sketch[{i}])" for i in range(bits // 64))
    return F.expr(f"{100 + percent} * ({differing}) <= {100 - percent} * ({x}.n + {y}.n)")


def _gram_counts(documents: DataFrame, size: int) -> np.ndarray:
    """How often n-grams occur, by COUNTERS hash buckets: a table of fixed size for any corpus."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            grams = np.concatenate([np.empty(0, np.uint64), *(ngrams(t, size) for t in batch["text"])])
            total += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pd.DataFrame({"slice": range(SLICES), "counts": [np.minimum(x, CAP).astype("<i4").tobytes() for x in np.split(total, SLICES)]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, "<i4").astype(np.int64) for x in group["counts"])
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "counts": [np.minimum(total, CAP).astype("<i4").tobytes()]})

    schema = "slice int, counts binary"
    rows = documents.select("text").mapInPandas(count, schema).groupBy("slice").applyInPandas(add, schema).collect()
    found = {r["slice"]: np.frombuffer(r["counts"], "<i4") for r in rows}
    return np.concatenate([found.get(i, np.zeros(COUNTERS // SLICES, np.int32)) for i in range(SLICES)])


def similar_rows(block: list[np.ndarray], right: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a block are similar enough to one more set: a sparse product of incidence rows.

    The n-grams are the columns. Overlaps add up over one slice of columns after
    the other, and a set leaves as soon as its overlap so far and all its
    n-grams still to come can't reach the bound that the two sizes give.
    """
    rest = np.array([len(grams) for grams in block])
    need = -(-percent * (rest + len(right)) // (100 + percent))
    overlap, alive = np.zeros(len(block), np.int64), np.minimum(rest, len(right)) >= need
    row, column = np.repeat(np.arange(len(block)), rest), np.concatenate(block)
    part = column >> np.uint64(64 - SLICE_BITS)
    for number in range(1 << SLICE_BITS):
        cells = np.flatnonzero((part == number) & alive[row])
        rest -= np.bincount(row[cells], minlength=len(block))
        places = np.minimum(np.searchsorted(right, column[cells]), len(right) - 1)
        overlap += np.bincount(row[cells][right[places] == column[cells]], minlength=len(block))
        alive &= overlap + rest >= need
    return alive


def _without_unlike(pairs: DataFrame, wide: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those of long sets whose wide sketches (columns set_id and w) differ too much."""
    for end in ("a", "b"):  # unique on the right, so Spark can split the pairs of a frequent set
        pairs = pairs.join(wide.select(F.col("set_id").alias(end), F.col("w").alias(f"w_{end}")), end, "left")
    return pairs.filter(F.coalesce(_may_be_similar("w_a", "w_b", percent, WIDE_BITS), F.lit(True))).select("a", "b")


def _links(pairs: DataFrame, documents: DataFrame, examples: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids that are similar enough; `examples` names a document of each set.

    Texts take half the room of their n-grams, so texts are sent and the n-grams made where a pair is checked.
    Few pairs share their `a`, but very many may share their `b`: those are dealt out, each part with its own copy.
    """
    pairs = pairs.distinct()
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / PAIRS_PER_PART).alias("parts"))
    pairs = cut_lineage(pairs.join(parts, "b").select("a", "b", F.pmod(F.hash("a"), "parts").alias("part")))
    texts = documents.select(F.coalesce("doc_id", F.lit(0)).alias("of"), F.xxhash64("text").alias("version"), "text")
    small = pairs.count() <= MAX_BROADCAST_PAIRS

    def text_of(wanted: DataFrame, key: str, name: str) -> DataFrame:
        known = examples.withColumnRenamed("set_id", key).join(wanted, key)
        return texts.join(F.broadcast(known) if small else known, ["version", "of"]).select(
            *wanted.columns, F.col("text").alias(name))

    left = text_of(pairs, "a", "left")
    right = text_of(pairs.select("b", "part").distinct(), "b", "right")
    both = left.join(right.hint("merge"), ["b", "part"])

    def verify(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # the join leaves the pairs of one `b` together
            for _, pairs in batch.groupby("b", sort=False):
                right, block = ngrams(pairs["right"].iloc[0], size), []
                keep, held = [], 0
                for text in pairs["left"]:
                    block.append(ngrams(text, size))
                    held += len(block[-1])
                    if held > BLOCK_GRAMS:
                        keep.append(similar_rows(block, right, percent))
                        block, held = [], 0
                if block:
                    keep.append(similar_rows(block, right, percent))
                yield pairs.loc[np.concatenate(keep), ["a", "b"]]

    return cut_lineage(both.select("a", "b", "left", "right").mapInPandas(verify, "a long, b long").distinct())


def jaccard_components(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that links of at least `percent` % n-gram similarity connect.

    Returns doc_id, n_shingles, set_id (equal for equal n-gram sets),
    component_id (the smallest doc_id of the group), group_id (names the group
    also where ids are null or repeated; null without words) and version, the
    xxhash64 of the text. Other columns are ignored. Equal sets are compared
    once. Two sets can only be similar if their rarest n-grams meet, so those
    form the blocks, and only if their parity sketches are close, so texts are
    fetched for such pairs alone. In each block all sets are first compared with one pivot;
    then only pairs that aren't connected yet. Documents without words stand
    alone, and so do rows whose doc_id is null where no group holds an id.
    """
    documents = documents.select("doc_id", "text")
    counts = documents.sparkSession.sparkContext.broadcast(_gram_counts(documents, size))

    def describe(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                grams = ngrams(text, size)
                order = np.lexsort((grams, counts.value[(grams % np.uint64(COUNTERS)).astype(np.int64)]))
                rarest = grams[order[:len(grams) - -(-percent * len(grams) // 100) + 1]]
                rows.append((len(grams), _set_id(grams) if len(grams) else None, rarest.view(np.int64), parity_sketch(grams),
                             parity_sketch(grams, WIDE_BITS) if len(grams) >= LONG_SET else None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "rarest", "sketch", "wide"], dtype=object)
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            out.insert(1, "version", batch["version"])
            yield out.astype({"n_shingles": "int64", "set_id": "Int64"})

    described = cut_lineage(map_in_small_frames(documents.withColumn("version", F.xxhash64("text")), describe, pa.schema(
        [(name, pa.int64()) for name in ("doc_id", "version", "n_shingles", "set_id")]
        + [(name, pa.list_(pa.int64())) for name in ("rarest", "sketch", "wide")])))
    distinct = described.filter("set_id IS NOT NULL").dropDuplicates(["set_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    sets = cut_lineage(distinct.select("set_id", "version", F.coalesce("doc_id", F.lit(0)).alias("of"),
                                       F.struct(F.col("n_shingles").alias("n"), "sketch").alias("s"), "wide"))
    examples, sketches = sets.select("set_id", "version", "of"), sets.select("set_id", "s")
    wide = sets.filter("wide IS NOT NULL").select("set_id", F.struct("s.n", F.col("wide").alias("sketch")).alias("w"))
    blocks = distinct.select(F.explode("rarest").alias("gram"), "set_id", F.col("n_shingles").alias("n"))
    # Most n-grams occur in one set only and leave here.
    is_shared = possible_members(blocks.groupBy("gram").agg(F.count("*").alias("sets")).filter("sets > 1").select("gram"))
    blocks = cut_lineage(blocks.filter(is_shared(F.col("gram"))))
    distinct.unpersist()
    pivots = blocks.groupBy("gram").agg(F.min(F.struct("set_id", "n")).alias("p"), F.max("set_id").alias("last"),
                                        F.bit_xor("set_id").alias("members")).filter("p.set_id < last")
    # Near copies share many rare n-grams, whose blocks hold the same sets: one of these blocks is enough.
    pivots = pivots.groupBy("p", "last", "members").agg(F.min("gram").alias("gram")).select("gram", "p")
    blocks = cut_lineage(blocks.join(pivots, "gram"))  # unique on the right, so Spark can split a hot n-gram's sets
    similar_size = "100 * least({0}, {1}) >= " + str(percent) + " * greatest({0}, {1})"
    pairs = blocks.filter("set_id > p.set_id AND " + similar_size.format("n", "p.n")).select(
        F.col("set_id").alias("a"), F.col("p.set_id").alias("b")).distinct()
    for end in ("a", "b"):  # unique on the right, so Spark can split the pairs of a frequent pivot
        pairs = pairs.join(sketches.select(F.col("set_id").alias(end), F.col("s").alias(f"s_{end}")), end)
    pairs = pairs.filter(_may_be_similar("s_a", "s_b", percent)).select("a", "b")

    links = _links(_without_unlike(cut_lineage(pairs), wide, percent), documents, examples, size, percent)
    roots = connected_components(links)

    placed = spread_join(blocks, examples.join(roots, examples["set_id"] == roots["node"], "left").select(
        "set_id", F.coalesce("root", "set_id").alias("root")), "set_id", F.hash("gram"))
    placed = cut_lineage(placed.select("gram", "set_id", "n", "root"))
    mixed = placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    open_blocks = cut_lineage(placed.join(mixed.select("gram"), "gram", "left_semi").join(sketches, "set_id"))
    x, y = open_blocks.alias("x"), open_blocks.alias("y")
    rest = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.set_id") > F.col("y.set_id"))
                  & (F.col("x.root") != F.col("y.root")) & F.expr(similar_size.format("x.n", "y.n"))
                  & _may_be_similar("x.s", "y.s", percent))
    rest = cut_lineage(rest.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())
    rest = _without_unlike(rest, wide, percent)
    roots = connected_components(links.unionByName(_links(rest, documents, examples, size, percent)))

    members = described.groupBy("set_id").agg(F.min("doc_id").alias("first")).filter("set_id IS NOT NULL")
    members = members.join(roots, members["set_id"] == roots["node"], "left").select(
        "set_id", "first", F.coalesce("root", "set_id").alias("root"))
    smallest = members.groupBy("root").agg(F.min("first").alias("component"))
    members = members.join(smallest, "root").select("set_id", "component", "root")
    grouped = spread_join(described.filter("set_id IS NOT NULL"), members, "set_id", F.hash("doc_id")).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), "set_id", F.col("root").alias("group_id"), "version")
    return grouped.unionByName(described.filter("set_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "set_id", F.col("set_id").alias("group_id"), "version"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")
