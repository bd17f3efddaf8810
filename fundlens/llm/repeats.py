"""Removal of long byte strings that occur more than once in a corpus.

Suffixes are ordered by (a 64-bit code of) their first `length` bytes, then by
position: a suffix has a previous factor of that length exactly when a smaller
position with an equal beginning stands before it. The order is split into
ranges, so no task ever holds more than a share of the suffixes. Stretches
whose sampled grams occur nowhere else are left out before, and texts are only
moved where something in them may repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .batches import ROWS, map_in_small_frames
from .hashing import span_hashes
from .membership import possible_members

LENGTH = 400
GRAM = 64
SUFFIXES = 500_000  # per block of documents and per range of the suffix order


def substring_hashes(data: bytes, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size the 64-bit hash of every substring of that size."""
    return span_hashes(np.frombuffer(data, np.uint8), [(slice(None, -size), slice(size, None)) for size in sizes])


def segments(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of suffixes whose first `length` bytes share their smallest gram: (gram, seg, before, after, start, count).

    The place of the smallest gram depends on those bytes alone, so equal
    strings lie at the same distance from equal grams. `seg` identifies all
    bytes of the run. A string around the gram holds at least half of the other
    bytes before it or after it: `before` and `after` identify the gram with
    these. Where the run is too short on one side, both are those of the other.
    """
    gram_size = min(GRAM, length)
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    grams, = substring_hashes(data, (gram_size,))
    width = length - gram_size + 1
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        low = np.minimum(low[:len(low) - step], low[step:])
        covered += step
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edges = np.flatnonzero(np.r_[True, np.diff(anchor) != 0, True])
    start, count, anchor = edges[:-1], np.diff(edges), anchor[edges[:-1]]
    seg = np.array([xxhash.xxh3_64_intdigest(data[s:s + n + length - 1], seed=int(a - s))
                    for s, n, a in zip(start.tolist(), count.tolist(), anchor.tolist())], np.uint64)
    half = (length - gram_size + 1) // 2
    low, high = anchor - half, anchor + gram_size + half
    before, after = span_hashes(np.frombuffer(data, np.uint8), [
        (np.maximum(low, 0), anchor + gram_size), (anchor, np.minimum(high, len(data)))])
    has_before, has_after = low >= start, high <= start + count + length - 1
    before, after = np.where(has_before, before, after), np.where(has_after, after, before)
    return grams[anchor].view(np.int64), seg.view(np.int64), before.view(np.int64), after.view(np.int64), start, count


def pack_places(places: np.ndarray) -> bytes:
    """Rising 32-bit numbers as their steps, all lowest bytes first: the other bytes are mostly zero and compress away."""
    return np.diff(places, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_places(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def _occurrences(documents: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [segments((text or "").encode(), length) for text in batch["text"]]
            rows = np.repeat(np.arange(len(parts)), [len(gram) for gram, *_ in parts])
            gram, seg, before, after, start, count = (
                np.concatenate([np.empty(0, np.int64), *column]) for column in (zip(*parts) if parts else [()] * 6))
            yield pd.DataFrame({"gram": gram, "seg": seg, "before": before, "after": after, "doc_id": batch["doc_id"].astype("Int64").array[rows],
                                "version": batch["version"].to_numpy()[rows], "start": start, "suffixes": count})

    return map_in_small_frames(documents, find, pa.schema(
        [(name, pa.int64()) for name in ("gram", "seg", "before", "after", "doc_id", "version")] + [("start", pa.int32()), ("suffixes", pa.int32())]))


def _repeated_places(documents: DataFrame, classes: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The suffixes, as (gram, seg, places), whose first `length` bytes also start another suffix of the given segments.

    Blocks of documents deal their suffixes out over ranges of the suffix order. A range sorts its suffixes by
    their first bytes, then by position, so the previous smaller position of a suffix with an equal beginning
    stands right before it: its longest previous factor has at least `length` bytes. Suffixes travel as packed
    arrays and each block sends a beginning once, so a passage of very many documents fills no range.
    """
    count = max(1, -(-(classes.agg(F.sum("suffixes")).first()[0] or 0) // SUFFIXES))
    owner = lambda doc_id: F.coalesce(doc_id, F.lit(-1 << 63)).alias("owner")
    wanted = classes.groupBy(owner(F.col("first.doc_id")), F.col("first.version").alias("version")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("first.start").alias("start"), "suffixes", "gram", "seg"))).alias("parts"))
    wanted = cut_lineage(wanted.withColumn("block", F.pmod(F.xxhash64("owner", "version"), F.lit(count))))
    may_hold = possible_members(wanted.select(F.xxhash64("owner", "version")))
    texts = documents.select(owner(F.col("doc_id")), "version", "text").filter(may_hold(F.xxhash64("owner", "version")))
    texts = texts.join(wanted, ["owner", "version"]).dropDuplicates(["owner", "version"])

    def send(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["owner", "version"])
        suffixes, owners = [], []
        for owner, text, parts in zip(docs["owner"], docs["text"], docs["parts"]):
            every, = substring_hashes(text.encode(), (length,))
            suffixes += [every[p["start"]:p["start"] + p["suffixes"]] for p in parts]
            owners.append(np.full(sum(p["suffixes"] for p in parts), owner, np.int64))
        suffixes, owners = np.concatenate(suffixes), np.concatenate(owners)
        sent, first, which, times = np.unique(suffixes, return_index=True, return_inverse=True, return_counts=True)
        known = times[which] > 1
        if keep_first:
            known[first] = False
        target = (sent % np.uint64(count)).astype(np.int64)
        order = np.lexsort((first, target))
        edges = np.flatnonzero(np.diff(target[order], prepend=-1, append=-1))
        block = docs["block"].iloc[0]
        rows = [(int(target[order[low]]), block, sent[order[low:high]].tobytes(), owners[first[order[low:high]]].tobytes(),
                 pack_places(first[order[low:high]]), b"") for low, high in zip(edges, edges[1:])]
        rows.append((block, block, b"", b"", b"", np.flatnonzero(known).astype(np.uint32).tobytes()))
        return pd.DataFrame(rows, columns=["range", "block", "suffixes", "owners", "places", "known"])

    def match(sent: pd.DataFrame) -> pd.DataFrame:
        suffixes, owners = (np.frombuffer(b"".join(sent[name]), kind) for name, kind in (("suffixes", np.uint64), ("owners", np.int64)))
        places = np.concatenate([unpack_places(packed) for packed in sent["places"]])
        sizes = sent["places"].map(len).to_numpy() // 4
        order = np.lexsort((np.repeat(sent["block"].to_numpy(), sizes), owners, suffixes))
        equal = suffixes[order[1:]] == suffixes[order[:-1]]
        again = np.zeros(len(order), bool)
        again[order[1:][equal]] = True
        if not keep_first:
            again[order[:-1][equal]] = True
        edges = np.cumsum(sizes)[:-1]
        found = [known + part[hit].tobytes() for known, part, hit in zip(
            sent["known"], np.split(places, edges), np.split(again, edges))]
        out = pd.DataFrame({"block": sent["block"], "hits": found})
        return out[out["hits"].map(len) > 0]

    def name(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        parts = [p for row in docs.sort_values(["owner", "version"])["parts"] for p in row]
        hits = np.unique(np.frombuffer(b"".join(answers["hits"]), np.uint32)).astype(np.int64)
        edges = np.cumsum([0, *(p["suffixes"] for p in parts)])
        bounds = np.searchsorted(hits, edges)
        return pd.DataFrame([(p["gram"], p["seg"], hits[low:high] - edge) for p, edge, low, high in zip(
            parts, edges, bounds, bounds[1:]) if low < high], columns=["gram", "seg", "places"])

    sent = texts.groupBy("block").applyInPandas(
        send, "range long, block long, suffixes binary, owners binary, places binary, known binary")
    answers = sent.groupBy("range").applyInPandas(match, "block long, hits binary")
    return wanted.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        name, "gram long, seg long, places array<int>")


def remove_repeats(documents: DataFrame, length: int = LENGTH, keep_first: bool = True,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut every byte that a repeated string of `length` bytes covers.

    With `keep_first` the earliest copy (by doc_id, then place) stays. Returns
    doc_id, kept (the remaining bytes), text (their whole characters), n_bytes, n_removed, n_spans and the columns to `carry`. Null
    texts count as empty, and strings never cross documents. Rows that repeat
    both doc_id and text count as copies of each other but are cut alike.
    Other columns are ignored.
    """
    carried = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"),
                               F.struct(*carry).alias("carried"))
    documents = carried.drop("carried")
    every = _occurrences(documents, length).persist(StorageLevel.DISK_ONLY)  # read twice, then dropped
    # Most grams occur only once; their segments hold nothing that repeats and go no further.
    may_repeat = possible_members(every.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram"))
    found = cut_lineage(every.filter(may_repeat(F.col("gram"))))
    every.unpersist()
    classes = cut_lineage(found.groupBy("gram", "seg").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "start")).alias("first"),
        F.first("suffixes").alias("suffixes"), F.first("before").alias("before"), F.first("after").alias("after")))
    halves = classes.select("gram", "seg", F.explode(F.array_distinct(F.array("before", "after"))).alias("half"))
    shared = halves.groupBy("half").agg(F.min("seg").alias("low"), F.max("seg").alias("high")).filter("low < high")
    alike = halves.join(shared.select("half"), "half").select("gram", "seg").distinct()
    partial = _repeated_places(documents, classes.drop("before", "after").join(alike, ["gram", "seg"]), length, keep_first)
    decided = cut_lineage(classes.join(partial, ["gram", "seg"], "left").filter("n > 1 OR places IS NOT NULL").select(
        "gram", "seg", "n", "first", "places"))
    cuts = found.join(decided, ["gram", "seg"])  # unique on the right, so Spark can split a frequent segment's rows
    whole = F.col("n") > 1
    if keep_first:
        whole &= F.struct("doc_id", "version", "start") != F.col("first")
    cuts = cuts.select("doc_id", "version", "start", F.when(whole, F.col("suffixes")).otherwise(0).alias("suffixes"),
                       F.coalesce("places", F.array().cast("array<int>")).alias("places")).filter("suffixes > 0 OR size(places) > 0")
    cuts = cuts.groupBy(F.col("doc_id").alias("of"), F.col("version").alias("of_version")).agg(
        F.collect_list(F.struct("start", "suffixes", "places")).alias("cuts"))
    cuts = cut_lineage(cuts)
    may_change = possible_members(cuts.select(F.xxhash64("of", "of_version")))
    carried = carried.withColumn("changes", may_change(F.xxhash64("doc_id", "version")))
    joined = carried.filter("changes").join(
        cuts, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left").select("doc_id", "text", "carried", "cuts")
    joined = joined.unionByName(carried.filter("NOT changes").select(
        "doc_id", "text", "carried", F.lit(None).cast(joined.schema["cuts"].dataType).alias("cuts")))

    def cut_rows(texts: list[str | None], cuts: list[list[dict] | None]) -> pa.StructArray:
        rows = []
        for text, parts in zip(texts, cuts):
            data = np.frombuffer((text or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            for part in parts or ():
                if part["suffixes"]:
                    change[part["start"]] += 1
                    change[part["start"] + part["suffixes"] + length - 1] -= 1
                else:
                    places = part["start"] + np.array(part["places"], np.int64)
                    change[places] += 1
                    change[places + length] -= 1
            gone = np.cumsum(change)[:-1] > 0
            kept = data[~gone].tobytes()
            rows.append((kept, kept.decode("utf-8", "ignore"), len(data), int(gone.sum()),
                         int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
        kinds = {"kept": pa.binary(), "text": pa.string(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64()}
        return pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], names=list(kinds))

    @F.arrow_udf("kept binary, text string, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, cuts in batches:  # a few rows at a time, as each text is held several times here
            for start in range(0, len(texts), ROWS):
                yield cut_rows(texts.slice(start, ROWS).to_pylist(), cuts.slice(start, ROWS).to_pylist())

    return joined.select("doc_id", "carried", cut("text", "cuts").alias("cut")).select(
        "doc_id", "cut.*", *(F.col("carried")[name].alias(name) for name in carry))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without any 400-byte string that occurs twice."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), keep_first=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
