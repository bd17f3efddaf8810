"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .bpe import PATTERN, encoder

CAPACITY = 2048
END_OF_TEXT = 0
ITEMS_PER_TASK = 200_000
NEARLY_FULL = 0.995
LONG_SPACE = 10_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
MEMBER = "struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long>"


@lru_cache(maxsize=2)
def _tokenizer(rank_file: str):
    from tiktoken import Encoding

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}
    return Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _token_ids(text: str, rank_file: str) -> list[int]:
    """Ids of a text; the library's pattern search breaks off on very long white space, our own encoder doesn't."""
    if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
        return encoder(rank_file).encode(text)
    return _tokenizer(rank_file).encode_ordinary(text)


def cut_documents(documents: DataFrame, rank_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most `capacity` tokens; of a longer document only the first piece may be shorter."""

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = np.array(_token_ids(text or "", rank_file) + [END_OF_TEXT], "<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, n, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for n, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(cut, PIECE)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item: longest first, each into the fullest bin that still takes it."""
    bins = np.empty(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, count = 0, 0  # bit r of open_rooms: some bin has exactly r tokens of room
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = open_rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = free[room].pop()
            if not free[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[item] = chosen
        if room > need:
            free[room - need].append(chosen)
            open_rooms |= 1 << (room - need)
    return bins


def _pack_partition(capacity: int):
    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        items = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()
        if items.empty:
            return
        bins = best_fit(items["filled"].to_numpy(), capacity)
        order = np.argsort(bins, kind="stable")
        filled, members = items["filled"].to_numpy()[order], items["members"].to_numpy()[order]
        edges = np.flatnonzero(np.r_[True, np.diff(bins[order]) > 0, True])
        for at in range(0, len(edges) - 1, 10_000):
            spans = list(zip(edges[at:at + 10_000], edges[at + 1:at + 10_001]))
            yield pd.DataFrame({"filled": [int(filled[a:b].sum()) for a, b in spans],
                                "members": [[m for group in members[a:b] for m in group] for a, b in spans]})

    return pack


def _emptiest(bins: DataFrame, count: int, capacity: int) -> int:
    """The largest fill up to which there are at most `count` bins, and at least half the capacity."""
    total, limit = 0, capacity // 2
    for row in bins.groupBy("filled").count().orderBy("filled").collect():  # at most one row per length
        total += row["count"]
        if total > count:
            break
        limit = max(limit, row["filled"])
    return limit


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack pieces into sequences: adds sequence_id and the offset of each piece.

    Partitions pack on their own. Nearly full bins are final; the others are
    merged, as items, into fewer partitions for another round. A task never
    takes more than about ITEMS_PER_TASK items. Once a round saves less than one
    bin in a hundred, one last task takes the emptiest bins: each task leaves at
    most one bin that is no more than half full, and two fuller ones never fit together.
    """
    pieces = cut_lineage(pieces)
    items = pieces.filter(F.col("length") < capacity).select(
        F.col("length").alias("filled"), F.array(F.struct(*pieces.columns)).alias("members"))
    full = pieces.filter(F.col("length") == capacity).select(
        F.col("length").alias("filled"), F.array(F.struct(*pieces.columns)).alias("members"))
    left, done = items.count(), [full]
    while left:
        tasks = -(-left // ITEMS_PER_TASK)
        bins = cut_lineage(items.repartition(tasks).mapInPandas(
            _pack_partition(capacity), f"filled long, members array<{MEMBER}>"))
        items = bins.filter(F.col("filled") < NEARLY_FULL * capacity)
        before, left = left, items.count()
        if tasks == 1:
            done.append(bins)
            break
        if left > 0.99 * before:
            limit = _emptiest(items, ITEMS_PER_TASK, capacity)
            done += [bins.filter(F.col("filled") > limit), cut_lineage(bins.filter(F.col("filled") <= limit).repartition(
                1).mapInPandas(_pack_partition(capacity), bins.schema))]
            break
        done.append(bins.filter(F.col("filled") >= NEARLY_FULL * capacity))
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)
    placed = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), F.expr(
        "transform(members, (m, i) -> struct(m, aggregate(slice(members, 1, i), 0L, (s, x) -> s + x.length) AS offset))"
    ).alias("members"))
    return placed.select("sequence_id", F.inline("members")).select("m.*", "sequence_id", "offset")


def pack_documents(documents: DataFrame, rank_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `capacity` tokens.

    Every text ends with one end-of-text token, so a null or empty text is one
    token long. Repeated rows are packed as often as they occur, a null doc_id
    is kept, and columns other than doc_id and text are ignored.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_pieces(cut_documents(documents, rank_file, capacity), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
