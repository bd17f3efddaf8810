"""Exact top-k inner-product search by branch and bound over blocks of dimensions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

SCALE = 64
MAX_PARTS = 100_000
QUERIES_PER_BLOCK = 4096
ROWS_PER_SLAB = 4096
DIMENSIONS = 16
BLOCKS_PER_PASS = 16  # query blocks sent to all rows at a time: 32 to 64 MB at 128 dimensions


def quantise(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with integer components floor(scale * x); unusable vectors are left out."""
    usable = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.filter(usable & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def _blocks(vectors: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
    """Vectors gathered into blocks stored dimension by dimension."""
    count = -(-vectors.count() // rows) or 1

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        sizes = group["vector"].map(len)
        return pd.DataFrame([(int(group[name].iloc[0]), part["vec_id"].to_numpy("<i8").tobytes(),
                              np.stack(part["vector"]).T.astype("<f4" if exact else "<f8").tobytes(), exact)
                             for _, part in group.groupby(sizes)
                             for exact in [bool(max(np.abs(v).max() for v in part["vector"]) < 1 << 24)]],
                            columns=[name, f"{name}_ids", f"{name}_cells", f"{name}_short"])

    blocks = vectors.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")).groupBy(name).applyInPandas(
        gather, f"{name} int, {name}_ids binary, {name}_cells binary, {name}_short boolean")
    return blocks, count


def search_block(queries: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, own: np.ndarray,
                 k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The k best (ids, scores) for each query; `queries` and `rows` hold one line per dimension.

    After each block of dimensions a score lies within the product of the
    remaining lengths of the partial sum. Rows whose upper end is below the
    k-th best lower end can't be among the results and are compacted away.
    """
    starts = range(0, len(rows), DIMENSIONS)
    rest_q = [np.sqrt((queries[s + DIMENSIONS:] ** 2).sum(axis=0)) for s in starts]
    rest_r = [np.sqrt((rows[s + DIMENSIONS:] ** 2).sum(axis=0)) for s in starts]
    first = queries[:DIMENSIONS].T @ rows[:DIMENSIONS]
    found = []
    for q in range(queries.shape[1]):
        alive, score = np.flatnonzero(row_ids != own[q]), None
        for n, s in enumerate(starts):
            if n == 0:
                score = first[q, alive]
            else:
                score = score + queries[s:s + DIMENSIONS, q] @ rows[s:s + DIMENSIONS, alive]
            if len(alive) > k:
                slack = rest_q[n][q] * rest_r[n][alive] * (1 + 1e-9)
                bound = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                keep = score + slack >= bound - 1e-6 * abs(bound)
                alive, score = alive[keep], score[keep]
        best = np.lexsort((row_ids[alive], -score))[:k]
        found.append((row_ids[alive[best]], score[best]))
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = SCALE) -> DataFrame:
    """The k rows with the highest integer inner product for each query, ties to the smaller vec_id.

    Vectors that are null, empty or hold null or non-finite components take no
    part, nor do rows without vec_id; a row is never compared with its own
    vec_id or with vectors of another size. Other columns are ignored.

    Blocks of rows stay where they are. Groups of query blocks, of a fixed
    size, are sent to them one after the other, and only results are shuffled.
    """
    vectors = cut_lineage(quantise(vectors, scale))
    queries, query_blocks = _blocks(vectors.filter(is_query), QUERIES_PER_BLOCK, "q")
    slabs, slab_count = _blocks(vectors, ROWS_PER_SLAB, "r")
    queries, slabs = cut_lineage(queries), cut_lineage(slabs.repartition(min(slab_count, MAX_PARTS)))

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                own, ids = np.frombuffer(pair.q_ids, "<i8"), np.frombuffer(pair.r_ids, "<i8")
                q, r = (np.frombuffer(cells, "<f4" if short else "<f8").reshape(-1, len(names)).astype(float)
                        for cells, short, names in ((pair.q_cells, pair.q_short, own), (pair.r_cells, pair.r_short, ids)))
                if len(q) != len(r):
                    continue
                found = search_block(q, r, ids, own, k)
                yield pd.DataFrame({"query_id": np.repeat(own, [len(f[0]) for f in found]),
                                    "vec_id": np.concatenate([f[0] for f in found]),
                                    "score": np.concatenate([f[1] for f in found]).astype(np.int64)})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    passes = []
    for first in range(0, query_blocks, BLOCKS_PER_PASS):
        last = min(first + BLOCKS_PER_PASS, query_blocks) - 1
        sent = F.broadcast(queries.filter(F.col("q").between(first, last)))
        pairs = slabs.withColumn("q", F.explode(F.sequence(F.lit(first), F.lit(last)))).join(sent, "q")
        best = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
        passes.append(cut_lineage(best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)))
    return reduce(DataFrame.unionByName, passes).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all embeddings."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
