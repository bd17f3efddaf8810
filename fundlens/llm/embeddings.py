"""Near copies among embeddings: all pairs within and between neighbouring cells of similar vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.skew import spread_join
from ..session import cut_lineage

THRESHOLD = 0.98
SAMPLE = 20_000
CELL_ROWS = 10_000


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means centres of unit vectors."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:count]]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 1e-9, sums / np.maximum(sizes, 1e-9), centres)
    return centres


def cell_pairs(vectors: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, its cell, other cell) for each cell that can hold a partner of the row, its own included.

    A cell holds the vectors nearest to its centre. Partners are at most
    `reach` apart, so a vector further than that from the border between two
    cells has none beyond it.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * threshold))
    scores = vectors @ centres.T
    own = scores.argmax(axis=1)
    gaps = np.sqrt(np.maximum(0, 2 - 2 * centres[own] @ centres.T))
    row, other = np.nonzero(scores.max(axis=1, keepdims=True) - scores <= reach * gaps + 1e-6)
    return row, own[row], other


def unite(roots: np.ndarray, rows: np.ndarray) -> None:
    """Give the groups of all `rows` the smallest of their roots, in place."""
    joined = roots[rows]
    low = joined.min()
    if low < joined.max():
        moved = np.zeros(len(roots), bool)
        moved[joined] = True
        roots[moved[roots]] = low


def count_links(vectors: np.ndarray, copies: np.ndarray, one: np.ndarray, other: np.ndarray,
                threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Partners, counted with their copies, and group root of each row, from all pairs between the rows `one` and `other`.

    The two are either the same rows, each then also counting itself, or have none in common.
    """
    counts, roots = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    same = np.array_equal(one, other)
    for at in range(0, len(one), 512):
        part = one[at:at + 512]
        near = vectors[part] @ vectors[other].T >= threshold
        if same:
            near[np.arange(len(part)), np.arange(at, at + len(part))] = True
        else:
            counts[other] += (copies[part].astype(float) @ near).astype(np.int64)
        counts[part] += (near @ copies[other].astype(float)).astype(np.int64)
        for i in np.flatnonzero(near.sum(axis=1) > same):
            unite(roots, np.append(other[near[i]], part[i]))
    return counts, roots


def near_copies(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between vectors of equal label and high cosine: (vec_id, n_links, component_id, kept).

    Equal vectors of a label are compared once. Vectors are dealt into cells
    around centres, and each pair of cells is compared in a task of its own, on
    the rows near enough to the border between them, so every link is found
    exactly once. Rows whose label is null or whose vector is null, zero or not
    finite stand alone. Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding", "label", F.xxhash64("label", "embedding").alias("same"))
    usable = F.col("label").isNotNull() & F.coalesce(F.size("embedding") > 0, F.lit(False)) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    classes = cut_lineage(vectors.filter(usable).groupBy("same").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")))
    unit = lambda rows: (lambda v: v / np.linalg.norm(v, axis=1, keepdims=True))(np.stack(rows).astype(float))
    sample = classes.select("same", "embedding").orderBy("same").limit(SAMPLE).toPandas()["embedding"]
    sizes = {n: unit(list(group)) for n, group in sample.groupby(sample.map(len))}
    count = classes.count() // CELL_ROWS + 1
    centres = {n: fit_centres(rows, min(count, len(rows))) for n, rows in sizes.items()}

    def assign(batches):
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                for at in range(0, len(rows), 1000):
                    part = rows[at:at + 1000]
                    row, own, other = np.arange(len(part)), np.zeros(len(part), int), np.zeros(len(part), int)
                    if size in centres:
                        row, own, other = cell_pairs(unit(list(part["embedding"])), centres[size], threshold)
                    yield part.iloc[row].assign(size=size, cell=own, low=np.minimum(own, other), high=np.maximum(own, other))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("same")
        names, cell, low, high = (group[c].to_numpy() for c in ("same", "cell", "low", "high"))
        counts, roots = count_links(unit(list(group["embedding"])), group["copies"].to_numpy(),
                                    np.flatnonzero(cell == low), np.flatnonzero(cell == high), threshold)
        found = pd.DataFrame({"same": names, "n_links": counts, "link": names[roots]})
        return found[(counts > 0) | (low == high)]

    pairs = classes.mapInPandas(assign, "same long, copies long, first long, label int, embedding array<float>, "
                                        "size int, cell int, low int, high int")
    found = cut_lineage(pairs.groupBy("label", "size", "low", "high").applyInPandas(
        search, "same long, n_links long, link long"))
    roots = connected_components(found, "same", "link")
    counts = found.groupBy("same").agg((F.sum("n_links") - 1).alias("n_links"))
    placed = classes.select("same", "first").join(counts, "same").join(roots, F.col("same") == F.col("node"), "left").select(
        "same", "first", "n_links", F.coalesce("root", "same").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    placed = placed.join(smallest, "root").select("same", "n_links", "component_id")
    linked = spread_join(vectors.filter(usable), placed, "same", F.hash("vec_id")).select("vec_id", "n_links", "component_id")
    alone = vectors.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def distinct_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy links and groups of the embeddings table."""
    return near_copies(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
