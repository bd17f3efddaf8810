"""Vector search against a full sort of all scores."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from fundlens.llm import embeddings, topk
from fundlens.llm.embeddings import near_copies
from fundlens.llm.topk import top_k


def test_top_k_matches_a_full_sort(spark):
    rnd = random.Random(5)
    rows = [(i, [rnd.gauss(0, 1) for _ in range(40)]) for i in range(150)]
    rows += [(i, rows[7][1]) for i in range(150, 180)]
    odd = [(200, None), (201, [math.nan] * 40), (202, [None] * 40), (None, rows[0][1]), (203, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    ints = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    expected = []
    for q in range(0, 180, 20):
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:20]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, top_k(vectors, F.col("vec_id") % 20 == 0).collect())) == expected
    assert top_k(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_top_k_is_the_same_in_many_small_passes(spark, monkeypatch):
    rnd = random.Random(6)
    vectors = spark.createDataFrame([(i, [rnd.gauss(0, 1) for _ in range(20)]) for i in range(120)], "vec_id long, embedding array<double>")
    whole = sorted(top_k(vectors, F.col("vec_id") % 20 == 0).collect())
    for name, value in (("QUERIES_PER_BLOCK", 2), ("BLOCKS_PER_PASS", 2), ("ROWS_PER_SLAB", 50)):
        monkeypatch.setattr(topk, name, value)
    assert sorted(top_k(vectors, F.col("vec_id") % 20 == 0).collect()) == whole and len(whole) == 120


def test_near_copies_find_the_links_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32))
    made = [(int(i), (centres[i % 40] + rng.normal(scale=0.11, size=32)).astype("f4").tolist(), int(i % 40 % 3)) for i in range(600)]
    made += [(i, made[5][1], made[5][2]) for i in range(600, 640)]
    table = spark.createDataFrame(made, "vec_id long, embedding array<float>, label int")
    rows = table.collect()
    vectors = np.array([r.embedding for r in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r.label for r in rows])
    linked = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    expected = {r.vec_id: int(n) - 1 for r, n in zip(rows, linked.sum(axis=1))}
    odd = spark.createDataFrame([(-1, None, 1), (-2, [0.0] * 4, 1), (-3, [math.nan], 1), (-4, [1.0], None)],
                                "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in near_copies(table.unionByName(odd)).collect()}
    assert all(found[i].n_links == 0 and found[i].kept for i in (-1, -2, -3, -4))
    assert all(found[i].n_links <= n for i, n in expected.items())
    assert sum(found[i].n_links for i in expected) >= 0.9 * sum(expected.values()) > 0
    assert near_copies(table.limit(0)).count() == 0


def test_chains_of_near_copies_stay_in_one_group(spark):
    # neighbours on an arc are 8 degrees apart and linked, all others are not
    made = []
    for chain, length in enumerate([2, 3, 5, 9, 12] * 8):
        for place in range(length):
            vector = np.zeros(80)
            vector[2 * chain:2 * chain + 2] = math.cos(math.radians(8 * place)), math.sin(math.radians(8 * place))
            made.append((100 * chain + place, vector.tolist(), 1))
    found = near_copies(spark.createDataFrame(made, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: r.component_id for r in found} == {i: i // 100 * 100 for i, _, _ in made}
    assert sum(r.kept for r in found) == 40


def test_large_groups_of_near_copies_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 100)  # many cells, as in a large table
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 32))
    vectors[:1000] = vectors[0] + rng.normal(scale=0.13, size=(1000, 32))
    vectors = vectors.astype("f4").astype(float)
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())],
                                  "vec_id long, embedding array<float>, label int")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= 0.98
    found = {r.vec_id: r for r in near_copies(table).collect()}
    assert linked.sum() > 100_000
    assert [found[i].n_links for i in range(3000)] == (linked.sum(axis=1) - 1).tolist()
    reached = np.arange(3000)
    for _ in range(50):
        reached = np.where(linked, reached, 3000).min(axis=1)
    assert [found[i].component_id for i in range(3000)] == reached.tolist()
