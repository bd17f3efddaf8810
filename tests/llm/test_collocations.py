"""Collocations against plain counting on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from fundlens.llm import collocations


def expected(rows, min_count, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    result = set()
    for lang in total:
        found = []
        for (of, *words), a in counts.items():
            if of != lang or len(words) < 2 or a < min_count:
                continue
            cuts = [(10**6 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            around = [n for (other, *more), n in counts.items() if other == lang and len(more) > len(words)
                      and words in (more[:-1], more[1:]) and n >= min_count]
            if all(100 * n < 50 * a for n in around):
                found.append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return result


def made_up_rows():
    rnd = random.Random(5)
    words = ["Ab", "ab", "c", "dé", "É", "x|y", "a-b", "f\x1cg", "z z", "�"]
    rows = [(rnd.choice(["en", "fr", None]), "".join(
        rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\r\n", ",", "!?"]) for _ in range(rnd.randint(0, 40))))
        for _ in range(200)]
    return rows + [("en", None), ("en", ""), ("fr", " ... "), ("en", "same same " * 400), ("de", "once only")]


def test_collocations_match_plain_counts(spark, monkeypatch):
    rows = made_up_rows()
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    for part_bytes in (1 << 20, 500):
        monkeypatch.setattr(collocations, "PART_BYTES", part_bytes)
        found = collocations.mine_collocations(documents, top=40).collect()
        assert {tuple(r) for r in found} == expected(rows, 10, 40)
    assert collocations.mine_collocations(documents.limit(0)).count() == 0


def test_quicksort_counts_equal_phrases():
    rnd = np.random.default_rng(1)
    columns, weights = rnd.integers(0, 6, (3000, 3)), rnd.integers(1, 4, 3000)
    plain = Counter()
    for row, weight in zip(columns.tolist(), weights.tolist()):
        plain[tuple(row)] += weight
    found = {tuple(columns[at].tolist()): n for at, n in collocations.frequent_phrases(columns, weights, 25)}
    assert found == {phrase: n for phrase, n in plain.items() if n >= 25}
