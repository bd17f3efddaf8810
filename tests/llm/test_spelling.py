"""Spelling variants against a comparison of all word pairs on small made-up texts."""

import random
import re
import zlib
from collections import Counter

from fundlens.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(rows, typo_rate, min_length=6, min_count=5):
    seen = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % typo_rate == 0:
                at = h % len(run)
                run = run[:at] + run[at + 1:]
            seen[run] += 1
    n = {w: c for w, c in seen.items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    result = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        result.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return result


def test_variants_match_all_pairs(make_documents):
    rnd = random.Random(3)
    # Made-up words over few letters, so that many are one edit apart; runs of equal letters included.
    stems = ["".join(rnd.choice("aabÀé") for _ in range(rnd.randint(5, 8))) for _ in range(120)]
    weights = [rnd.choice((1, 1, 6, 40, 300)) for _ in stems]
    rows = [(i, " ".join(rnd.choice((str, str.upper))(s) for s in rnd.choices(stems, weights, k=60)))
            for i in range(300)]
    rows += [(400 + i, "nnnnnn " * 9 + "nnnnnnp " * (i % 2) + "nnnnnnpq" * (i % 20 == 0)) for i in range(200)]
    rows += [(None, "Aaaaaab aaaaaab"), (None, None), (301, ""), (302, "x" * 3000), (5, "AAAAAAB-aaaaaa1bbbbbb")]
    found = spelling.group_variants(spelling.word_counts(make_documents(rows), typo_rate=7))
    result = {tuple(r) for r in found.select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert result == expected(rows, 7)
    assert any(form and root != form for _, form, root, *_ in result)


def test_no_words(make_documents):
    assert spelling.group_variants(spelling.word_counts(make_documents([]))).count() == 0
    assert spelling.group_variants(spelling.word_counts(make_documents([(1, None), (2, "short")]))).count() == 0
