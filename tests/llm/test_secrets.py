"""Secret scan against plain pattern search. All credentials here are made up for the tests."""

import hashlib
import random
import re

from fundlens.llm import secrets

PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in pattern.finditer(text or ""):
            if {"assign": len(m[m.lastindex or 0]) >= 8, "access": len(m[0]) >= 16, "hex": len(m[0]) >= 32}[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(found)]


def made_up_texts():
    rnd = random.Random(2)
    parts = ["password", "Token", "API_KEY", "apikey", "secret", "\"", "'", " ", "  ", ":", "=", "==", "\n", "AKIA", "AKIA" + "Q7" * 6,
             "AKIA" + "B" * 11, "0af9" * 8, "0af9" * 7, "abcdefgh", "hunter2", "é", "𝒳𝒳", "word", "a.b-c_d/e"]
    return [None, "", " ", "f" * 5000, "token " * 3000, "token=a;token=abcdefgh"] + [
        "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 60))) for _ in range(300)]


def test_strong_spans_match_plain_search(make_documents):
    texts = made_up_texts()
    rows = list(enumerate(texts)) + [(None, texts[20]), (7, texts[21])]
    found = secrets.secret_digests(secrets.find_secrets(make_documents(rows))).collect()
    result = sorted((str(r.doc_id), r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in found)
    plain = []
    for i, text in rows:
        spans = plain_spans(text)
        plain.append((str(i), *(sum(s.startswith(k) for s in spans) for k in PATTERNS),
                      hashlib.sha256(",".join(spans).encode()).hexdigest()))
    assert result == sorted(plain)
    assert all(set(plain_spans(texts[r.doc_id])) <= set(r.spans.split(",")) for r in found
               if r.doc_id not in (None, 7) and plain_spans(texts[r.doc_id]))
    assert secrets.find_secrets(make_documents([])).count() == 0


def test_weak_parts_count_only_together(make_documents):
    access, key, address = "AKIA" + "Z9" * 8, "aB3" * 13 + "x", "https://store.example/bucket"
    texts = {
        1: f"{key} alone", 2: f"{address} alone", 3: "user: someone alone", 4: f"{access} with {key}",
        5: f"{access} far from {'-' * 300} {key}", 6: f"{address} {access} {key}", 7: f"{address} {access}",
        8: "user: someone password: abcdefgh1", 9: f"{access}{' ' * secrets.REACH}{key}", 10: f"{access}{' ' * (secrets.REACH + 1)}{key}",
    }
    found = secrets.secret_digests(secrets.find_secrets(make_documents(list(texts.items())))).collect()
    kinds = {r.doc_id: [s.split(":")[0] for s in r.spans.split(",") if s] for r in found}
    assert kinds == {1: [], 2: [], 3: [], 4: ["access", "key"], 5: ["access"], 6: ["endpoint", "access", "key"], 7: ["access"],
                     8: ["account", "assign"], 9: ["access", "key"], 10: ["access"]}
