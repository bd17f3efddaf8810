"""Licence scan: Aho-Corasick phrase search plus evaluation of declared licence expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Phrases beyond the base list; their labels are added to `labels` only.
NOTICES = {
    "mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "isc license": "isc",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}
TAG_WORDS = "spdx license identifier"
TAG = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
TOKEN = re.compile(r"[ \t]*([a-z0-9](?:[a-z0-9.+:-]*[a-z0-9+])?|[()])")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
PERMISSIVE = frozenset({"mit", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "cc0-1.0", "cc-by-4.0", "0bsd"})

# ASCII capitals become small, every ASCII byte that is no letter or digit a space, the rest stays.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, expression string, permissive boolean")


@lru_cache(maxsize=1)
def _automaton():
    machine = ahocorasick.Automaton()
    for phrase, label in {**PHRASES, **NOTICES, TAG_WORDS: ""}.items():
        machine.add_word(f" {phrase} ", (phrase, label, phrase.count(" ") + 1))
    machine.make_automaton()
    return machine


def parse_expression(text: str) -> list[str] | None:
    """Postfix form of the licence expression a text begins with, by the shunting-yard method; None when it is malformed.

    The expression ends where the text can't go on as one: at a comment's end, a dash or the next plain word.
    """
    output, stack, expect_operand = [], [], True
    text, position = text.lower(), 0
    while match := TOKEN.match(text, position):
        token, position = match.group(1), match.end()
        if token == "(" and expect_operand:
            stack.append(token)
        elif token in PRECEDENCE and not expect_operand:
            while stack and stack[-1] != "(" and PRECEDENCE[stack[-1]] >= PRECEDENCE[token]:
                output.append(stack.pop())
            stack.append(token)
            expect_operand = True
        elif token == ")" and not expect_operand and "(" in stack:
            while stack[-1] != "(":
                output.append(stack.pop())
            stack.pop()
        elif token not in PRECEDENCE and token not in "()" and expect_operand:
            output.append(token)
            expect_operand = False
        elif expect_operand:
            return None
        else:
            break
    if expect_operand or "(" in stack:
        return None
    return output + stack[::-1]


def is_permissive(postfix: list[str], allowed: frozenset[str] = PERMISSIVE) -> bool:
    """Whether the expression can be met with allowed licences only; an exception (`with`) never narrows one."""
    values = []
    for token in postfix:
        if token in PRECEDENCE:
            right, left = values.pop(), values.pop()
            values.append({"or": left or right, "and": left and right, "with": left}[token])
        else:
            values.append(token in allowed)
    return values[0]


def scan_text(text: str | None) -> tuple:
    """Counts, places and labels of one text, in the order of SCHEMA without doc_id."""
    data = (text or "").encode()
    words = data.translate(_FOLD).split()
    line = " " + b" ".join(words).decode("latin-1") + " "
    starts, base, labels, tagged = [], set(), set(), False
    seen, position = 0, 0
    for end, (phrase, label, size) in _automaton().iter(line):
        seen += line.count(" ", position, end)
        position = end
        if phrase in PHRASES:
            starts.append(seen - size)
            base.add(label)
        if label:
            labels.add(label)
        else:
            tagged = True
    expression, permissive = None, None
    if tagged:
        for match in TAG.finditer(data.lower()):
            postfix = parse_expression(match.group(1).decode("utf-8", "replace"))
            if postfix:
                labels.update(t for t in postfix if t not in PRECEDENCE)
                ok = is_permissive(postfix)
                permissive = ok if permissive is None else permissive and ok
                expression = expression or " ".join(postfix)
    score = 1.0 if expression else 1.0 - 0.5 ** len(starts) if starts else 0.25 if labels else 0.0
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, expression, permissive)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document with the licence phrases and declared expressions of its whole text.

    A null or empty text has no words and no labels. Repeated rows give repeated
    results, a null doc_id is kept, and columns other than doc_id and text are ignored.
    """
    columns = [part.split()[0] for part in SCHEMA.split(", ")]

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([scan_text(t) for t in batch["text"]], columns=columns[1:], dtype=object)
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            for name in ("n_words", "n_base", "first_word", "last_word"):
                found[name] = found[name].astype("Int64")
            yield found

    return documents.select("doc_id", "text").mapInPandas(scan, SCHEMA)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence scan of the documents table."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
