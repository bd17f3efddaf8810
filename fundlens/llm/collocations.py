"""Collocation mining: phrases whose words occur together far more often than apart.

Each task turns its texts into suffix pointers, adds up equal phrases and deals
them out by their leading words, so that every count of one phrase meets in one
part. There a multikey quicksort splits the pointers into smaller, equal and
larger words, level by level: the weight of an equal partition at full depth is
the phrase's count, and a partition too light to hold a frequent phrase is
abandoned unsorted.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.skew import spread_join
from ..session import cut_lineage

MAX_WORDS = 3
MIN_COUNT = 10
TOP = 2000
ABSORBED_PERCENT = 50
TASK_WORDS = 2_500_000  # words turned into pointers at once
PART_BYTES = 8 << 20  # text behind one part after routing
NO_LANGUAGE = "und"

BREAK = b"\xff"  # stands for a piece border; never part of UTF-8
_FOLD = bytes(0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else 0x20 if b == 9 else b for b in range(256)).lower()
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class WordNumbers(dict):
    """Numbers words in the order of their first use; 0 is BREAK."""

    def __init__(self):
        super().__init__({BREAK: 0, b"": -1})
        self.codes = array("i")

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 1
        return number

    def add(self, text: str | None) -> None:
        """Append the numbers of a text's words, with 0 between its pieces and after it."""
        data = (text or "").encode().translate(_FOLD).replace(BREAK, b" \xff ") + b" \xff"
        self.codes.extend(map(self.__getitem__, data.split(b" ")))

    def words(self) -> np.ndarray:
        return np.array([w for w in self if w], object)


def phrase_weights(codes: np.ndarray, n_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each phrase length the distinct phrases as word numbers, with their counts."""
    codes = codes[codes >= 0]
    borders = np.flatnonzero(codes == 0)
    room = np.repeat(borders, np.diff(borders, prepend=-1)) - np.arange(len(codes))  # words left in the piece
    keys = codes.astype(np.int64)
    for length in range(1, MAX_WORDS + 1):
        if length > 1:
            # numbers of the known shorter phrases keep the combined keys within 64 bits
            keys = np.unique(keys, return_inverse=True)[1]
            keys *= n_words
            keys[:1 - length] += codes[length - 1:]
        starts = np.flatnonzero(room >= length)
        _, first, counts = np.unique(keys[starts], return_index=True, return_counts=True)
        yield np.stack([codes[starts[first] + i] for i in range(length)], 1), counts


def frequent_phrases(columns: np.ndarray, weights: np.ndarray, min_count: int) -> Iterator[tuple[int, int]]:
    """Multikey quicksort of pointers into `columns` (one row of word numbers per phrase): yields
    (a pointer to the phrase, its count) for each phrase of at least `min_count`."""
    depth_limit = columns.shape[1]
    waiting = [(np.arange(len(columns)), 0)]
    while waiting:
        pointers, depth = waiting.pop()
        total = int(weights[pointers].sum())
        if total < min_count:
            continue
        if depth == depth_limit:
            yield int(pointers[0]), total
            continue
        keys = columns[pointers, depth]
        pivot = keys[len(keys) // 2]
        waiting += [(pointers[keys < pivot], depth), (pointers[keys == pivot], depth + 1), (pointers[keys > pivot], depth)]


def _route(parts: int):
    """Deal the counted phrases of each language out over `parts` by a checksum of their words."""

    def blocks(lang: str, numbers: WordNumbers) -> Iterator[pd.DataFrame]:
        names = numbers.words()
        checks = np.fromiter(map(crc32, names), np.uint64, len(names))
        seed = np.uint64(crc32(lang.encode()))
        for length, (columns, weights) in enumerate(phrase_weights(np.array(numbers.codes), len(names)), 1):
            mixed = np.full(len(columns), seed)
            for column, factor in zip(columns.T, _MIX):
                mixed += checks[column] * factor
            mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX[0]
            part = ((mixed >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            rows = []
            for block in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(block):
                    used, local = np.unique(columns[block], return_inverse=True)
                    local = local.reshape(-1, length).T.astype(np.uint16 if len(used) <= 1 << 16 else np.uint32)
                    rows.append((int(part[block[0]]), lang, length, b" ".join(names[used]), local.tobytes(),
                                 weights[block].tobytes()))
            yield pd.DataFrame(rows, columns=["part", "lang", "length", "names", "phrases", "weights"])

    def route(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, WordNumbers] = {}
        waiting = 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                numbers = held.get(lang)
                if numbers is None:
                    numbers = held[lang] = WordNumbers()
                waiting -= len(numbers.codes)
                numbers.add(text)
                waiting += len(numbers.codes)
                if waiting >= TASK_WORDS:
                    largest = max(held, key=lambda name: len(held[name].codes))
                    waiting -= len(held[largest].codes)
                    yield from blocks(largest, held.pop(largest))
        for lang in list(held):
            yield from blocks(lang, held.pop(lang))

    return route


def _count_part(min_count: int):
    """Count the phrases of one part, language and length; the row without a phrase holds the sum of all counts."""

    def count(group: pd.DataFrame) -> pd.DataFrame:
        lang, length = group["lang"].iloc[0], int(group["length"].iloc[0])
        lists = [names.split(b" ") for names in group["names"]]
        codes, names = pd.factorize(np.array([w for words in lists for w in words], object))
        offsets = np.cumsum([0] + [len(words) for words in lists])
        codes = codes.astype(np.int32)
        weights = [np.frombuffer(data, np.int64) for data in group["weights"]]
        columns = np.concatenate([
            codes[offset:][np.frombuffer(data, f"u{len(data) // (length * len(counts))}").reshape(length, -1).T]
            for data, counts, offset in zip(group["phrases"], weights, offsets)])
        weights = np.concatenate(weights)
        total = int(weights.sum())
        # a slot's weight bounds each of its phrases, so light slots hold nothing frequent
        slot = np.zeros(len(columns), np.uint64)
        for column, factor in zip(columns.T, _MIX):
            slot += column.astype(np.uint64) * factor
        slot = ((slot >> np.uint64(24)) % np.uint64(2 * len(columns) + 1)).astype(np.int64)
        heavy = np.bincount(slot, weights)[slot] >= min_count
        columns, weights = columns[heavy], weights[heavy]
        found = [(lang, length, b" ".join(names[columns[at]]).decode(), n)
                 for at, n in frequent_phrases(columns, weights, min_count)]
        return pd.DataFrame(found + [(lang, length, None, total)], columns=["lang", "length", "phrase", "n"])

    return count


def count_phrases(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrases of one to three words with at least `min_count` occurrences, as (lang, length, phrase, n).

    Occurrences may overlap and never cross punctuation, line ends or texts. Rows whose phrase is null hold
    partial sums of all occurrences of that length. A null text is empty, a null language is `und`.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    routed = texts.mapInPandas(_route(size // PART_BYTES + 1),
                               "part long, lang string, length int, names binary, phrases binary, weights binary")
    return routed.groupBy("part", "lang", "length").applyInPandas(
        _count_part(min_count), "lang string, length int, phrase string, n long")


def mine_collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP,
                      absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """The `top` phrases of two or three words of each language by how firmly their words belong together.

    The score of a phrase with count a, cut into parts with counts l and r, is a * a / (l * r) in millionths; its
    weakest cut counts. A phrase is left out if a longer one around it has at least `absorbed_percent` of its count.
    Columns other than text and lang are ignored; no texts give no rows.
    """
    counted = cut_lineage(count_phrases(documents, min_count))
    total = counted.filter("phrase IS NULL AND length = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = counted.filter(F.col("phrase").isNotNull())
    counts = phrases.select(F.struct("lang", "phrase").alias("key"), F.col("n").alias("count"))

    words = F.split("phrase", " ")
    candidates = phrases.filter("length > 1").select("lang", "phrase", F.col("n").alias("a"), "length", words.alias("words"))
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("length") - 1), lambda k: F.struct(
            k.alias("k"),
            F.array_join(F.slice("words", F.lit(1), k), " ").alias("left"),
            F.array_join(F.slice("words", k + 1, F.col("length") - k), " ").alias("right")))).alias("cut"))
    for side, name in (("left", "l"), ("right", "r")):
        keyed = cut_lineage(cuts.withColumn("key", F.struct("lang", F.col("cut")[side].alias("phrase"))))
        cuts = spread_join(keyed, counts, "key", F.hash("phrase")).withColumnRenamed("count", name).drop("key")
    wide = {name: F.col(name).cast("decimal(38,0)") for name in "alr"}
    score = F.call_function("div", wide["a"] * wide["a"] * 1000000, wide["l"] * wide["r"])
    scored = cuts.select("lang", "phrase", "a", F.struct(score.alias("score"), F.col("cut.k").alias("k"), "l", "r").alias("cut"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))

    inner = candidates.filter("length > 2").select("lang", F.col("a").alias("around"), F.explode(F.array(
        F.array_join(F.slice("words", 1, MAX_WORDS - 1), " "), F.array_join(F.slice("words", 2, MAX_WORDS - 1), " "))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = weakest.join(around, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("around") < absorbed_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(total, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of the documents table per language."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
