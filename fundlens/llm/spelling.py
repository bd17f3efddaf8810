"""Spelling variants: frequent words one edit apart, found on the sorted rotations of the words.

A word with an end mark has one rotation per position. Two words that differ
in one replaced character share the rotation that ends with it, up to that last
character; a word with one character more shares it with a whole rotation of the
shorter word. So rotations without their last character meet every neighbour
under one key, and no words are compared that aren't neighbours.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.skew import spread_join
from ..session import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
END = "$"
TYPO_RATE = 199
MIN_LENGTH = 6
MIN_COUNT = 5
FORM_RATIO = 5


def without_character(word: Column, at: Column) -> Column:
    """`word` without its code point number `at`, counted from 0."""
    return F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))


def word_counts(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                typo_rate: int = TYPO_RATE) -> DataFrame:
    """Words of all texts with their number of occurrences, as (word, n).

    One letter run in `typo_rate` loses a character, chosen by a checksum of doc_id and run, so that the
    texts always hold variants to find. A null text has no words; a null doc_id counts as empty.
    """
    runs = documents.select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"),
        F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))).alias("run"))
    lowered = runs.select("doc_id", F.translate("run", ascii_uppercase, ascii_lowercase).alias("run"))
    checked = lowered.withColumn("h", F.crc32(F.concat_ws(":", "doc_id", "run").cast("binary")))
    cut = without_character(F.col("run"), F.pmod("h", F.length("run")).cast("int"))
    words = checked.select(F.when(F.col("h") % typo_rate == 0, cut).otherwise(F.col("run")).alias("word"))
    return words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).filter(
        F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """The keys under which each word meets its neighbours.

    `whole` marks full rotations. Of the others, which skip a character, `first` marks those that skip the
    first of equal characters in a row: leaving out any of them gives the same shorter word, which must count once.
    """
    word, size = F.col("word"), F.length("word")

    def key(i: Column, skipped: int) -> Column:
        return F.concat(F.substring(word, i + 1 + skipped, size), F.lit(END), F.substring(word, F.lit(1), i))

    def letter(i: Column) -> Column:
        return F.substring(word, i + 1, F.lit(1))

    skipping = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        key(i, 1).alias("key"), F.lit(False).alias("whole"), ((i == 0) | (letter(i) != letter(i - 1))).alias("first")))
    full = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        key(i, 0).alias("key"), F.lit(True).alias("whole"), F.lit(False).alias("first")))
    return words.select("word", "n", F.explode(F.concat(skipping, full)).alias("r")).select("word", "n", "r.*")


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has neighbours: how many, and the most frequent one, as (word, n_near, best).

    A key holds at most one word per letter of the alphabet and one shorter word, so its group stays small
    however large the table is.
    """
    member = F.struct((-F.col("n")).alias("minus_n"), "word", "whole", "first")
    groups = rotations(words).groupBy("key").agg(F.sort_array(F.collect_list(member)).alias("members")).filter(
        F.size("members") > 1)

    def neighbours(own: Column) -> Column:
        def near(other: Column) -> Column:
            return F.when(own["whole"], other["first"]).when(other["whole"], own["first"]).otherwise(
                other["word"] != own["word"])
        return F.filter("members", near)

    found = groups.select(F.explode(F.transform("members", lambda own: F.struct(
        own["word"].alias("word"), neighbours(own).alias("near")))).alias("m")).filter(F.size("m.near") > 0)
    return found.groupBy("m.word").agg(
        F.sum(F.size("m.near")).alias("n_near"),
        F.min(F.struct(F.col("m.near")[0]["minus_n"].alias("minus_n"), F.col("m.near")[0]["word"].alias("word"))).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) links to their end, as (word, root). Each round doubles the links followed."""
    links = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(spread_join(links, onward, "root", F.hash("word"), how="left"))
        links = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter(F.col("next").isNotNull()).isEmpty():
            return links


def group_variants(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Each word of (word, n) with its likely correct form and the last form that it leads to.

    A form is the most frequent neighbour (ties: the smallest), if it occurs at least `form_ratio` times as
    often. Frequencies grow along the links, so they never run in a circle.
    """
    words = cut_lineage(words)
    near = near_words(words)
    known = F.col("best.minus_n") <= -form_ratio * F.col("n")
    linked = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(known, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, -F.col("best.minus_n")).alias("form_n")))
    roots = last_forms(linked.filter(F.col("form").isNotNull()))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of the documents table."""
    return group_variants(word_counts(spark.read.parquet(f"{data_dir}/documents.parquet")))
