"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, data_dir) and works on all rows that the stage
before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.jaccard import jaccard_components
from fundlens.llm.lines import dedup_lines
from fundlens.llm.packing import pack_documents
from fundlens.llm.quality import THRESHOLD, fit_quality, quality_score
from fundlens.llm.repeats import remove_repeats
from fundlens.session import work_dir

REPEAT_BYTES = 200  # somewhat less than fifty words
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _counted(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The columns of the documents table, with the length of the new texts."""
    return texts.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select(COLUMNS).filter(quality_score(F.col("text"), model) >= THRESHOLD)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop long lines that many documents share, but for one copy."""
    return _counted(docs, dedup_lines(docs, carry=("lang", "source")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that of the smallest doc_id, of each group of near copies.

    Rows that repeat both doc_id and text are one document. Texts without words are no copies of each other.
    """
    no_id = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("_id")  # a row without an id stays only if its group has none
    groups = jaccard_components(docs).select("group_id", F.struct(no_id, F.col("version").alias("_version")).alias("row"))
    kept = groups.filter("group_id IS NOT NULL").groupBy("group_id").agg(F.min("row").alias("row")).select("row.*").unionByName(
        groups.filter("group_id IS NULL").select("row.*"))
    rows = docs.select(*COLUMNS, no_id, F.xxhash64("text").alias("_version"))
    return rows.join(kept, ["_id", "_version"], "left_semi").dropDuplicates(["_id", "_version"]).select(COLUMNS)


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that occurred before, leaving the first copy."""
    return _counted(docs, remove_repeats(docs, length=REPEAT_BYTES, carry=("lang", "source")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("lines", drop_shared_lines),
    ("near_copies", drop_near_copies),
    ("repeats", drop_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written as Parquet before the next reads it."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
