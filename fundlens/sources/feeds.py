"""Load a snapshot feed into its typed table, partitioned by business date.

The feed is read with its declared schema (Parquet, or CSV with a header
and fail-fast parsing), merged into clean rows (latest extract per key,
repeats collapsed, rejected keys quarantined with their reason), given its
``day_key`` and written partitioned by ``process_dt``.  A feed may arrive in
batches: later ones add to the table and correct it, and loading the same
rows again changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens import schemas
from fundlens.functions.rules import day_key
from fundlens.operators.snapshots import unify_books
from fundlens.sources.current import SnapshotTable
from fundlens.sources.lines import LineCatalog
from fundlens.sources.versioned import VersionedStore

DEPOSIT_COLUMNS = ["process_dt", "day_key", "account_id", "account_type", "customer_id", "customer_type",
                   "interest_rate", "vof_rate", "balance", "open_date", "maturity_date", "close_date",
                   "funding_id"]
LOAN_COLUMNS = ["process_dt", "day_key", "account_id", "account_type", "customer_id", "customer_type",
                "interest_rate", "cof_rate", "balance", "day_past_due", "open_date", "maturity_date",
                "close_date", "funding_id"]


def read_feed(spark: SparkSession, path: str, book: str, fmt: str = "parquet",
              columns: list[str] | None = None) -> DataFrame:
    """Read a raw feed of ``book`` with its declared schema, never inferred.

    ``columns`` names the columns the feed actually carries, in file order,
    when it omits some (a CSV extract without ``funding_id``, say); they are
    read with their declared types and the rest get their defaults.
    """
    schema = schemas.DEPOSIT_FEED if book == schemas.DEPOSIT_BOOK else schemas.LOAN_FEED
    if columns is not None:
        schema = T.StructType([schema[c] for c in columns])
    reader = spark.read.schema(schema)
    if fmt == "csv":
        df = reader.option("header", True).option("mode", "FAILFAST").csv(path)
    else:
        df = reader.format(fmt).load(path)
    return apply_defaults(df, book) if columns is not None else df


def typed_table(clean: DataFrame, book: str) -> DataFrame:
    """Clean rows of one book in the column layout of its loaded table."""
    rows = clean.where(F.col("book") == book).withColumn("day_key", day_key())
    if book == schemas.DEPOSIT_BOOK:
        return rows.select(*[F.col("transfer_rate").alias("vof_rate") if c == "vof_rate" else F.col(c)
                             for c in DEPOSIT_COLUMNS])
    return rows.select(*[F.col("transfer_rate").alias("cof_rate") if c == "cof_rate" else F.col(c)
                         for c in LOAN_COLUMNS])


def loaded_schema(book: str) -> T.StructType:
    """Column types of a book's loaded table."""
    source = schemas.DEPOSIT_FEED if book == schemas.DEPOSIT_BOOK else schemas.LOAN_FEED
    columns = DEPOSIT_COLUMNS if book == schemas.DEPOSIT_BOOK else LOAN_COLUMNS
    return T.StructType([T.StructField(c, T.IntegerType()) if c == "day_key" else source[c] for c in columns])


def feed_table(spark: SparkSession, book: str, catalog: LineCatalog, table_path: str) -> SnapshotTable:
    """The loaded table of one book, with its versions and quarantine."""
    return SnapshotTable(spark, table_path, catalog, {"rows": lambda merged: typed_table(merged.clean, book)})


def ingest_feed(spark: SparkSession, feed: DataFrame, book: str, catalog: LineCatalog, table_path: str) -> DataFrame:
    """Take a feed, or the next batch of it, into the book's loaded table; returns the whole table."""
    if book == schemas.DEPOSIT_BOOK:
        raw = unify_books(feed, spark.createDataFrame([], schemas.LOAN_FEED))
    else:
        raw = unify_books(spark.createDataFrame([], schemas.DEPOSIT_FEED), feed)
    feed_table(spark, book, catalog, table_path).apply(raw)
    return read_loaded(spark, table_path, book)


def read_loaded(spark: SparkSession, table_path: str, book: str) -> DataFrame:
    return VersionedStore(spark, table_path).read("rows", loaded_schema(book))


def read_loaded_books(spark: SparkSession, loaded_dir: str) -> DataFrame:
    """Both loaded tables under ``loaded_dir`` (``deposits``, ``loans``) as one clean frame."""
    dp = read_loaded(spark, os.path.join(loaded_dir, "deposits"), schemas.DEPOSIT_BOOK)
    ln = read_loaded(spark, os.path.join(loaded_dir, "loans"), schemas.LOAN_BOOK)
    no_ts = F.lit(None).cast("timestamp_ntz").alias("extract_ts")
    dp = dp.select(F.lit(schemas.DEPOSIT_BOOK).alias("book"), "process_dt", "account_id", "account_type",
                   "customer_id", "customer_type", "interest_rate", F.col("vof_rate").alias("transfer_rate"),
                   "balance", F.lit(None).cast("int").alias("day_past_due"), "open_date", "maturity_date",
                   "close_date", "funding_id", no_ts)
    ln = ln.select(F.lit(schemas.LOAN_BOOK).alias("book"), "process_dt", "account_id", "account_type",
                   "customer_id", "customer_type", "interest_rate", F.col("cof_rate").alias("transfer_rate"),
                   "balance", "day_past_due", "open_date", "maturity_date", "close_date", "funding_id", no_ts)
    return dp.unionByName(ln)


# Values a column takes when a feed omits it entirely (an explicit NULL is kept as NULL).
SNAPSHOT_DEFAULTS = {"funding_id": -1, "day_past_due": 0}


def apply_defaults(feed: DataFrame, book: str) -> DataFrame:
    """Add the columns a feed omits, with their defaults, in the declared order.

    ``funding_id`` defaults to -1 (not yet classified) and, for loans,
    ``day_past_due`` to 0; other omitted columns are NULL.  A column that is
    present keeps its values, NULLs included.
    """
    schema = schemas.DEPOSIT_FEED if book == schemas.DEPOSIT_BOOK else schemas.LOAN_FEED
    present = set(feed.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            default = SNAPSHOT_DEFAULTS.get(field.name)
            cols.append(F.lit(default).cast(field.dataType).alias(field.name))
    return feed.select(*cols)
