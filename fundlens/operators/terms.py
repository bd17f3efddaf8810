"""Account terms as dated periods instead of daily copies.

Terms change a few times in an account's life, so years of snapshots shrink to
a few rows per account that still tell every repricing and extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens import schemas
from fundlens.operators.intervals import account_window
from fundlens.sources.versioned import VersionedStore

ACCOUNT = ["book", "account_id"]
DAILY = {"process_dt", "balance", "day_past_due", "extract_ts", *ACCOUNT}
TERMS = [c for c in schemas.SNAPSHOT_COLUMNS if c not in DAILY]
HISTORY = T.StructType([
    *(schemas.SNAPSHOT[c] for c in ACCOUNT), T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType()),
    T.StructField("snapshots", T.LongType()), *(schemas.SNAPSHOT[c] for c in TERMS)])


def account_terms_history(clean: DataFrame) -> DataFrame:
    """One row per longest run of an account's successive rows with equal terms.

    Days that the feed skipped don't end a period.  NULL equals only NULL, and
    terms that change and change back give three periods.
    """
    in_order = account_window().orderBy("process_dt")
    terms = F.struct(*TERMS)
    changed = F.when(terms.eqNullSafe(F.lag(terms).over(in_order)), 0).otherwise(1)
    rows = clean.withColumn("changed", changed).withColumn("period", F.sum("changed").over(in_order))
    return rows.groupBy(*ACCOUNT, "period").agg(
        F.min("process_dt").alias("valid_from"), F.max("process_dt").alias("valid_to"), F.count(F.lit(1)).alias("snapshots"),
        *(F.first(c).alias(c) for c in TERMS)).select(*HISTORY.fieldNames())


def rows_not_restored(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Clean rows whose terms the history doesn't give back: none, if it is whole."""
    held = history.select(*(F.col(c).alias(f"_{c}") for c in [*ACCOUNT, "valid_from", "valid_to"]), F.struct(*TERMS).alias("_terms"))
    same_terms = F.struct(*TERMS).eqNullSafe(F.col("_terms"))
    return clean.join(held, (F.col("book") == F.col("_book")) & (F.col("account_id") == F.col("_account_id"))
                      & F.col("process_dt").between(F.col("_valid_from"), F.col("_valid_to")) & same_terms, "left_anti")


class TermsHistory:
    """The stored history.  An update adds the new periods of the accounts it touches and leaves all others alone."""

    TABLE = "terms"
    STORED = T.StructType([*HISTORY.fields, T.StructField("revision", T.IntegerType())])

    def __init__(self, spark: SparkSession, path: str):
        self.tables = VersionedStore(spark, path)

    def update(self, clean: DataFrame, batch: DataFrame | None = None) -> None:
        """Bring the history in line with `clean`, the merged rows after `batch` arrived (without one: all accounts).

        An account that a correction left without clean rows keeps one empty
        period, which readers drop.
        """
        accounts = (clean if batch is None else batch.where(F.col("account_id").isNotNull())).select(*ACCOUNT).distinct()
        periods = account_terms_history(clean if batch is None else clean.join(accounts, ACCOUNT, "left_semi"))
        revised = accounts.join(periods, ACCOUNT, "left").withColumn("revision", F.lit(self.tables.version() + 1))
        self.tables.commit(self.tables.stage(self.TABLE, revised.select(*self.STORED.fieldNames()), append=batch is not None,
                                             dated=False))

    def read(self) -> DataFrame:
        """The latest periods of every account."""
        stored = self.tables.read(self.TABLE, self.STORED)
        latest = F.max("revision").over(Window.partitionBy(*ACCOUNT))  # one account's periods
        return stored.withColumn("latest", latest).where("revision = latest AND valid_from IS NOT NULL").select(*HISTORY.fieldNames())
