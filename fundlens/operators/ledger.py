"""Comparison of the snapshots and the published report with accounting's general ledger.

The ledger gives closing balances on a few dates a year, as postings per
account.  An account's closing balance is the sum of its postings, so a wrong
posting and its reversal cancel out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.numeric import wide_sum
from fundlens.operators.classify import with_lines
from fundlens.schemas import DEPOSIT_BOOK, LOAN_BOOK, WIDE_AMOUNT
from fundlens.sources.lines import LineCatalog


def account_ledger(deposit_ledger: DataFrame, loan_ledger: DataFrame) -> DataFrame:
    """Ledger balance per book, date and account; postings without an account add up under NULL."""
    postings = deposit_ledger.withColumn("book", F.lit(DEPOSIT_BOOK)).unionByName(
        loan_ledger.withColumn("book", F.lit(LOAN_BOOK)))
    return postings.groupBy("book", "ledger_dt", "account_id").agg(wide_sum("amount").alias("ledger_balance"))


def _closing_rows(clean: DataFrame, ledger: DataFrame) -> DataFrame:
    """Clean rows on the ledger's closing dates."""
    return clean.withColumnRenamed("process_dt", "ledger_dt").join(
        ledger.select("book", "ledger_dt").distinct(), ["book", "ledger_dt"], "left_semi")


def ledger_breaks(clean: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every account whose snapshot and ledger disagree on a closing date, with the kind of break.

    Both sides meet account by account, so the differences of a book and date
    add up to its clean balances minus its ledger total.
    """
    snapshots = _closing_rows(clean, ledger).select(
        "book", "ledger_dt", "account_id", F.col("balance").alias("snapshot_balance"), F.lit(True).alias("in_snapshots"))
    both = snapshots.join(ledger.withColumn("in_ledger", F.lit(True)), ["book", "ledger_dt", "account_id"], "full")
    zero = F.lit(0).cast(WIDE_AMOUNT)
    difference = F.coalesce(F.col("snapshot_balance").cast(WIDE_AMOUNT), zero) - F.coalesce("ledger_balance", zero)
    kind = (F.when(F.col("account_id").isNull(), F.lit("no_account"))
             .when(F.col("in_snapshots").isNull(), F.lit("no_clean_row"))
             .when(F.col("in_ledger").isNull(), F.lit("no_posting"))
             .when(difference != 0, F.lit("amount")))
    return both.select("ledger_dt", "book", "account_id", kind.alias("kind"), "snapshot_balance", "ledger_balance",
                       difference.cast(WIDE_AMOUNT).alias("difference")).where(F.col("kind").isNotNull())


def reconcile_report_to_ledger(summary: DataFrame, clean: DataFrame, ledger: DataFrame,
                               catalog: LineCatalog) -> DataFrame:
    """Each published line's balance beside the ledger's, on every closing date.

    Sections and groups take all postings of their book.  Leaves take the
    postings of the accounts that the snapshots count in them on that date.
    """
    lines = with_lines(_closing_rows(clean, ledger), catalog).select(
        "book", "ledger_dt", "account_id", "line_id", "segment_code")
    spread = (ledger.join(lines, ["book", "ledger_dt", "account_id"], "left")
                    .groupBy("book", "ledger_dt", "line_id", "segment_code").agg(F.sum("ledger_balance").alias("ledger")))
    targets = catalog.summary_targets(F.col("book"), F.col("line_id"), F.col("segment_code"))
    per_line = (spread.select("ledger_dt", F.explode(targets).alias("funding_id"), "ledger")
                      .groupBy("ledger_dt", "funding_id").agg(F.sum("ledger").alias("ledger")))
    grid = ledger.select("ledger_dt").distinct().select("ledger_dt", F.explode(catalog.report_id_array()).alias("funding_id"))
    published = summary.select(F.col("process_dt").alias("ledger_dt"), "funding_id", F.col("balance").alias("published"))
    joined = grid.join(published, ["ledger_dt", "funding_id"], "left").join(per_line, ["ledger_dt", "funding_id"], "left")
    amount = F.coalesce("ledger", F.lit(0)).cast(WIDE_AMOUNT)
    return joined.select("ledger_dt", "funding_id", catalog.code_column(F.col("funding_id")).alias("funding_code"),
                         "published", amount.alias("ledger"),
                         F.coalesce(F.col("published").cast(WIDE_AMOUNT) == amount, F.lit(False)).alias("ok"))
