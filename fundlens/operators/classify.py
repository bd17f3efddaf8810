"""Classification of snapshot rows into report lines.

Each clean row gets the bucket code its rules give (``rule_code``), the
report line it is counted on (``funding_id``: a line id supplied by the
source is sticky, otherwise the rule code's line) and its customer segment
line.  All of it is projection over the fact rows; the line lookups are
literal maps built from the small line dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import rules
from fundlens.schemas import DEPOSIT_BOOK, LOAN_BOOK
from fundlens.sources.lines import UNKNOWN_ID, LineCatalog


def classify_deposits(clean: DataFrame) -> DataFrame:
    """Tenor bucket code of every clean deposit row."""
    return (clean.where(F.col("book") == DEPOSIT_BOOK)
                 .select("process_dt", "account_id",
                         rules.tenor_days().alias("tenor_days"),
                         rules.deposit_bucket_code().alias("funding_code")))


def classify_loans(clean: DataFrame) -> DataFrame:
    """Bucket code of every clean loan row: overdue, product, then tenor."""
    return (clean.where(F.col("book") == LOAN_BOOK)
                 .select("process_dt", "account_id",
                         rules.tenor_days().alias("tenor_days"),
                         rules.loan_bucket_code().alias("funding_code")))


def with_lines(clean: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Add ``rule_code``, the resolved ``line_id`` and ``segment_code`` to clean rows.

    ``line_id`` is the row's own funding_id unless that is -1 (not yet
    classified); then it is the id of the line whose code equals the rule
    code, or -1 when no line has that code.
    """
    code = rules.rule_code()
    return (clean.withColumn("rule_code", code)
                 .withColumn("line_id",
                             F.when(F.col("funding_id") != UNKNOWN_ID, F.col("funding_id"))
                              .otherwise(F.coalesce(catalog.code_to_id(F.col("rule_code")),
                                                    F.lit(UNKNOWN_ID))))
                 .withColumn("segment_code", rules.segment_code()))


def assign_funding_ids(clean: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Report line of every clean row of both books."""
    return (with_lines(clean, catalog)
            .select("book", "process_dt", "account_id", "rule_code",
                    F.col("line_id").cast("int").alias("funding_id")))


def segment_accounts(clean: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Customer segment line of every clean row of both books."""
    seg = rules.segment_code()
    return clean.select("book", "process_dt", "account_id", seg.alias("segment_code"),
                        catalog.code_to_id(seg).alias("segment_id"))


def classification_drift(clean: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Rows whose source-supplied line differs from the line the rules give."""
    code = rules.rule_code()
    return (clean.where(F.col("funding_id") != UNKNOWN_ID)
                 .withColumn("rule_code", code)
                 .where(~F.col("funding_id").eqNullSafe(catalog.code_to_id(F.col("rule_code"))))
                 .select("book", "process_dt", "account_id",
                         F.col("funding_id").alias("preset_id"),
                         catalog.id_to_code(F.col("funding_id")).alias("preset_code"),
                         "rule_code"))


def _previous_row(df: DataFrame, *cols: str) -> DataFrame:
    """Attach the account's previous snapshot (latest earlier date) columns.

    The window is per account, so each task holds one account's history;
    a customer with very many accounts is spread over many tasks.
    """
    by_account = Window.partitionBy("book", "account_id").orderBy("process_dt")
    out = df.withColumn("prev_dt", F.lag("process_dt").over(by_account))
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(by_account))
    return out


def bucket_migrations(clean: DataFrame) -> DataFrame:
    """Accounts whose rule bucket changes from one snapshot to the next."""
    coded = clean.select("book", "account_id", "process_dt", rules.rule_code().alias("code"))
    return (_previous_row(coded, "code")
            .where(F.col("prev_dt").isNotNull() & (F.col("prev_code") != F.col("code")))
            .select("book", "account_id", "process_dt", "prev_dt",
                    F.col("prev_code").alias("from_code"), F.col("code").alias("to_code")))


def overdue_transitions(clean: DataFrame) -> DataFrame:
    """Loans falling overdue ('enter') or cured ('cure') between snapshots."""
    loans = clean.where(F.col("book") == LOAN_BOOK).select(
        "book", "account_id", "process_dt", "balance", "day_past_due")
    prev = _previous_row(loans, "day_past_due")
    now_due, was_due = F.col("day_past_due"), F.col("prev_day_past_due")
    transition = (F.when((now_due > 0) & (was_due <= 0), F.lit("enter"))
                   .when((now_due <= 0) & (was_due > 0), F.lit("cure")))
    return (prev.where(F.col("prev_dt").isNotNull())
                .withColumn("transition", transition)
                .where(F.col("transition").isNotNull())
                .select("account_id", "process_dt", "transition", "balance",
                        F.greatest(now_due, was_due).alias("day_past_due")))
