"""Clean current snapshots from the raw deposit and loan feeds.

The feeds are dirty: a (process_dt, account_id) key can arrive as exact
repeats or as corrected versions with a later ``extract_ts``; some rows
miss required values.  Every report is computed on the *clean rows*
defined here: per book and key the latest extract wins, repeats collapse,
a tie between different versions rejects the key, and rows breaking a
table constraint are quarantined with their reason.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.schemas import (DEPOSIT_BOOK, LOAN_BOOK, MAX_TEXT, SNAPSHOT, SNAPSHOT_COLUMNS,
                              SNAPSHOT_KEY)
from fundlens.sources.lines import LineCatalog


VALUES = [c for c in SNAPSHOT_COLUMNS if c not in (*SNAPSHOT_KEY, "extract_ts")]
# Merges sort by the key. Spark compares the first column as a number and looks at whole rows only where it is equal,
# so the column with the most values comes first; rows of one account also compress well beside each other.
MERGE_ORDER = ["account_id", "process_dt", "book"]


def unify_books(deposits: DataFrame, loans: DataFrame) -> DataFrame:
    """Stack both raw feeds into one frame with ``book`` and ``transfer_rate``."""
    dp = deposits.select(
        F.lit(DEPOSIT_BOOK).alias("book"), "process_dt", "account_id", "account_type",
        "customer_id", "customer_type", "interest_rate", F.col("vof_rate").alias("transfer_rate"),
        "balance", F.lit(None).cast("int").alias("day_past_due"), "open_date", "maturity_date",
        "close_date", "funding_id", "extract_ts")
    ln = loans.select(
        F.lit(LOAN_BOOK).alias("book"), "process_dt", "account_id", "account_type",
        "customer_id", "customer_type", "interest_rate", F.col("cof_rate").alias("transfer_rate"),
        "balance", "day_past_due", "open_date", "maturity_date", "close_date", "funding_id",
        "extract_ts")
    return dp.unionByName(ln)


def row_rule_failures(catalog: LineCatalog) -> list[tuple[str, Column]]:
    """Constraints a kept row must meet, as (rule name, failing condition)."""
    return [
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_funding_id", F.col("funding_id").isNull()),
        ("unknown_funding_id", F.col("funding_id").isNotNull()
         & ~catalog.is_known_id(F.col("funding_id"))),
        ("long_account_type", F.length("account_type") > MAX_TEXT),
        ("long_customer_type", F.length("customer_type") > MAX_TEXT),
        ("null_day_past_due", (F.col("book") == LOAN_BOOK) & F.col("day_past_due").isNull()),
    ]


def time_to(extract_ts: Column) -> Column:
    """Falls as ``extract_ts`` grows, so that a minimum finds the latest extract; free of any time zone."""
    return F.expr("TIMESTAMP_NTZ'9999-12-31'") - extract_ts


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per key: its latest extract, with ``conflict`` when latest versions differ.

    Rows with a NULL account_id are dropped.  A single aggregation by the
    key keeps, for the latest extract time, both the greatest and the least
    full row (the least is found as the minimum over the negated time, so
    the latest time still wins); they are equal exactly when every latest
    row is a repeat of one version.  Being an aggregation, it combines on
    the map side: a key delivered millions of times, or a flood of exact
    copies, reaches the shuffle as one partial row per task, so no task
    ever receives a hot key whole.
    """
    row = F.struct(*VALUES)
    reduced = (raw.where(F.col("account_id").isNotNull())
                  .groupBy(*MERGE_ORDER)
                  .agg(F.max(F.struct(F.col("extract_ts").alias("t"), row.alias("r"))).alias("_hi"),
                       F.min(F.struct(time_to(F.col("extract_ts")).alias("t"), row.alias("r"))).alias("_lo")))
    return reduced.select(
        *[F.col(f"_hi.r.{c}").alias(c) if c in VALUES else F.col("_hi.t" if c == "extract_ts" else c).alias(c)
          for c in SNAPSHOT_COLUMNS],
        (~F.col("_hi.r").eqNullSafe(F.col("_lo.r"))).alias("conflict"))


@dataclass(frozen=True)
class MergedSnapshots:
    """Clean rows and the quarantined keys of one merge."""

    clean: DataFrame
    rejected: DataFrame


def merge_snapshot_corrections(raw: DataFrame, catalog: LineCatalog) -> MergedSnapshots:
    """Merge a unified raw feed (see ``unify_books``) into clean current rows."""
    return check_versions(latest_versions(raw), catalog)


def check_versions(versions: DataFrame, catalog: LineCatalog, keep: list[str] | None = None) -> MergedSnapshots:
    """Split latest rows with their ``conflict`` mark into clean rows and quarantined ones; ``keep`` adds columns."""
    columns = [*SNAPSHOT_COLUMNS, *(keep or [])]
    rules = [("conflicting_versions", F.col("conflict")), *row_rule_failures(catalog)]
    # Nearly every row is clean, so plain conditions decide that and only the others get a list of reasons.
    failing = reduce(operator.or_, (F.coalesce(failed, F.lit(False)) for _, failed in rules))
    clean = versions.where(~failing).select(*columns)
    reasons = F.array_compact(F.array(*(F.when(failed, F.lit(name)) for name, failed in rules)))
    rejected = versions.where(failing).select(*columns, F.array_join(reasons, ",").alias("reason"))
    return MergedSnapshots(clean=clean, rejected=rejected)


def version_schema() -> T.StructType:
    """Columns of the version state: per key the latest extract time and the values at that time.

    ``hi`` is the greatest row; ``lo`` is the least one, NULL where all rows are alike.
    """
    row = T.StructType([SNAPSHOT[c] for c in VALUES])
    return T.StructType([SNAPSHOT[c] for c in SNAPSHOT_KEY] + [
        SNAPSHOT["extract_ts"], T.StructField("lo", row), T.StructField("hi", row)])


def fold_versions(versions: DataFrame) -> DataFrame:
    """One version-state row per key: the latest extract wins; ties widen the least and greatest rows.

    Being a maximum and a minimum, it gives the same state however the
    versions are batched and however often a batch is applied.  It combines
    on the map side, so a hot key or a flood of copies never reaches one task.
    """
    folded = versions.groupBy(*MERGE_ORDER).agg(
        F.max(F.struct(F.col("extract_ts").alias("t"), F.col("hi").alias("r"))).alias("_hi"),
        F.min(F.struct(time_to(F.col("extract_ts")).alias("t"), F.coalesce("lo", "hi").alias("r"))).alias("_lo"))
    return folded.select(*SNAPSHOT_KEY, F.col("_hi.t").alias("extract_ts"),
                         F.when(F.col("_lo.r") != F.col("_hi.r"), F.col("_lo.r")).alias("lo"), F.col("_hi.r").alias("hi"))


def raw_versions(raw: DataFrame) -> DataFrame:
    """Version-state rows of a raw batch; rows without an account have no key and are left out."""
    row = F.struct(*VALUES)
    return fold_versions(raw.where(F.col("account_id").isNotNull())
                            .select(*SNAPSHOT_KEY, "extract_ts", row.alias("lo"), row.alias("hi")))


def merged_from_versions(state: DataFrame, catalog: LineCatalog) -> MergedSnapshots:
    """Clean and rejected rows of a version state, by the rules of the batch merge."""
    return check_versions(state.select(
        *[F.col(f"hi.{c}").alias(c) if c in VALUES else F.col(c) for c in SNAPSHOT_COLUMNS],
        (~F.coalesce("lo", "hi").eqNullSafe(F.col("hi"))).alias("conflict")), catalog)


def clean_rows(deposits: DataFrame, loans: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Shortcut: the clean rows of both raw feeds."""
    return merge_snapshot_corrections(unify_books(deposits, loans), catalog).clean
