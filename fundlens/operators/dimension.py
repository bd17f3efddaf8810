"""Maintenance of the report-line dimension: validated loads and the edits feed.

Validation is expressed as DataFrame checks.  The edits feed may be of any
length: its edits are judged together, by the periods in which each line
holds a code, and never pass through one process.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.session import cut_lineage
from fundlens.sources.lines import UNKNOWN_CODE, UNKNOWN_ID, UNKNOWN_NAME

REQUIRED = ["funding_id", "funding_code", "funding_name", "funding_level", "sort_order",
            "rec_created_dt", "rec_updated_dt"]


class DimensionRejected(ValueError):
    """The line dimension breaks a constraint; nothing is written."""


def line_violations(lines: DataFrame) -> DataFrame:
    """Rule and count of every constraint the dimension breaks (only non-zero rules)."""
    dup_codes = lines.groupBy("funding_code").count().where(F.col("count") > 1) \
                     .select(F.lit("duplicate_code").alias("rule"), F.col("count").alias("n"))
    dup_ids = lines.groupBy("funding_id").count().where(F.col("count") > 1) \
                   .select(F.lit("duplicate_id").alias("rule"), F.col("count").alias("n"))
    orphans = (lines.where(F.col("funding_parent_id").isNotNull())
                    .join(lines.select(F.col("funding_id").alias("funding_parent_id")), "funding_parent_id", "left_anti")
                    .select(F.lit("unknown_parent").alias("rule"), F.lit(1).cast("bigint").alias("n")))
    nulls = lines.select(F.explode(F.array(*[
        F.struct(F.lit(f"null_{c}").alias("rule"), F.col(c).isNull().alias("bad")) for c in REQUIRED])).alias("x")) \
        .where("x.bad").select("x.rule", F.lit(1).cast("bigint").alias("n"))
    return (dup_codes.unionByName(dup_ids).unionByName(orphans).unionByName(nulls)
                     .groupBy("rule").agg(F.sum("n").alias("violations")))


def with_unknown_member(lines: DataFrame) -> DataFrame:
    """Add the unknown member (-1) if absent, stamped with the earliest creation time."""
    first = lines.select(F.min("rec_created_dt")).scalar()
    has_unknown = lines.where(F.col("funding_id") == UNKNOWN_ID).select(F.lit(True)).scalar()
    member = lines.sparkSession.range(1).select(
        F.lit(UNKNOWN_ID).cast("int").alias("funding_id"), F.lit(UNKNOWN_CODE).alias("funding_code"),
        F.lit(UNKNOWN_NAME).alias("funding_name"), F.lit(None).cast("int").alias("funding_parent_id"),
        F.lit(-1).cast("int").alias("funding_level"), F.lit(-1).cast("int").alias("sort_order"),
        first.alias("rec_created_dt"), first.alias("rec_updated_dt")).where(has_unknown.isNull())
    return lines.select(*schemas.FUNDING_LINES.fieldNames()).unionByName(member)


def load_report_lines(lines: DataFrame) -> DataFrame:
    """The validated dimension with the unknown member; raises when a constraint fails."""
    bad = line_violations(lines).collect()
    if bad:
        raise DimensionRejected(", ".join(f"{r['rule']}: {r['violations']}" for r in bad))
    return with_unknown_member(lines)


@dataclass(frozen=True)
class LineChangeResult:
    lines: DataFrame
    skipped: DataFrame


ATTRIBUTES = ["funding_code", "funding_name", "funding_parent_id", "funding_level", "sort_order"]


def _code_periods(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Which line holds which code between which places in the order of edits, given the accepted edits."""
    at_start = F.lit(None).cast(accepted.schema["place"].dataType).alias("place")
    held = lines.select("funding_id", "funding_code", at_start, F.lit(True).alias("adds")) \
                .unionByName(accepted.select("funding_id", "funding_code", "place", "adds"))
    following = Window.partitionBy("funding_id").orderBy(F.asc_nulls_first("place"))
    return held.select(F.col("funding_id").alias("holder"), F.col("funding_code").alias("held_code"),
                       F.col("place").alias("since"), F.lead("place").over(following).alias("until"), "adds")


def _judge(lines: DataFrame, edits: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every edit with the reason to skip it, if any, supposing that the edits in `accepted` took effect."""
    periods = _code_periods(lines, accepted)
    known = periods.where("adds").select(F.col("holder").alias("funding_id"), F.col("since").alias("created"),
                                         F.lit(True).alias("known")).dropDuplicates(["funding_id"])
    before = F.col("since").isNull() | (F.col("since") < F.col("place"))
    clashing = edits.join(periods, (F.col("funding_code") == F.col("held_code")) & before
                          & (F.col("until").isNull() | (F.col("until") >= F.col("place")))
                          & (F.col("funding_id").isNull() | (F.col("funding_id") != F.col("holder")))) \
                    .select("place", F.lit(True).alias("clash")).distinct()
    unknown = F.col("funding_id").isNotNull() & (F.col("known").isNull() | (F.col("created") >= F.col("place")))
    return edits.join(known, "funding_id", "left").join(clashing, "place", "left").select(
        *edits.columns, F.when(unknown, "unknown_funding_id").when(F.col("clash"), "duplicate_code").alias("reason"))


def _with_new_ids(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Give accepted edits without an id the ids after the largest one, in order; a report has few lines, so they fit one task."""
    last = lines.select(F.coalesce(F.max("funding_id"), F.lit(0))).scalar()
    added = accepted.where("funding_id IS NULL").withColumn(
        "funding_id", (last + F.row_number().over(Window.orderBy("place"))).cast("int"))
    return accepted.where("funding_id IS NOT NULL").withColumn("adds", F.lit(False)).unionByName(
        added.withColumn("adds", F.lit(True)))


def apply_line_changes(lines: DataFrame, changes: DataFrame) -> LineChangeResult:
    """Apply the edits feed in order of changed_at, then change_id.

    An edit of an existing line replaces its code, name, parent, level and
    sort order and stamps ``rec_updated_dt`` with the edit time, even when
    nothing differs; an edit without an id adds a line with the next id.
    Edits naming an unknown id, or giving a code another line already has,
    are skipped and reported.

    Whether an edit counts depends on the edits before it.  All edits are
    judged at once, supposing that the ones accepted in the previous pass took
    effect, until a pass changes nothing.  Each pass settles at least the
    first edit still open, and usually all: only chains of edits that clash
    because of each other need more.
    """
    names = schemas.FUNDING_LINES.fieldNames()
    lines = lines.select(*names)
    repeats = Window.partitionBy("changed_at", "change_id").orderBy("funding_id", *ATTRIBUTES)
    edits = cut_lineage(changes.select("change_id", "funding_id", *ATTRIBUTES, "changed_at", F.struct(
        "changed_at", "change_id", F.row_number().over(repeats).alias("n")).alias("place")))
    judged, state = edits.withColumn("reason", F.lit(None).cast("string")), None
    while True:
        accepted = _with_new_ids(lines, judged.where("reason IS NULL").drop("reason"))
        judged = cut_lineage(_judge(lines, edits, accepted))
        seen, state = state, judged.where("reason IS NOT NULL").agg(
            F.count("*"), F.sum(F.xxhash64("place", "reason").cast("decimal(38,0)"))).first()
        if state == seen:
            break

    latest = accepted.groupBy("funding_id").agg(
        F.max_by(F.struct(*ATTRIBUTES, "changed_at"), "place").alias("edit"), F.min("changed_at").alias("first_edit"))
    result = lines.withColumn("known", F.lit(True)).join(latest, "funding_id", "full").select(
        "funding_id", *(F.when(F.col("edit").isNull(), F.col(c)).otherwise(F.col("edit")[c]).alias(c) for c in ATTRIBUTES),
        F.when(F.col("known"), F.col("rec_created_dt")).otherwise(F.col("first_edit")).alias("rec_created_dt"),
        F.coalesce("edit.changed_at", "rec_updated_dt").alias("rec_updated_dt")).select(*names)
    return LineChangeResult(lines=result, skipped=judged.where("reason IS NOT NULL").select(
        "change_id", "funding_id", "funding_code", "reason"))
