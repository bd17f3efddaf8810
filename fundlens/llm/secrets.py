"""Secret scan: strong patterns stand alone, weak parts count only where the parts of one credential meet.

A 40-character key, an account name or a server address is harmless by itself.
It is reported when its counterparts lie within reach in the same text: the
parts are intervals, joined by the stretches of text that they touch. Everything
runs on built-in SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

REACH = 200  # code points between the parts of one credential


@dataclass(frozen=True)
class Kind:
    """One kind of span. `role` is its part in a credential; a `weak` kind needs its counterparts nearby."""

    name: str
    pattern: str
    role: str
    weak: bool = False
    needs: tuple[str, ...] = ()
    group: int = 0          # the part of the match that `min_length` and `holds` look at
    min_length: int = 0
    holds: tuple[str, ...] = ()


KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         "secret", group=2, min_length=8),
    Kind("access", "AKIA[A-Z0-9]{12,}", "identifier"),
    Kind("hex", "[0-9a-f]{32,}", "secret"),
    Kind("key", "(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", "secret", weak=True, needs=("identifier",),
         holds=("[a-z]", "[A-Z]", "[0-9]")),
    Kind("account", r"""(?i)\b(?:client|account|tenant|user|login)(?:[_-]?(?:id|name))?["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""",
         "identifier", weak=True, needs=("secret",), group=1, min_length=3),
    Kind("endpoint", r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", "endpoint", weak=True, needs=("identifier", "secret")),
)


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """Matches of one kind in order, each with the length of the text between it and the match before."""
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else whole
    between = F.split(text, kind.pattern, -1)

    def hit(m: Column) -> Column:
        holds = [F.length(m["value"]) >= kind.min_length, *(m["value"].rlike(p) for p in kind.holds)]
        return F.struct(F.lit(number).alias("kind"), F.length(m["between"]).alias("gap"),
                        F.length(m["whole"]).alias("size"), reduce(Column.__and__, holds).alias("ok"))

    zipped = F.arrays_zip(F.slice(between, F.lit(1), F.size(whole)).alias("between"), whole.alias("whole"), value.alias("value"))
    return F.when(text.rlike(kind.pattern), F.transform(zipped, hit))


def _links(hits: DataFrame) -> DataFrame:
    """Weak hits whose counterparts all lie within reach, found by joining intervals on the stretches they touch.

    Hits of one kind don't overlap, so a stretch holds few of them in however long a text.
    """
    role = F.element_at(F.array(*(F.lit(k.role) for k in KINDS)), F.col("kind") + 1)
    weak = F.element_at(F.array(*(F.lit(k.weak) for k in KINDS)), F.col("kind") + 1)
    needs = F.element_at(F.array(*(F.array(*map(F.lit, k.needs)).cast("array<string>") for k in KINDS)), F.col("kind") + 1)

    def stretches(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / REACH), F.floor(last / REACH))).alias("stretch")

    seekers = hits.filter(weak).select("row", "kind", "start", "end", needs.alias("needs"),
                                       stretches(F.greatest(F.col("start") - REACH, F.lit(0)), F.col("end") + REACH))
    parts = hits.select("row", role.alias("role"), F.col("start").alias("from"), F.col("end").alias("to"),
                        stretches(F.col("start"), F.col("end")))
    near = (F.col("from") <= F.col("end") + REACH) & (F.col("to") >= F.col("start") - REACH)
    met = seekers.join(parts, ["row", "stretch"]).filter(near & F.array_contains("needs", F.col("role")))
    return met.groupBy("row", "kind", "start", "end", "needs").agg(F.collect_set("role").alias("roles")).filter(
        F.size("roles") == F.size("needs")).select("row", "kind", "start", "end")


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id and `spans`, an array of (start, kind, end) in order of start and kind.

    `kind` is the number of the kind in KINDS; places are code points and ends are exclusive. A null or
    empty text has no spans, repeated rows and null ids each give their own row, and other columns are ignored.
    """
    text = F.col("text")
    found = [F.coalesce(_matches(text, i, kind), F.array().cast("array<struct<kind:int,gap:int,size:int,ok:boolean>>"))
             for i, kind in enumerate(KINDS)]
    scanned = cut_lineage(documents.select("doc_id", F.monotonically_increasing_id().alias("row"), F.concat(*found).alias("hits")))

    # The end of a match is the sum of all gaps and sizes up to it. Kinds follow each other in the array.
    so_far = Window.partitionBy("row", "m.kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = scanned.select("row", F.posexplode("hits").alias("at", "m")).withColumn(
        "end", F.sum(F.col("m.gap").cast("long") + F.col("m.size")).over(so_far))
    hits = cut_lineage(placed.filter("m.ok").select("row", "m.kind", (F.col("end") - F.col("m.size")).alias("start"), "end"))

    strong = [i for i, kind in enumerate(KINDS) if not kind.weak]
    spans = hits.filter(F.col("kind").isin(strong)).unionByName(_links(hits)).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    return scanned.select("doc_id", "row").join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("spans"))


def secret_digests(spans: DataFrame) -> DataFrame:
    """Counts of the strong kinds, the digest of their places, and all spans as text."""
    names = F.array(*(F.lit(k.name) for k in KINDS))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind].name}")

    strong = [i for i, kind in enumerate(KINDS) if not kind.weak]
    counts = [count(i) for i in strong]
    base = F.filter("spans", lambda s: s["kind"].isin(strong))
    return spans.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the documents table."""
    return secret_digests(find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet")))
