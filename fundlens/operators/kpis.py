"""Treasury KPIs read from the section and bucket lines of the reporting view.

KPIs always read specific lines (DP, LN, DP01, DP01001, ...), never a sum
over all lines, because sections and groups repeat their children.  The
view has at most a few dozen rows per date, so every KPI is a conditional
aggregation per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BILLION = 1e9
# Loan-to-deposit bands: green below 0.85, amber from 0.85 to 0.90 inclusive, red above.
LDR_AMBER_FROM = (17, 20)  # 0.85 as a fraction
LDR_RED_ABOVE = (9, 10)    # 0.90 as a fraction
# Short tenor: deposit buckets up to six months of original tenor.
SHORT_TENOR_CODES = ["DP01002", "DP01003", "DP01004"]
# Risk-weight lines of the loan tenor breakdown; they are placeholders and
# stay out of the tenor mix.
RISK_WEIGHT_CODES = ["LN01009", "LN010010", "LN010011", "LN010012", "LN010013"]
SEGMENT_LEAVES = [("DP02001", "deposits", "Business"), ("DP02002", "deposits", "Individual"),
                  ("LN02001", "loans", "Business"), ("LN02002", "loans", "Individual")]


def _pick(code: str, col: str) -> Column:
    return F.max(F.when(F.col("funding_code") == code, F.col(col)))


def section_values(view: DataFrame) -> DataFrame:
    """Per date: the balances and display rates of the lines the KPIs read."""
    codes = ["DP", "LN", "DP01", "DP01001", *SHORT_TENOR_CODES]
    return view.groupBy("process_dt").agg(
        *[_pick(c, "balance").alias(f"bal_{c}") for c in codes],
        _pick("DP", "interest_rate").alias("ir_DP"), _pick("LN", "interest_rate").alias("ir_LN"),
        _pick("DP", "vof_cof_rate").alias("tr_DP"), _pick("LN", "vof_cof_rate").alias("tr_LN"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _ldr_below(ln: Column, dp: Column, frac: tuple[int, int]) -> Column:
    """Exact ``ln / dp < a / b`` on integers (dp not zero)."""
    a, b = frac
    lhs, rhs = ln.cast("decimal(38,0)") * b, dp.cast("decimal(38,0)") * a
    return F.when(dp > 0, lhs < rhs).otherwise(lhs > rhs)


def _ldr_at_most(ln: Column, dp: Column, frac: tuple[int, int]) -> Column:
    a, b = frac
    lhs, rhs = ln.cast("decimal(38,0)") * b, dp.cast("decimal(38,0)") * a
    return F.when(dp > 0, lhs <= rhs).otherwise(lhs >= rhs)


def kpi_columns() -> dict[str, Column]:
    dp, ln, dp01 = F.col("bal_DP"), F.col("bal_LN"), F.col("bal_DP01")
    ldr_known = dp.isNotNull() & (dp != 0) & ln.isNotNull()
    band = (F.when(~ldr_known, F.lit(None).cast("string"))
             .when(_ldr_below(ln, dp, LDR_AMBER_FROM), F.lit("green"))
             .when(_ldr_at_most(ln, dp, LDR_RED_ABOVE), F.lit("amber"))
             .otherwise(F.lit("red")))
    dep_rate, loan_rate = F.col("ir_DP").cast("double"), F.col("ir_LN").cast("double")
    spread = F.when(dep_rate.isNull() & loan_rate.isNull(), F.lit(None).cast("double")) \
              .otherwise(F.coalesce(loan_rate, F.lit(0.0)) - F.coalesce(dep_rate, F.lit(0.0)))
    short = sum((F.coalesce(F.col(f"bal_{c}"), F.lit(0)) for c in SHORT_TENOR_CODES[1:]),
                F.coalesce(F.col(f"bal_{SHORT_TENOR_CODES[0]}"), F.lit(0)))
    return {
        "deposits_bn": dp.cast("double") / BILLION,
        "loans_bn": ln.cast("double") / BILLION,
        "ldr": _ratio(ln, dp),
        "band": band,
        "deposit_rate": dep_rate,
        "loan_rate": loan_rate,
        "spread": spread,
        "deposit_margin": (F.col("tr_DP") - F.col("ir_DP")).cast("double"),
        "loan_margin": (F.col("tr_LN") - F.col("ir_LN")).cast("double"),
        "casa_share": _ratio(F.col("bal_DP01001"), dp01),
        "short_share": _ratio(short, dp01),
    }


def kpis(view: DataFrame, *names: str) -> DataFrame:
    """The named KPIs per published date."""
    cols = kpi_columns()
    return section_values(view).select("process_dt", *[cols[n].alias(n) for n in names])


TREASURY_KPIS = ["deposits_bn", "loans_bn", "ldr", "band", "deposit_rate", "loan_rate", "spread",
                 "deposit_margin", "loan_margin", "casa_share", "short_share"]


def treasury_kpis_daily(view: DataFrame) -> DataFrame:
    return kpis(view, *TREASURY_KPIS)


def tenor_mix(view: DataFrame) -> DataFrame:
    """Each tenor bucket's balance and whole-percent share of its book per date."""
    code = F.col("funding_code")
    side = F.when(F.left(F.trim(code), F.lit(2)) == "DP", F.lit("deposits")).otherwise(F.lit("loans"))
    leaves = view.where((F.col("funding_level") == 2) & (F.substring(code, 3, 2) == "01")
                        & ~code.isin(RISK_WEIGHT_CODES) & (F.col("balance") > 0))
    total = F.sum("balance").over(Window.partitionBy("process_dt", "book"))
    label = F.regexp_replace(F.ltrim(F.col("funding_name")), r"^[A-Za-z]\. ", "")
    return (leaves.withColumn("book", side)
                  .select("process_dt", "book", "funding_code", label.alias("label"), "balance",
                          _half_up_percent(F.col("balance"), total).alias("pct")))


def _half_up_percent(part: Column, whole: Column) -> Column:
    """``round(100 * part / whole)`` half-up, in exact integer arithmetic (positive inputs)."""
    p, w = part.cast("decimal(38,0)"), whole.cast("decimal(38,0)")
    return F.floor((p * 200 + w) / (w * 2)).cast("int")


def segment_mix(view: DataFrame) -> DataFrame:
    """Business and Individual share of each book per date."""
    mapping = F.create_map(*[F.lit(x) for code, book, seg in SEGMENT_LEAVES for x in (code, f"{book}|{seg}")])
    leaves = (view.where(F.col("funding_code").isin([c for c, _, _ in SEGMENT_LEAVES]))
                  .withColumn("_tag", F.split(F.try_element_at(mapping, F.col("funding_code")), r"\|")))
    leaves = leaves.select("process_dt", F.col("_tag")[0].alias("book"), F.col("_tag")[1].alias("segment"), "balance")
    total = F.sum("balance").over(Window.partitionBy("process_dt", "book"))
    return leaves.select("process_dt", "book", "segment", "balance", _ratio(F.col("balance"), total).alias("share"))


def funding_trend(view: DataFrame, sundays_only: bool = False) -> DataFrame:
    """Daily book sizes and spread over the whole history, in date order."""
    series = kpis(view, "deposits_bn", "loans_bn", "spread")
    if sundays_only:
        newest = view.select(F.max("process_dt")).scalar()
        series = series.where((F.dayofweek("process_dt") == 1) | (F.col("process_dt") == newest))
    return series.orderBy("process_dt")


def ldr_breach_streaks(view: DataFrame) -> DataFrame:
    """Maximal runs of calendar-consecutive dates with the loan-to-deposit ratio above 0.90.

    The input is one row per published date, so ordering the red dates of
    the whole history in one window stays small however large the books are.
    """
    vals = section_values(view)
    dp, ln = F.col("bal_DP"), F.col("bal_LN")
    red = vals.where(dp.isNotNull() & (dp != 0) & ln.isNotNull() & ~_ldr_at_most(ln, dp, LDR_RED_ABOVE)) \
              .select("process_dt", _ratio(ln, dp).alias("ldr"))
    order = Window.orderBy("process_dt")
    island = F.date_sub(F.col("process_dt"), F.row_number().over(order).cast("int"))
    return (red.withColumn("_island", island)
               .groupBy("_island")
               .agg(F.min("process_dt").alias("first_dt"), F.max("process_dt").alias("last_dt"),
                    F.max("ldr").alias("max_ldr"))
               .select("first_dt", "last_dt",
                       (F.datediff("last_dt", "first_dt") + 1).cast("int").alias("days"), "max_ldr"))
