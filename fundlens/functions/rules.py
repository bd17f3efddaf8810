"""Classification rules of the funding report, as Column expressions.

Every rule is a chain of built-in ``when`` expressions, so it runs inside
whole-stage code generation and never leaves the JVM.  The bucket tables
below are the report's definitions; change them here and every query
follows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.schemas import DEPOSIT_BOOK, LOAN_BOOK

# Deposit tenor buckets by original tenor (maturity_date - open_date, in days).
# Each entry is (first day, last day, report code), bounds inclusive, first
# match wins.  A deposit without maturity is a demand deposit; every other
# tenor (zero, negative, 706 days and more, or a maturity without an open
# date) falls into the 24-36 month bucket.
DEPOSIT_DEMAND_CODE = "DP01001"
DEPOSIT_TENOR_BUCKETS = [
    (1, 24, "DP01002"),      # 1 to 3 weeks
    (25, 165, "DP01003"),    # 1 to 5 months
    (166, 195, "DP01004"),   # 6 months
    (196, 225, "DP01005"),   # 7 months
    (226, 345, "DP01006"),   # 8 to 11 months
    (346, 375, "DP01007"),   # 12 months
    (376, 405, "DP01008"),   # 13 months
    (406, 705, "DP01009"),   # 14 to 23 months
]
DEPOSIT_OTHER_CODE = "DP010010"  # 24 to 36 months, the catch-all

# Loan buckets: overdue first, then the two special products (exact match
# on account_type), then original tenor against inclusive ceilings in days.
# Zero and negative tenors are short term; a NULL tenor lands in the last
# bucket (over 180 months).
LOAN_OVERDUE_CODE = "LN01001"
LOAN_PRODUCT_CODES = [
    ("CV CCSTK", "LN01002"),       # secured on a savings book
    ("CV VND LS USD", "LN01003"),  # local-currency loan at a foreign-currency rate
]
LOAN_TENOR_CEILINGS = [
    (365, "LN01004"),    # short term
    (1825, "LN01005"),   # medium term
    (3650, "LN01006"),   # long term up to 120 months
    (5475, "LN01007"),   # long term up to 180 months
]
LOAN_OTHER_CODE = "LN01008"  # long term over 180 months, the catch-all

# Customer segment lines: (business code, individual code) per book.  Only
# the exact label ``Business`` is business; case, spaces, empty text and
# NULL are individual.
BUSINESS_LABEL = "Business"
SEGMENT_CODES = {
    DEPOSIT_BOOK: ("DP02001", "DP02002"),
    LOAN_BOOK: ("LN02001", "LN02002"),
}
# The column holding the segment label differs by book.
SEGMENT_COLUMN = {DEPOSIT_BOOK: "account_type", LOAN_BOOK: "customer_type"}


def tenor_days(open_col: str = "open_date", maturity_col: str = "maturity_date") -> Column:
    """Original tenor in days; NULL when either date is NULL."""
    return F.datediff(F.col(maturity_col), F.col(open_col))


def deposit_bucket_code(tenor: Column | None = None) -> Column:
    """Report code of a deposit row from its maturity and original tenor."""
    tenor = tenor_days() if tenor is None else tenor
    chain = F.when(F.col("maturity_date").isNull(), F.lit(DEPOSIT_DEMAND_CODE))
    for low, high, code in DEPOSIT_TENOR_BUCKETS:
        chain = chain.when(tenor.between(low, high), F.lit(code))
    return chain.otherwise(F.lit(DEPOSIT_OTHER_CODE))


def loan_bucket_code(tenor: Column | None = None) -> Column:
    """Report code of a loan row: overdue, then product, then original tenor."""
    tenor = tenor_days() if tenor is None else tenor
    chain = F.when(F.col("day_past_due") > 0, F.lit(LOAN_OVERDUE_CODE))
    for product, code in LOAN_PRODUCT_CODES:
        chain = chain.when(F.col("account_type") == F.lit(product), F.lit(code))
    for ceiling, code in LOAN_TENOR_CEILINGS:
        chain = chain.when(tenor <= ceiling, F.lit(code))
    return chain.otherwise(F.lit(LOAN_OTHER_CODE))


def rule_code(book_col: str = "book") -> Column:
    """Bucket code for a row of either book."""
    return (F.when(F.col(book_col) == DEPOSIT_BOOK, deposit_bucket_code())
             .otherwise(loan_bucket_code()))


def segment_code(book_col: str = "book") -> Column:
    """Segment line code: deposits read account_type, loans customer_type."""
    dp_business, dp_individual = SEGMENT_CODES[DEPOSIT_BOOK]
    ln_business, ln_individual = SEGMENT_CODES[LOAN_BOOK]
    return (F.when(F.col(book_col) == DEPOSIT_BOOK,
                   F.when(F.col(SEGMENT_COLUMN[DEPOSIT_BOOK]) == BUSINESS_LABEL, F.lit(dp_business))
                    .otherwise(F.lit(dp_individual)))
             .otherwise(F.when(F.col(SEGMENT_COLUMN[LOAN_BOOK]) == BUSINESS_LABEL, F.lit(ln_business))
                         .otherwise(F.lit(ln_individual))))


def day_key(date_col: str = "process_dt") -> Column:
    """The YYYYMMDD integer of a date."""
    d = F.col(date_col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(date_col: str | Column = "process_dt") -> Column:
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(d, "month")
