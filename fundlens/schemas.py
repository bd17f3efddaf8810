"""Declared schemas of every table fundlens reads or writes.

Feeds are always read with these schemas, never inferred, so a changed
upstream type fails loudly instead of silently changing the numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATE = T.DecimalType(6, 2)          # account rates, percent a year
SUMMARY_RATE = T.DecimalType(12, 6)  # summary rates and margins
MTD_AVERAGE = T.DecimalType(20, 2)   # month-to-date average balance
WIDE_AMOUNT = T.DecimalType(38, 0)   # totals that must not overflow

MAX_TEXT = 50  # longest allowed account_type / customer_type / procedure_name

DEPOSIT_BOOK = "deposit"
LOAN_BOOK = "loan"
BOOKS = (DEPOSIT_BOOK, LOAN_BOOK)


def _fields(*spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


DEPOSIT_FEED = _fields(
    ("process_dt", T.DateType()),
    ("account_id", T.LongType()),
    ("account_type", T.StringType()),
    ("customer_id", T.LongType()),
    ("customer_type", T.StringType()),
    ("interest_rate", RATE),
    ("vof_rate", RATE),
    ("balance", T.LongType()),
    ("open_date", T.DateType()),
    ("maturity_date", T.DateType()),
    ("close_date", T.DateType()),
    ("funding_id", T.IntegerType()),
    ("extract_ts", T.TimestampNTZType()),
)

LOAN_FEED = _fields(
    ("process_dt", T.DateType()),
    ("account_id", T.LongType()),
    ("account_type", T.StringType()),
    ("customer_id", T.LongType()),
    ("customer_type", T.StringType()),
    ("interest_rate", RATE),
    ("cof_rate", RATE),
    ("balance", T.LongType()),
    ("day_past_due", T.IntegerType()),
    ("open_date", T.DateType()),
    ("maturity_date", T.DateType()),
    ("close_date", T.DateType()),
    ("funding_id", T.IntegerType()),
    ("extract_ts", T.TimestampNTZType()),
)

# Both books in one frame: the transfer rate (vof_rate for deposits, cof_rate
# for loans) is ``transfer_rate`` and deposits carry a NULL day_past_due.
SNAPSHOT = _fields(
    ("book", T.StringType()),
    ("process_dt", T.DateType()),
    ("account_id", T.LongType()),
    ("account_type", T.StringType()),
    ("customer_id", T.LongType()),
    ("customer_type", T.StringType()),
    ("interest_rate", RATE),
    ("transfer_rate", RATE),
    ("balance", T.LongType()),
    ("day_past_due", T.IntegerType()),
    ("open_date", T.DateType()),
    ("maturity_date", T.DateType()),
    ("close_date", T.DateType()),
    ("funding_id", T.IntegerType()),
    ("extract_ts", T.TimestampNTZType()),
)
SNAPSHOT_COLUMNS = SNAPSHOT.fieldNames()
SNAPSHOT_KEY = ["book", "process_dt", "account_id"]

FUNDING_LINES = _fields(
    ("funding_id", T.IntegerType()),
    ("funding_code", T.StringType()),
    ("funding_name", T.StringType()),
    ("funding_parent_id", T.IntegerType()),
    ("funding_level", T.IntegerType()),
    ("sort_order", T.IntegerType()),
    ("rec_created_dt", T.TimestampNTZType()),
    ("rec_updated_dt", T.TimestampNTZType()),
)

FUNDING_LINE_CHANGES = _fields(
    ("change_id", T.LongType()),
    ("funding_id", T.IntegerType()),
    ("funding_code", T.StringType()),
    ("funding_name", T.StringType()),
    ("funding_parent_id", T.IntegerType()),
    ("funding_level", T.IntegerType()),
    ("sort_order", T.IntegerType()),
    ("changed_at", T.TimestampNTZType()),
)

RUN_LOG = _fields(
    ("log_id", T.LongType()),
    ("procedure_name", T.StringType()),
    ("process_dt", T.DateType()),
    ("start_time", T.TimestampNTZType()),
    ("end_time", T.TimestampNTZType()),
    ("is_successful", T.BooleanType()),
    ("error_log", T.StringType()),
    ("rec_created_dt", T.TimestampNTZType()),
)

LEDGER = _fields(
    ("posting_id", T.LongType()),
    ("ledger_dt", T.DateType()),
    ("account_id", T.LongType()),
    ("amount", T.LongType()),
)

# The published daily summary: one row per business date and report line.
SUMMARY = _fields(
    ("process_dt", T.DateType()),
    ("funding_id", T.IntegerType()),
    ("funding_code", T.StringType()),
    ("balance", T.LongType()),
    ("avg_balance_mtd", MTD_AVERAGE),
    ("acct_cnt", T.IntegerType()),
    ("interest_rate", SUMMARY_RATE),
    ("vof_cof_rate", SUMMARY_RATE),
    ("margin", SUMMARY_RATE),
)
SUMMARY_COLUMNS = SUMMARY.fieldNames()

# Positions per bucket, segment or book (tenor_positions and friends).
POSITIONS = _fields(
    ("process_dt", T.DateType()),
    ("book", T.StringType()),
    ("funding_id", T.IntegerType()),
    ("balance", T.LongType()),
    ("acct_cnt", T.LongType()),
    ("interest_rate", SUMMARY_RATE),
    ("transfer_rate", SUMMARY_RATE),
)
POSITION_COLUMNS = POSITIONS.fieldNames()

TABLE_SCHEMAS = {
    "deposit_snapshots": DEPOSIT_FEED,
    "loan_snapshots": LOAN_FEED,
    "funding_lines": FUNDING_LINES,
    "funding_line_changes": FUNDING_LINE_CHANGES,
    "run_log": RUN_LOG,
    "deposit_ledger": LEDGER,
    "loan_ledger": LEDGER,
}
