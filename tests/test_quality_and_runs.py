"""Quality guards, feed profiles, classification and run-log monitoring against reference SQL."""

import pytest

from fundlens import entrypoints as E
from fundlens.reference_sql import reference_sql
from tests.oracle import assert_same_rows, duck

NAMES = ["merge_snapshot_corrections", "classify_deposits", "classify_loans", "assign_funding_ids",
         "segment_accounts", "classification_drift", "bucket_migrations", "overdue_transitions",
         "tenor_positions", "segment_positions", "book_totals",
         "input_presence", "unclassified_rows", "control_totals", "post_load_checks", "duplicate_keys",
         "snapshot_constraint_violations", "reconcile_summary_to_source", "days_needing_rerun",
         "latest_run_status", "failed_run_count", "latest_run_duration", "run_failure_streaks"]


def test_run_history_order(spark, odd_dir):
    assert_same_rows(E.run_history(spark, odd_dir), duck(odd_dir), reference_sql("run_history"), ordered=True)


@pytest.mark.parametrize("name", ["balance_weighted_rates", "mtd_average_balances", "summary_date_status"])
def test_position_analytics_match_reference_sql(spark, odd_dir, name):
    assert_same_rows(getattr(E, name)(spark, odd_dir), duck(odd_dir), reference_sql(name))
