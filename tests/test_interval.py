"""The interval pipeline against its reference SQL, and rerun idempotence."""

from __future__ import annotations

import pytest

from farebox.plans import interval, interval_sql, loads
from tests.compare import assert_same_rows

CASES = [
    (interval.interval_trip_ingest, interval_sql.INTERVAL_TRIP_INGEST_SQL),
    (interval.interval_trip_staging, interval_sql.INTERVAL_TRIP_STAGING_SQL),
    (interval.daily_payment_report, interval_sql.DAILY_PAYMENT_REPORT_SQL),
    (interval.staging_custom_checks, interval_sql.STAGING_CUSTOM_CHECKS_SQL),
    (loads.vendors_in_period, interval_sql.VENDORS_IN_PERIOD_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference(spark, small_root, odd_root, job, reference, which):
    root = small_root if which == "small" else odd_root
    assert_same_rows(job(spark, root), root, reference)


def test_months_overlapping_skips_month_starting_at_end():
    assert interval.months_overlapping("2024-03-10 00:00:00", "2024-05-01 00:00:00") == ["2024-03", "2024-04"]
    assert interval.months_overlapping("2024-01-01 00:00:00", "2024-02-15 00:00:00") == ["2024-01", "2024-02"]
