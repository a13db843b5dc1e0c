"""Questions, batch reports and raw checks against their reference SQL."""

from __future__ import annotations

import pytest

from farebox.plans import checks, checks_sql, questions, questions_sql, reports, warehouse_build
from tests.compare import assert_same_rows

CASES = [
    (questions.short_trip_count, questions_sql.SHORT_TRIP_COUNT_SQL),
    (questions.longest_distance_day, questions_sql.LONGEST_DISTANCE_DAY_SQL),
    (questions.top_pickup_zone_day, questions_sql.TOP_PICKUP_ZONE_DAY_SQL),
    (questions.largest_tip_dropoff, questions_sql.LARGEST_TIP_DROPOFF_SQL),
    (questions.longest_trip_hours, questions_sql.LONGEST_TRIP_HOURS_SQL),
    (questions.least_used_zones, questions_sql.LEAST_USED_ZONES_SQL),
    (questions.daily_trip_count, questions_sql.DAILY_TRIP_COUNT_SQL),
    (questions.license_trip_extract, questions_sql.LICENSE_TRIP_EXTRACT_SQL),
    (questions.base_code_labels, questions_sql.BASE_CODE_LABELS_SQL),
    (reports.zone_pickup_counts, questions_sql.ZONE_PICKUP_COUNTS_SQL),
    (reports.monthly_location_revenue_job, questions_sql.MONTHLY_LOCATION_REVENUE_SQL),
    (reports.hourly_zone_revenue_job, questions_sql.HOURLY_ZONE_REVENUE_SQL),
    (reports.service_revenue_comparison_job, questions_sql.SERVICE_REVENUE_COMPARISON_SQL),
    (checks.raw_not_null_check, checks_sql.RAW_NOT_NULL_CHECK_SQL),
    (checks.zone_name_unique_check, checks_sql.ZONE_NAME_UNIQUE_CHECK_SQL),
    (checks.raw_trip_grain_check, checks_sql.RAW_TRIP_GRAIN_CHECK_SQL),
    (checks.payment_accepted_values_check, checks_sql.PAYMENT_ACCEPTED_VALUES_CHECK_SQL),
    (checks.zone_relationship_check, checks_sql.ZONE_RELATIONSHIP_CHECK_SQL),
    (checks.non_negative_check, checks_sql.NON_NEGATIVE_CHECK_SQL),
    (checks.source_freshness_check, checks_sql.SOURCE_FRESHNESS_CHECK_SQL),
    (checks.fact_trips_tests, checks_sql.FACT_TRIPS_TESTS_SQL),
]

ORDERED = {"least_used_zones"}


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference(spark, small_root, odd_root, job, reference, which):
    root = small_root if which == "small" else odd_root
    assert_same_rows(job(spark, root), root, reference, ordered=job.__name__ in ORDERED)


def test_fact_contract_passes(spark, small_root):
    rows = checks.fact_contract_check(spark, small_root).collect()
    assert len(rows) == 27 and all(r.status == "pass" for r in rows)


def test_warehouse_tests_report(spark, small_root):
    rows = warehouse_build.warehouse_tests(spark, small_root).collect()
    assert {r.model for r in rows} >= {"fact_trips", "monthly_zone_revenue", "trips_clean"}
    by_key = {(r.model, r.check_name, r.column_name): r for r in rows}
    assert by_key[("trips_clean", "unique", "trip_id")].failures == 0
    assert by_key[("monthly_zone_revenue", "unique", "pickup_zone,revenue_month,service_type")].failures == 0
