"""Warehouse models against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.operators import quality as q
from farebox.plans import warehouse as wh
from farebox.plans import warehouse_build
from farebox.plans import warehouse_sql as sql
from farebox.session import scratch_path
from tests.compare import assert_same_rows

CASES = [
    (wh.stage_green_trips, sql.STAGE_GREEN_SQL),
    (wh.stage_yellow_trips, sql.STAGE_YELLOW_SQL),
    (wh.stage_fhv_trips, sql.STAGE_FHV_SQL),
    (wh.trips_unioned_job, sql.TRIPS_UNIONED_SQL),
    (wh.trips_clean_job, sql.TRIPS_CLEAN_SQL),
    (wh.dim_zones_job, sql.DIM_ZONES_SQL),
    (wh.dim_vendors_job, sql.DIM_VENDORS_SQL),
    (wh.fact_trips_job, sql.FACT_TRIPS_SQL),
    (wh.monthly_zone_revenue_job, sql.MONTHLY_ZONE_REVENUE_SQL),
    (wh.monthly_revenue_restatement, sql.MONTHLY_REVENUE_RESTATEMENT_SQL),
    (wh.mart_row_count, sql.MART_ROW_COUNT_SQL),
    (wh.fhv_staged_count, sql.FHV_STAGED_COUNT_SQL),
    (wh.best_revenue_zone, sql.BEST_REVENUE_ZONE_SQL),
    (wh.service_month_trips, sql.SERVICE_MONTH_TRIPS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_model_matches_reference(spark, small_root, odd_root, job, reference, which):
    root = small_root if which == "small" else odd_root
    assert_same_rows(job(spark, root), root, reference)


def test_fact_schema_is_the_contract(spark, small_root):
    fact = wh.fact_trips_job(spark, small_root)
    got = [(f.name, f.dataType.simpleString()) for f in fact.schema.fields]
    assert got == wh.FACT_CONTRACT


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sql_models_match_dataframe_models(spark, small_root, odd_root, which):
    from farebox.plans import warehouse_views

    root = small_root if which == "small" else odd_root
    built = warehouse_views.build_views(spark, root)
    assert_same_rows(built["fct_trips"], root, sql.FACT_TRIPS_SQL)
    assert_same_rows(built["fct_monthly_zone_revenue"], root, sql.MONTHLY_ZONE_REVENUE_SQL)


def test_refreshed_warehouse(spark, small_root):
    paths = warehouse_build.refresh_warehouse(spark, small_root, scratch_path(spark, "refresh"))
    assert_same_rows(spark.read.parquet(paths["monthly_zone_revenue"]), small_root, sql.MONTHLY_ZONE_REVENUE_SQL)
    assert_same_rows(spark.read.parquet(paths["dim_zones"]), small_root, sql.DIM_ZONES_SQL)
    assert_same_rows(spark.read.parquet(paths["fact_trips"]).select(*wh.FACT_COLUMNS), small_root, sql.FACT_TRIPS_SQL)


def test_report_is_whole_though_a_test_fails(spark, odd_root):
    assert_same_rows(warehouse_build.monthly_zone_revenue_build(spark, odd_root), odd_root, sql.MONTHLY_ZONE_REVENUE_SQL)


def _deliver(spark, root, folder, bad_zone=False):
    """Copy the raw tables, with the zones as CSV; ``bad_zone`` gives two of them one id."""
    for name in ("green_trips", "yellow_trips", "fhv_trips", "payment_types"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    zones = spark.read.parquet(f"{root}/taxi_zones.parquet")
    if bad_zone:
        zones = zones.withColumn("locationid", F.when(F.col("locationid") == 7, 8).otherwise(F.col("locationid")))
    zones.write.option("header", True).csv(f"{folder}/taxi_zones.csv")


def test_whole_build(spark, small_root):
    folder = scratch_path(spark, "delivered")
    _deliver(spark, small_root, folder)
    report = {r.model: r for r in warehouse_build.build_warehouse(spark, folder, f"{folder}/built").collect()}
    assert sum(r.tests for r in report.values()) == 33 and {r.status for r in report.values()} == {"pass"}
    assert report["taxi_zones"].row_count == 265
    assert_same_rows(spark.read.parquet(f"{folder}/built/monthly_zone_revenue"), small_root, sql.MONTHLY_ZONE_REVENUE_SQL)
    assert_same_rows(spark.read.parquet(f"{folder}/built/fact_trips"), small_root, sql.FACT_TRIPS_SQL)


def test_models_behind_a_failed_one_are_skipped(spark, odd_root):
    folder = scratch_path(spark, "delivered")
    _deliver(spark, odd_root, folder, bad_zone=True)
    assert warehouse_build.main(folder, f"{folder}/built") == 1
    report = {r.model: r for r in warehouse_build.build_warehouse(spark, folder, f"{folder}/built").collect()}
    assert (report["dim_zones"].status, report["dim_zones"].failed_tests) == ("fail", 1)
    assert [r.location_id for r in spark.read.parquet(f"{folder}/built/failures/dim_zones/unique-location_id").collect()] == [8]
    for name in ("fact_trips", "dim_vendors", "monthly_zone_revenue"):
        assert (report[name].status, report[name].row_count, report[name].failed_tests) == ("skipped", None, None)
    assert report["stage_fhv_trips"].status == "pass"


def test_relationships_are_counted_in_one_scan_as_their_failing_rows(spark, monkeypatch):
    trips = spark.createDataFrame([(1, 1), (1, 9), (9, 9), (None, 2), (9, None), (None, None)], "pickup int, dropoff int")
    zones = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int")  # ids that repeat or are missing match as usual
    checks = [q.relationships("pickup", zones, "id"), q.unique("pickup"), q.relationships("dropoff", zones, "id"), q.not_null("pickup")]
    want = [q.failing_rows(trips, check).count() for check in checks]
    scans, failing_rows = [], q.failing_rows
    monkeypatch.setattr(q, "failing_rows", lambda table, check: scans.append(check.kind) or failing_rows(table, check))
    assert q.write_checked(trips, checks, scratch_path(spark, "checked")) == (6, want) == (6, [2, 2, 2, 2])
    assert scans == ["unique"]
    nothing = trips.where("pickup > 9")
    assert q.write_checked(nothing, checks, scratch_path(spark, "checked")) == (0, [0, 0, 0, 0])
