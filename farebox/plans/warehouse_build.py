"""Builds of the warehouse tables.

``build_warehouse`` builds every model in order and runs its declared tests; what
depends on a failed model is skipped. From a shell, which gets exit code 1 if any
model failed:

    python -m farebox.plans.warehouse_build <folder of raw tables> <target folder>

``refresh_warehouse`` keeps existing tables current instead: the fact takes only
trips newer than its latest, and the report is written anew.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import quality as q
from farebox.operators.models import Model, build_models
from farebox.operators.sinks import write_parquet
from farebox.plans import loads
from farebox.plans import warehouse as wh
from farebox.session import build_session, scratch_path
from farebox.sources import tables
from farebox.sources.files import load_seed, path_exists

# Declared types of the lookups.
LOOKUPS = {
    "taxi_zones": "locationid int, borough string, zone string, service_zone string",
    "payment_types": "payment_type int, description string",
}

SERVICE_TEST = q.accepted_values("service_type", ["Green", "Yellow"])
TRIP_TESTS = [
    q.unique("trip_id"),
    *map(q.not_null, ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"]),
    SERVICE_TEST,
]
STAGING_TESTS = [q.not_null("vendor_id"), q.not_null("pickup_datetime")]
REVENUE_KEY = ["pickup_zone", "revenue_month", "service_type"]
REVENUE_TESTS = [
    q.unique(*REVENUE_KEY),
    *map(q.not_null, [*REVENUE_KEY, "revenue_monthly_total_amount", "total_monthly_trips"]),
    SERVICE_TEST,
]


def lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A lookup with its declared types, from ``<name>.csv`` if it was delivered so, else from the table."""
    delivered = f"{root}/{name}.csv"
    return load_seed(spark, delivered if path_exists(spark, delivered) else tables.table_path(root, name), LOOKUPS[name])


def warehouse_models(spark: SparkSession, root: str) -> list[Model]:
    """Every model after those it needs, over a folder of raw tables."""
    return [
        Model("taxi_zones", lambda: lookup(spark, root, "taxi_zones")),
        Model("payment_types", lambda: lookup(spark, root, "payment_types"), tests=[q.unique("payment_type"), q.not_null("payment_type")]),
        Model("stage_green_trips", lambda: wh.stage_green_trips(spark, root), tests=STAGING_TESTS),
        Model("stage_yellow_trips", lambda: wh.stage_yellow_trips(spark, root), tests=STAGING_TESTS),
        Model("stage_fhv_trips", lambda: wh.stage_fhv_trips(spark, root)),
        Model("trips_unioned", wh.trips_unioned, ["stage_green_trips", "stage_yellow_trips"]),
        Model("trips_clean", wh.trips_clean, ["trips_unioned", "payment_types"], TRIP_TESTS),
        Model("dim_zones", wh.dim_zones, ["taxi_zones"], [q.unique("location_id"), q.not_null("location_id")]),
        Model(
            "fact_trips",
            wh.fact_trips,
            ["trips_clean", "dim_zones"],
            [*TRIP_TESTS, *[q.relationships(f"{role}_location_id", "dim_zones", "location_id") for role in ("pickup", "dropoff")]],
        ),
        Model("dim_vendors", wh.dim_vendors, ["fact_trips"], [q.unique("vendor_id"), q.not_null("vendor_id")]),
        Model("monthly_zone_revenue", wh.monthly_zone_revenue, ["fact_trips"], REVENUE_TESTS),
    ]


def build_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build and test every model under ``target``; one row for each with its rows, tests and status."""
    return build_models(spark, warehouse_models(spark, root), target or scratch_path(spark, "warehouse"))[0]


def warehouse_tests(spark: SparkSession, root: str) -> DataFrame:
    """Every declared test of the warehouse models with its failures, those of models behind a failed one too."""
    return build_models(spark, warehouse_models(spark, root), scratch_path(spark, "warehouse_tests"), use_failed=True)[1]


def refresh_warehouse(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Bring the zone dimension, the fact and the revenue report under ``target`` up to date; returns their paths."""
    paths = {name: f"{target}/{name}" for name in ("dim_zones", "fact_trips", "monthly_zone_revenue")}
    zones = lookup(spark, root, "taxi_zones")
    write_parquet(wh.dim_zones(zones), paths["dim_zones"], mode="overwrite")
    loads.refresh_fact(spark, tables.green(spark, root), tables.yellow(spark, root), lookup(spark, root, "payment_types"), zones, paths["fact_trips"])
    write_report(spark, loads.read_fact(spark, paths["fact_trips"]), target)
    return paths


def write_report(spark: SparkSession, fact: DataFrame, target: str) -> DataFrame:
    """Write the revenue report and, beside it, the results of its tests; returns the report whatever they are."""
    _, failures = q.write_checked(wh.monthly_zone_revenue(fact), REVENUE_TESTS, f"{target}/monthly_zone_revenue")
    results = [(t.kind, t.column, count, "fail" if count else "pass") for t, count in zip(REVENUE_TESTS, failures)]
    write_parquet(spark.createDataFrame(results, q.REPORT_SCHEMA).coalesce(1), f"{target}/monthly_zone_revenue_tests", mode="overwrite")
    return spark.read.parquet(f"{target}/monthly_zone_revenue")


def monthly_zone_revenue_build(spark: SparkSession, root: str) -> DataFrame:
    """The revenue report of a folder of raw tables, written and tested."""
    return write_report(spark, wh.build_fact(spark, root), scratch_path(spark, "monthly_zone_revenue"))


def fact_trips_build(spark: SparkSession, root: str) -> DataFrame:
    """First build of the fact table (contract checked, written by pickup date), read back."""
    path = scratch_path(spark, "fact_trips") + "/fact_trips"
    loads.refresh_fact(
        spark, tables.green(spark, root), tables.yellow(spark, root), tables.payment_types(spark, root), tables.zones(spark, root), path
    )
    return loads.read_fact(spark, path)


def dim_zones_build(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup loaded with declared types and written as the dimension table."""
    path = scratch_path(spark, "dim_zones")
    write_parquet(wh.dim_zones(lookup(spark, root, "taxi_zones")), path)
    return spark.read.parquet(path)


def main(root: str, target: str) -> int:
    """Build the warehouse, print the report, and return 1 if any model failed or was skipped."""
    report = build_warehouse(build_session(), root, target)
    report.show(100, truncate=False)
    return int(report.where("status != 'pass'").count() > 0)


if __name__ == "__main__":
    sys.exit(main(*sys.argv[1:]))
