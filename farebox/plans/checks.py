"""Data-quality jobs: raw-table checks and the warehouse models' declared tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import quality as q
from farebox.plans import warehouse as wh
from farebox.session import scratch_path
from farebox.sources import tables

# Columns of raw yellow trips that loads require to be present.
RAW_REQUIRED_COLUMNS = ["VendorID", "tpep_pickup_datetime", "passenger_count", "RatecodeID"]

# Payment codes accepted by the payment test question.
ACCEPTED_PAYMENT_CODES = [1, 2, 3, 4, 5]

SERVICES = ["Green", "Yellow"]


def raw_not_null_check(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Missing values per required raw yellow column, in one scan."""
    report = q.check_table(tables.yellow(spark, root), [q.not_null(c) for c in columns or RAW_REQUIRED_COLUMNS])
    return report.select("column_name", "failures", "status")


def zone_name_unique_check(spark: SparkSession, root: str) -> DataFrame:
    """Zone names used by more than one lookup row, with their counts."""
    zones = tables.zones(spark, root).where(F.col("zone").isNotNull())
    return q.check_unique_combination(zones, ["zone"])


def raw_trip_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """(vendor, pickup time, pickup zone) combinations occurring more than once in raw yellow trips."""
    return q.check_unique_combination(tables.yellow(spark, root), ["VendorID", "tpep_pickup_datetime", "PULocationID"])


def payment_accepted_values_check(spark: SparkSession, root: str, accepted: list[int] | None = None) -> DataFrame:
    """Raw payment codes outside the accepted list, per service, with row counts.

    Codes compare as numbers (green's ``0.0`` equals ``0``); each service is
    aggregated on its own, then the two small results are stacked.
    """
    accepted = accepted or ACCEPTED_PAYMENT_CODES
    parts = []
    for service, raw in (("yellow", tables.yellow(spark, root)), ("green", tables.green(spark, root))):
        code = F.col("payment_type")
        bad = raw.where(code.isNotNull() & ~code.isin(accepted)).groupBy(code.alias("code")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(bad.select(F.lit(service).alias("service"), F.col("code").try_cast("int").alias("payment_type"), "rows"))
    return parts[0].unionByName(parts[1])


# (table, its two zone id columns) checked against the zone lookup.
ZONE_ID_COLUMNS = [
    ("yellow_trips", "PULocationID", "DOLocationID"),
    ("green_trips", "PULocationID", "DOLocationID"),
    ("hvfhv_trips", "PULocationID", "DOLocationID"),
    ("fhv_trips", "PUlocationID", "DOlocationID"),
]


def zone_relationship_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose non-NULL pickup or dropoff zone id is missing from the zone lookup.

    One scan per trip table: both id columns probe a broadcast set of zone ids
    and the misses are counted in one aggregate.
    """
    # A repeated id would count a trip more than once.
    ids = tables.zones(spark, root).select(F.col("locationid").alias("__zone_id")).distinct()
    parts = []
    for table, pu, do in ZONE_ID_COLUMNS:
        t = tables.read_table(spark, root, table, [pu, do])
        pu_ids = ids.select(F.col("__zone_id").alias("__pu_hit"))
        do_ids = ids.select(F.col("__zone_id").alias("__do_hit"))
        probed = t.join(pu_ids, t[pu] == pu_ids["__pu_hit"], "left").join(do_ids, t[do] == do_ids["__do_hit"], "left")
        counts = probed.agg(
            F.count_if(F.col(pu).isNotNull() & F.col("__pu_hit").isNull()).alias("pu"),
            F.count_if(F.col(do).isNotNull() & F.col("__do_hit").isNull()).alias("do"),
        )
        stacked = counts.select(
            F.explode(
                F.array(
                    F.struct(F.lit(pu).alias("column_name"), F.col("pu").alias("failures")),
                    F.struct(F.lit(do).alias("column_name"), F.col("do").alias("failures")),
                )
            ).alias("r")
        )
        parts.append(stacked.select(F.lit(table).alias("table_name"), "r.column_name", "r.failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "failures", q.status_of(F.col("failures")).alias("status"))


def non_negative_check(spark: SparkSession, root: str) -> DataFrame:
    """Negative fares and totals, and non-positive distances, in raw yellow trips."""
    checks = [q.non_negative("fare_amount"), q.non_negative("total_amount"), q.positive("trip_distance")]
    return q.check_table(tables.yellow(spark, root), checks)


def source_freshness_check(spark: SparkSession, root: str, as_of: str = "2025-01-02 12:00:00") -> DataFrame:
    """Age of the newest pickup of each raw source, warn after 24 hours, error after 48."""
    parts = []
    for source, column in (("yellow_trips", "tpep_pickup_datetime"), ("green_trips", "lpep_pickup_datetime")):
        graded = q.check_freshness(tables.read_table(spark, root, source, [column]), column, as_of)
        parts.append(graded.select(F.lit(source).alias("source"), "latest", "age_hours", "status"))
    return parts[0].unionByName(parts[1])


def fact_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """The built fact's columns against its 27 declared names and types."""
    return q.check_contract(wh.build_fact(spark, root), wh.FACT_CONTRACT)


def fact_tests(fact: DataFrame, zones_dim: DataFrame) -> list[q.Check]:
    return [
        q.unique("trip_id"),
        q.not_null("trip_id"),
        q.not_null("vendor_id"),
        q.not_null("service_type"),
        q.not_null("pickup_datetime"),
        q.not_null("total_amount"),
        q.accepted_values("service_type", SERVICES),
        q.relationships("pickup_location_id", zones_dim, "location_id"),
        q.relationships("dropoff_location_id", zones_dim, "location_id"),
    ]


def fact_trips_tests(spark: SparkSession, root: str, failures_path: str | None = None) -> DataFrame:
    """The trip fact's declared tests as one report (see ``enforce`` to fail a build).

    The failing rows of each test are kept under ``failures_path``.

    The fact is built once as a table and the tests read that table, so the
    deduplication and joins are not re-run for every test.
    """
    from farebox.plans import warehouse_build

    fact = warehouse_build.fact_trips_build(spark, root)
    tests = fact_tests(fact, wh.dim_zones(tables.zones(spark, root)))
    return q.keep_failing_rows(fact, tests, q.check_table(fact, tests), failures_path or scratch_path(spark, "fact_test_failures"))
