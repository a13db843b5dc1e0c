"""Demand and travel reports, file audits, green loads and columns a table gains, on rows made for the tests."""

from datetime import date, datetime

from pyspark.sql import functions as F

from farebox.functions.codes import base_code
from farebox.operators import incremental, quality
from farebox.plans import demand, loads, warehouse_build
from farebox.plans import warehouse as wh
from farebox.session import scratch_path
from farebox.sources import tables
from tests.compare import assert_same_rows

SERVICE_MIX_SQL = """
WITH t AS (
  SELECT date_trunc('month', tpep_pickup_datetime)::DATE m, PULocationID::INT z, 'y' s FROM yellow_trips
  UNION ALL SELECT date_trunc('month', lpep_pickup_datetime)::DATE, PULocationID::INT, 'g' FROM green_trips
  UNION ALL SELECT date_trunc('month', pickup_datetime)::DATE, PUlocationID::INT, 'f' FROM fhv_trips
  UNION ALL SELECT date_trunc('month', pickup_datetime)::DATE, PULocationID::INT, 'h' FROM hvfhv_trips)
SELECT m AS pickup_month, z AS zone_id, any_value(borough) AS borough, any_value(zone) AS zone,
  count(*) FILTER (s = 'y') AS yellow_trips, count(*) FILTER (s = 'g') AS green_trips,
  count(*) FILTER (s = 'f') AS fhv_trips, count(*) FILTER (s = 'h') AS hvfhv_trips,
  count(*) FILTER (s IN ('f', 'h')) / count(*) AS for_hire_share
FROM t LEFT JOIN taxi_zones ON locationid = z GROUP BY m, z
"""


def test_service_mix_matches_reference(spark, small_root):
    assert_same_rows(demand.monthly_zone_service_mix(spark, small_root), small_root, SERVICE_MIX_SQL)


def test_widest_gaps_keep_ties_and_signs(spark):
    hours = [datetime(2024, 1, 1, h) for h in range(3)]
    rows = [(1, hours[0], "b", "z", 5, None), (1, hours[1], "b", "z", 1, 6), (1, hours[2], "b", "z", 3, 3), (2, hours[0], "b", "z", 2, 2)]
    frame = spark.createDataFrame(rows, "zone_id int, hour timestamp_ntz, borough string, zone string, green_number_records long, yellow_number_records long")
    got = sorted((r.zone_id, r.hour, r.gap) for r in demand.widest_gaps(frame).collect())
    assert got == [(1, hours[0], -5), (1, hours[1], 5), (2, hours[0], 0)]


def test_travel_times_are_durations_of_trips(spark):
    start = datetime(2024, 1, 1)
    rows = [(1, 2, "a", None, start, datetime(2024, 1, 1, 0, m)) for m in (10, 20, 30, 40, 0)]
    frame = spark.createDataFrame(rows, "pickup_location_id int, dropoff_location_id int, pickup_zone string, dropoff_zone string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    assert [tuple(r) for r in demand.travel_times(frame).collect()] == [(1, 2, "a", None, 4, 20.0, 40.0)]


def test_file_audit_counts_repeats_and_other_months(spark):
    name = "fhv_tripdata_2024-01.csv.gz"
    rows = [(name, datetime(2024, 1, 5), 0.0), (name, datetime(2024, 1, 5), -0.0), (name, datetime(2023, 12, 31), 1.0), (name, datetime(2024, 1, 5), None)]
    frame = spark.createDataFrame(rows, "source_file string, pickup timestamp_ntz, v double")
    got = demand.audit_files(frame, "pickup").collect()
    assert [tuple(r) for r in got] == [(name, "fhv", date(2024, 1, 1), 4, 1, 1, datetime(2023, 12, 31), datetime(2024, 1, 5))]


def test_base_numbers_of_any_length(spark):
    numbers = [2884, 21, 7, 0, 10**18, 2**64 - 1, 7 * 10**40 + 7, 3**90]
    expected = [("s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/") + f"{n:03x}" for n in numbers]
    frame = spark.createDataFrame([(f"B{n}",) for n in numbers] + [("B12x",), ("B",), (None,)], "base string")
    assert [r[0] for r in frame.select(base_code("base")).collect()] == expected + [None] * 3


def test_green_loads_keep_the_first_file_of_each_trip(spark, small_root):
    green = tables.green(spark, small_root)
    target = scratch_path(spark, "green") + "/trips"
    loaded = loads.monthly_green_trip_load_job(spark, small_root, target)
    again = loads.monthly_green_trip_load_job(spark, small_root, target)
    first: dict = {}
    for row in green.orderBy("source_file").collect():
        key = tuple(None if row[c] is None else row[c] + 0.0 if isinstance(row[c], float) else row[c] for c in loads.GREEN_FINGERPRINT_FIELDS)
        first.setdefault(key, []).append(row["source_file"])
    assert loaded.count() == again.count() == sum(files.count(files[0]) for files in first.values())
    assert loaded.where(F.col("VendorID").contains(".")).count() == 0


def test_upsert_adds_columns_and_keeps_them(spark):
    path = scratch_path(spark, "gained-column")
    old = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "id int, day string, v int")
    new = spark.createDataFrame([(2, "b", 20, 7), (3, "c", 3, 8)], "id int, day string, v int, w int")
    for batch in (old, new, new):
        incremental.merge_upsert(spark, batch, path, ["id"], "day")
    table = incremental.read_table(spark, path, merge_schema=True)
    assert sorted(tuple(r) for r in table.select("id", "v", "w").collect()) == [(1, 1, None), (2, 20, 7), (3, 3, 8)]


def test_failing_rows_are_kept(spark):
    path = scratch_path(spark, "failures")
    frame = spark.createDataFrame([(1, "x"), (1, None), (2, "y")], "id int, v string")
    tests = [quality.unique("id"), quality.not_null("v"), quality.not_null("id")]
    report = quality.keep_failing_rows(frame, tests, quality.check_table(frame, tests), path)
    assert {(r.check_name, r.column_name): r.failures for r in report.collect()} == {("unique", "id"): 1, ("not_null", "v"): 1, ("not_null", "id"): 0}
    assert [tuple(r) for r in spark.read.parquet(f"{path}/not_null-v").collect()] == [(1, None)]
    assert spark.read.parquet(f"{path}/unique-id").count() == 1


def test_every_declared_test_runs(spark, small_root):
    report = warehouse_build.warehouse_tests(spark, small_root).collect()
    assert len(report) == 33
    assert {r.model for r in report} >= {"payment_types", "dim_vendors", "trips_clean"}


def test_staged_columns_are_unchanged_without_extras(spark, small_root):
    assert wh.build_fact(spark, small_root).columns == wh.FACT_COLUMNS
