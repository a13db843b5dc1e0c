"""Rows that table writes must keep, and keys and sums that must not depend on the session."""

import os
import subprocess
import sys
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from farebox import session
from farebox.functions.casts import steady_avg, steady_sum
from farebox.functions.keys import fingerprint_of
from farebox.functions.time import format_wall_clock
from farebox.operators import incremental
from farebox.plans import loads, warehouse
from farebox.session import scratch_path
from farebox.sources import tables
from farebox.sources.files import path_exists


def test_upsert_keeps_rows_of_the_null_partition(spark):
    path = scratch_path(spark, "null-partition")
    schema = "id int, day string, v int"
    incremental.merge_upsert(spark, spark.createDataFrame([(1, None, 1), (2, None, 2), (3, "a", 3)], schema), path, ["id"], "day")
    incremental.merge_upsert(spark, spark.createDataFrame([(2, None, 20), (4, "b", 4)], schema), path, ["id"], "day")
    assert path_exists(spark, path)
    assert sorted((r.id, r.v) for r in spark.read.parquet(path).collect()) == [(1, 1), (2, 20), (3, 3), (4, 4)]


def test_keys_ignore_the_session_zone_and_the_sign_of_zero(spark):
    rows = [(datetime(2024, 3, 31, 2, 30), 0.0), (datetime(2024, 3, 31, 3, 30), 0.0), (datetime(2024, 3, 31, 2, 30), -0.0)]
    frame = spark.createDataFrame(rows, "t timestamp_ntz, v double")
    before = [r[0] for r in frame.select(fingerprint_of(frame, ["t", "v"])).collect()]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        after = [r[0] for r in frame.select(fingerprint_of(frame, ["t", "v"])).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after and before[0] == before[2] != before[1]


def test_upsert_moves_the_last_row_out_of_the_null_partition(spark):
    path = scratch_path(spark, "null-partition")
    schema = "id int, day string, v int"
    incremental.merge_upsert(spark, spark.createDataFrame([(1, None, 1), (3, "a", 3)], schema), path, ["id"], "day")
    incremental.merge_upsert(spark, spark.createDataFrame([(1, "a", 10)], schema), path, ["id"], "day")
    assert sorted((r.id, r.day, r.v) for r in spark.read.parquet(path).collect()) == [(1, "a", 10), (3, "a", 3)]
    incremental.delete_insert(spark, spark.createDataFrame([(3, None, 30)], schema), path, "id", "day")
    assert sorted((r.id, r.day, r.v) for r in spark.read.parquet(path).collect()) == [(1, "a", 10), (3, None, 30)]


def test_insert_only_merge_leaves_stored_rows_in_their_buckets(spark, capsys):
    path = scratch_path(spark, "buckets")
    rows = spark.range(5000).selectExpr("md5(cast(id AS string)) AS k", "id AS v")
    for most in (3000, 5000, 5000):
        incremental.merge_insert_only(spark, rows.where(F.col("v") < most), path, "k", buckets=8)
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == list(range(5000))
    table = next(t.name for t in spark.catalog.listTables() if spark.sql(f"DESCRIBE EXTENDED {t.name}").where(F.col("data_type").contains(path)).count())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows.repartition(8, "k").join(spark.table(table).select("k"), "k", "left_anti").explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert capsys.readouterr().out.count("Exchange") == 1


def test_sums_carry_nan_tiny_and_huge_values(spark):
    groups = {"a": [float("nan"), 4.0], "b": [1e30, 1.0], "c": [0.1, 0.2, None], "d": [None], "e": [4e-11] * 1000}
    frame = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    got = {r.k: (r.s, r.m) for r in frame.groupBy("k").agg(steady_sum("v").alias("s"), steady_avg("v").alias("m")).collect()}
    assert all(x != x for x in got.pop("a"))
    assert got == {"b": (1e30, 5e29), "c": (0.3, 0.15), "d": (None, None), "e": (4e-8, 4e-8 / 1000)}


def test_wall_clock_text_ignores_the_session_zone(spark):
    frame = spark.createDataFrame([(datetime(2024, 3, 31, 2, 30),)], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert frame.select(format_wall_clock("t")).first()[0] == "2024-03-31 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_green_backfill(spark, small_root):
    path = scratch_path(spark, "green-backfill")
    green = tables.green(spark, small_root)
    for last in ("2023-04", "2023-05"):
        loads.backfill_months(spark, green, path, "2023-03", last, service="green")
    kept = loads.earliest_file_rows(loads.stamp_green_rows(green.where(loads.file_month().between("2023-03", "2023-05"))))
    assert spark.read.parquet(path).exceptAll(kept.select(*spark.read.parquet(path).columns)).count() == 0
    assert spark.read.parquet(path).count() == kept.count() > 0


def test_loading_months_by_day_again_adds_nothing(spark, odd_root):
    base, raw = scratch_path(spark, "by-day"), tables.yellow(spark, odd_root)
    files = [f"yellow_tripdata_2023-0{m}.csv.gz" for m in (1, 2)]
    for file in files:
        raw.where(F.col("source_file") == file).write.parquet(f"{base}/{file}")
    for file in files * 2:
        loads.load_month_by_day(spark, f"{base}/{file}", raw.schema, "monthly_test", f"{base}/staging", f"{base}/trips")
    want = loads.earliest_file_rows(loads.stamp_rows(raw.where(F.col("source_file").isin(files)), loads.SHORT_FINGERPRINT_FIELDS, binary=True))
    got = spark.read.parquet(f"{base}/trips").select(*loads.LOADED_COLUMNS)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(*loads.LOADED_COLUMNS).collect()))


def test_trips_unique_by_id_join_on_it_without_another_shuffle(spark, capsys):
    noon, one = datetime(2024, 5, 1, 12), datetime(2024, 5, 1, 13)
    rows = [(1, noon, 7, "Green", one), (1, noon, 7, "Green", noon), (1, noon, None, "Green", one), (1, noon, None, "Green", None), (None, None, 7, "Yellow", one)]
    schema = "vendor_id int, pickup_datetime timestamp_ntz, pickup_location_id int, service_type string, dropoff_datetime timestamp_ntz"
    trips = spark.createDataFrame(rows, schema)
    unique = warehouse.unique_trips(trips, by_id=True)
    unique.join(spark.createDataFrame([("a",)], "trip_id string").hint("merge"), "trip_id", "full").explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(") == 2
    assert sorted(map(repr, unique.drop("trip_id").collect())) == sorted(map(repr, warehouse.unique_trips(trips).collect()))
    assert unique.count() == 3


def test_repaired_fact_equals_its_source(spark, odd_root):
    path = scratch_path(spark, "repair") + "/fact"
    source = warehouse.build_fact(spark, odd_root)
    number = F.pmod(F.xxhash64("trip_id"), F.lit(40))
    outdated = source.where(number != 1).withColumn("dropoff_zone", F.when(number == 2, F.lit(None)).otherwise(F.col("dropoff_zone")))
    incremental.create_partitioned(outdated.withColumn("pickup_date", F.to_date("pickup_datetime")), path, "pickup_date")
    want = source.withColumn("repair", F.when(number == 1, "added").when((number == 2) & F.col("dropoff_zone").isNotNull(), "corrected").otherwise("kept"))
    got = loads.repair_fact(spark, source, path)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    files = sorted(spark.read.parquet(path).inputFiles())
    assert {r.repair for r in loads.repair_fact(spark, source, path).select("repair").distinct().collect()} == {"kept"}
    assert sorted(spark.read.parquet(path).inputFiles()) == files
    assert sorted(map(repr, loads.read_fact(spark, path).collect())) == sorted(map(repr, source.collect()))


def test_repair_notes_changed_days_while_it_compares_trips(spark, odd_root, monkeypatch):
    def reads_again(*_):
        raise AssertionError("the compared trips are read again to find their days")

    path = scratch_path(spark, "repair") + "/fact"
    number = F.pmod(F.xxhash64("trip_id"), F.lit(40))
    built = warehouse.build_fact(spark, odd_root)
    source = built.withColumn("pickup_datetime", F.when(number != 3, F.col("pickup_datetime")))  # some without a day
    lacking = source.where(~number.isin(1, 3) | (F.xxhash64("trip_id") % 2 == 0))
    incremental.create_partitioned(lacking.withColumn("pickup_date", F.to_date("pickup_datetime")), path, "pickup_date")
    monkeypatch.setattr(incremental, "_distinct_values", reads_again)
    added = loads.repair_fact(spark, source, path).where("repair = 'added'").count()
    assert added == source.count() - lacking.count() > 0
    assert sorted(map(repr, loads.read_fact(spark, path).collect())) == sorted(map(repr, source.collect()))


def test_high_water_mark_is_wall_clock_text(spark):
    path = scratch_path(spark, "high-water")
    frame = spark.createDataFrame([(datetime(2024, 1, 1, 5),), (datetime(2024, 1, 1, 6),)], "t timestamp_ntz")
    incremental.load_after_high_water(spark, frame.where(F.col("t") < F.lit("2024-01-01 06:00:00")), path, "t")
    assert incremental.high_water_mark(spark, path, "t") == "2024-01-01 05:00:00"
    incremental.load_after_high_water(spark, frame, path, "t")
    assert spark.read.parquet(path).count() == 2


def test_scratch_folder_of_a_plain_local_session():
    # Needs a session of its own, without the settings of the tests' session.
    code = """
from pyspark.sql import SparkSession
from farebox.session import scratch_path
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
path = scratch_path(spark, "first")
spark.range(3).write.parquet(path)
assert spark.read.parquet(path).count() == 3
assert scratch_path(spark, "second").rsplit("/", 1)[0] == path.rsplit("/", 1)[0]
"""
    # Spark's launcher passes these on to sessions started by child processes.
    own = {name: value for name, value in os.environ.items() if not name.startswith("PYSPARK_GATEWAY")}
    subprocess.run([sys.executable, "-c", code], check=True, env=own, cwd=Path(session.__file__).parents[1])
