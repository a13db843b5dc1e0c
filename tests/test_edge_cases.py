"""Edge cases of the column functions and table operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.functions import casts, codes, keys, time as ftime
from farebox.functions.jsonio import encode_json
from farebox.operators import incremental as inc
from farebox.operators.dedup import keep_first
from farebox.plans import warehouse as wh
from farebox.sources import files

T = dt.datetime


def _scratch():
    return tempfile.mkdtemp(prefix="farebox-edge-")


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.55,), (1.0005,), (-2.0005,), (None,)], "x double")
    got = [r[0] for r in df.select(casts.to_money("x")).collect()]
    assert got == [Decimal("1.550"), Decimal("1.001"), Decimal("-2.001"), None]


def test_minutes_crossed(spark):
    rows = [(T(2024, 1, 1, 10, 0, 59), T(2024, 1, 1, 10, 1, 0)), (T(2024, 1, 1, 10, 5), T(2024, 1, 1, 10, 0, 30)), (None, T(2024, 1, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(ftime.minutes_crossed("a", "b")).collect()] == [1, -5, None]


def test_code_casts(spark):
    df = spark.createDataFrame([("1.0",), ("x",), ("2.5",), (None,)], "c string")
    assert [r[0] for r in df.select(casts.to_int_code("c")).collect()] == [1, None, 3, None]
    with pytest.raises(Exception):
        df.select(casts.to_int_code("c", strict=True)).collect()


def test_keep_first_is_independent_of_partitioning(spark):
    rows = [(1, None, "a"), (1, T(2024, 1, 1, 10, 9), "b"), (1, T(2024, 1, 1, 10, 5), "c"), (2, None, "d"), (None, T(2024, 1, 1), "e")]
    df = spark.createDataFrame(rows, "k int, dropoff timestamp_ntz, tag string")
    for parts in (1, 3, 7):
        got = {r.k: r.tag for r in keep_first(df.repartition(parts), ["k"], ["dropoff"]).collect()}
        assert got == {1: "c", 2: "d", None: "e"}


def test_fingerprint_is_unambiguous(spark):
    rows = [(1, 23, None), (12, 3, None), (1, 23, None), (1, 23, "")]
    df = spark.createDataFrame(rows, "a int, b int, s string")
    fps = [r[0] for r in df.select(keys.fingerprint_of(df, ["a", "b", "s"])).collect()]
    assert fps[0] == fps[2] and fps[0] != fps[1] and fps[0] != fps[3]
    raw = df.select(keys.row_fingerprint(["a", "b"], binary=True)).first()[0]
    assert isinstance(raw, (bytes, bytearray)) and len(raw) == 16


def test_insert_only_merge_keeps_batch_repeats(spark):
    path = _scratch() + "/t"
    spark.createDataFrame([("a", 1)], "k string, v int").write.parquet(path)
    batch = spark.createDataFrame([("a", 9), ("b", 2), ("b", 3)], "k string, v int")
    for _ in range(2):
        inc.merge_insert_only(spark, batch, path, "k")
        assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("a", 1), ("b", 2), ("b", 3)]


def test_high_water_mark_is_strict(spark):
    batch = spark.createDataFrame([(T(2024, 1, 1, 9, 59),), (T(2024, 1, 1, 10, 0),), (T(2024, 1, 1, 10, 1),)], "t timestamp_ntz")
    path = _scratch() + "/t"
    spark.createDataFrame([(T(2024, 1, 1, 10, 0),)], "t timestamp_ntz").write.parquet(path)
    inc.load_after_high_water(spark, batch, path, "t")
    assert sorted(r.t for r in spark.read.parquet(path).collect()) == [T(2024, 1, 1, 10, 0), T(2024, 1, 1, 10, 1)]
    empty = _scratch() + "/t"
    inc.load_after_high_water(spark, batch, empty, "t")
    assert spark.read.parquet(empty).count() == 3


def test_upsert_moves_key_and_removes_empty_day(spark):
    path = _scratch() + "/t"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    inc.create_partitioned(spark.createDataFrame([("k1", 1, d1), ("k2", 2, d2)], "id string, v int, day date"), path, "day")
    batch = spark.createDataFrame([("k1", 10, d2)], "id string, v int, day date")
    for _ in range(2):
        inc.merge_upsert(spark, batch, path, ["id"], "day")
        rows = sorted(tuple(r) for r in spark.read.parquet(path).collect())
        assert rows == [("k1", 10, d2), ("k2", 2, d2)]
        emptied = os.path.join(path, "day=2024-01-01")
        assert not os.path.exists(emptied) or not [f for f in os.listdir(emptied) if f.endswith(".parquet")]


def test_replace_interval_with_no_rows_empties_the_day(spark):
    path = _scratch() + "/t"
    rows = [(T(2024, 1, 1, 8), 1, dt.date(2024, 1, 1)), (T(2024, 1, 2, 8), 2, dt.date(2024, 1, 2))]
    inc.create_partitioned(spark.createDataFrame(rows, "t timestamp_ntz, v int, day date"), path, "day")
    nothing = spark.createDataFrame([], "t timestamp_ntz, v int, day date")
    inc.replace_time_interval(spark, nothing, path, "t", "2024-01-01 00:00:00", "2024-01-02 00:00:00", "day")
    assert [r.v for r in spark.read.parquet(path).collect()] == [2]


def test_delete_insert_on_file_key(spark):
    path = _scratch() + "/t"
    target = spark.createDataFrame([("f1", 1), ("f1", 1), ("f2", 2)], "f string, v int")
    inc.create_partitioned(target, path, "f")
    batch = spark.createDataFrame([("f2", 5), ("f3", 3), ("f3", 3)], "f string, v int")
    for _ in range(2):
        inc.delete_insert(spark, batch, path, "f", "f")
        assert sorted(tuple(r) for r in spark.read.parquet(path).select("f", "v").collect()) == [
            ("f1", 1), ("f1", 1), ("f2", 5), ("f3", 3), ("f3", 3)
        ]


def _fact_rows(spark, zones):
    fact = [
        ("t1", 1, "Green", 1, 56, None, None, 1, None, None, T(2024, 1, 5), T(2024, 1, 5, 0, 10), "N", 1, Decimal("1.000"), 1, 10)
        + (Decimal("10.000"),) * 8 + (1, "Credit card"),
        ("t2", 1, "Green", 1, 57, None, None, 1, None, None, T(2024, 1, 6), T(2024, 1, 6, 0, 10), "N", 3, Decimal("2.000"), 1, 10)
        + (Decimal("5.000"),) * 8 + (1, "Credit card"),
        ("t3", 1, "Green", 1, 999, None, None, 1, None, None, T(2024, 1, 7), T(2024, 1, 7, 0, 10), "N", None, None, 1, 10)
        + (None,) * 8 + (1, "Credit card"),
    ]
    schema = ", ".join(f"{n} {t}" for n, t in wh.FACT_CONTRACT)
    df = spark.createDataFrame(fact, schema)
    names = {r.location_id: r.zone for r in zones.collect()}
    return df.withColumn("pickup_zone", F.element_at(F.create_map(*[F.lit(x) for kv in names.items() for x in kv]), F.col("pickup_location_id")))


def test_mart_merges_shared_names_and_unknown_zone(spark):
    zones = spark.createDataFrame([(56, "Corona"), (57, "Corona")], "location_id int, zone string")
    mart = {r.pickup_zone: r for r in wh.monthly_zone_revenue(_fact_rows(spark, zones)).collect()}
    assert set(mart) == {"Corona", "Unknown Zone"}
    assert mart["Corona"].total_monthly_trips == 2 and mart["Corona"].revenue_monthly_fare == Decimal("15.000")
    assert mart["Corona"].avg_monthly_passenger_count == 2.0
    assert mart["Unknown Zone"].revenue_monthly_fare is None and mart["Unknown Zone"].avg_monthly_trip_distance is None


def test_drifting_parquet_merges_by_name(spark):
    base = _scratch()
    spark.createDataFrame([(1, 1)], "PUlocationID bigint, SR_Flag bigint").write.parquet(f"{base}/a")
    spark.createDataFrame([(2.5, None)], "pulocationid double, SR_Flag bigint").write.parquet(f"{base}/b")
    spark.createDataFrame([(3.0,)], "PUlocationID double").write.parquet(f"{base}/c")
    merged = files.scan_parquet_by_name(spark, files.list_files(spark, base, ".parquet"))
    assert [(f.name, f.dataType.simpleString()) for f in merged.schema.fields] == [("PUlocationID", "double"), ("SR_Flag", "bigint")]
    assert sorted(tuple(r) for r in merged.collect()) == [(1.0, 1), (2.5, None), (3.0, None)]


def test_epoch_conversions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1730429702000,)], "ms bigint")
        back = df.select(ftime.from_epoch_millis("ms").alias("t")).select("t", ftime.epoch_millis("t").alias("ms")).first()
        assert back.t == T(2024, 11, 1, 2, 55, 2) and back.ms == 1730429702000
        gap = spark.createDataFrame([("2024-03-10 02:30:00",)], "s string").select(ftime.parse_wall_clock("s").alias("t"))
        assert gap.select(ftime.hour_start("t")).first()[0] == T(2024, 3, 10, 2, 0)
        span = spark.createDataFrame([(T(2024, 3, 10, 1, 30), T(2024, 3, 10, 3, 30))], "a timestamp_ntz, b timestamp_ntz")
        assert span.select(ftime.duration_hours("a", "b")).first()[0] == 2.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_base_code_labels(spark):
    df = spark.createDataFrame([("B02884",), ("B04999",), ("B00003",), ("B1388",), ("X",), ("B12a",), (None,)], "b string")
    assert [r[0] for r in df.select(codes.base_code("b")).collect()] == ["s/b44", "e/1387", "a/003", "e/56c", None, None, None]


def test_vendor_names(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v int")
    assert [r[0] for r in df.select(codes.vendor_name("v")).collect()] == [
        "Creative Mobile Technologies", "VeriFone Inc.", None, "Unknown/Other", None
    ]


def test_json_keeps_nulls(spark):
    df = spark.createDataFrame([(None, 1.5)], "passenger_count int, trip_distance double")
    assert df.select(encode_json(["passenger_count", "trip_distance"])).first()[0] == '{"passenger_count":null,"trip_distance":1.5}'
