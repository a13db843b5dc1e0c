"""Ride logs, published topics, window totals and sessions on messages made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from farebox.operators import incremental
from farebox.session import scratch_path
from farebox.streaming import messages, publish, rides

START = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def _messages(spark, rows, topic="green_rides"):
    """Messages of (minute of arrival, partition, offset, value)."""
    return spark.createDataFrame([(topic, p, o, START + dt.timedelta(minutes=m), b"7", v.encode()) for m, p, o, v in rows], messages.ENVELOPE)


def test_start_offsets(spark):
    topic = _messages(spark, [(0, 0, 4, ""), (5, 0, 5, ""), (9, 0, 6, ""), (1, 1, 0, "")])

    def starts(position):
        return {r.partition: r.offset for r in messages.start_offsets(topic, position).collect()}

    assert starts("earliest") == {0: 4, 1: 0}
    assert starts("latest") == {0: 7, 1: 1}
    assert starts("2024-10-01T00:05:00Z") == {0: 5, 1: 1}
    assert starts("2024-10-01T02:00:00+02:00") == {0: 4, 1: 0}


def test_backfill_fills_the_gap_between_two_streams(spark):
    base = scratch_path(spark, "gap")
    value = '{"lpep_pickup_datetime":"2024-10-01 10:00:00","PULocationID":5}'
    rows = [(m, m % 2, m // 2, value if m % 5 else "{cut off") for m in range(40)]

    def deliver(first, last):
        _messages(spark, rows[first:last]).write.parquet(f"{base}/topic/part={first}")

    def stream(name):
        rides.stream_rides(spark, f"{base}/topic", f"{base}/log", f"{base}/{name}")

    deliver(0, 10)
    stream("first")
    deliver(10, 15)
    stream("first")
    deliver(15, 20)
    stream("first")
    deliver(20, 30)
    stream("second")
    deliver(30, 40)
    stream("second")
    for _ in range(2):
        rides.backfill_rides(spark, f"{base}/topic", f"{base}/log", "2024-10-01T00:20:00Z", "2024-10-01T00:30:00Z")
    got = sorted((r.partition, r.offset, r.loaded_by) for r in rides.logged_rides(spark, f"{base}/log").collect())
    assert got == sorted((m % 2, m // 2, "backfill" if 20 <= m < 30 else "stream") for m in range(10, 40) if m % 5)
    bad = spark.read.parquet(f"{base}/log").where("kind = 'malformed'").collect()
    assert sorted(r.offset * 2 + r.partition for r in bad) == [10, 15, 20, 25, 30, 35] and {bytes(r.value) for r in bad} == {b"{cut off"}


def test_published_messages_are_numbered_without_gaps(spark):
    path = scratch_path(spark, "topic")
    rows = spark.range(0, 3000, 1, 7).select(F.lit("yellow_rides").alias("topic"), F.when(F.col("id") % 3 > 0, F.lit("161").cast("binary")).alias("key"), F.col("id").cast("string").cast("binary").alias("value"))
    publish.publish(rows, path)
    publish.publish(rows.limit(100), path)
    stored = spark.read.parquet(path)
    assert stored.schema == messages.ENVELOPE
    by_partition = {}
    for r in stored.collect():
        by_partition.setdefault(r.partition, []).append(r.offset)
    assert len(by_partition) == 3 and sum(map(len, by_partition.values())) == 3100
    assert all(sorted(offsets) == list(range(len(offsets))) for offsets in by_partition.values())
    assert stored.where("key IS NOT NULL").select("partition").distinct().count() == 1


def test_a_replayed_batch_counts_once(spark):
    path = scratch_path(spark, "totals")
    schema = "zone int, day string, n bigint, first int, paid double"
    totals = {"n": "sum", "first": "min", "paid": "sum"}
    batches = [[(1, "a", 2, 5, 1.5), (None, "a", 1, 9, None)], [(1, "a", 3, 4, None), (2, "b", 1, 1, 2.0)], [(1, "b", 7, 7, 7.0)]]
    for batch in (0, 1, 1, 2, 2):
        incremental.merge_totals(spark, spark.createDataFrame(batches[batch], schema), path, ["zone", "day"], totals, "day", f"run:{batch}")
    got = {(r.zone, r.day): (r.n, r.first, r.paid) for r in spark.read.parquet(path).collect()}
    assert got == {(1, "a"): (5, 4, 1.5), (None, "a"): (1, 9, None), (2, "b"): (1, 1, 2.0), (1, "b"): (7, 7, 7.0)}


def _sessions(events, gap=300):
    """(start, end, zone, trips) by walking the ordered events."""
    found, members = [], []
    for second, zone in [*sorted(events), (float("inf"), None)]:
        if members and second > members[-1][0] + gap:
            zones = [z for _, z in members]
            found += [(members[0][0], members[-1][0] + gap, z, zones.count(z)) for z in set(zones)]
            members = []
        members.append((second, zone))
    return {s for s in found if s[1] <= max(e[0] for e in events) - 5}


def test_resent_rides_count_once(spark):
    base = scratch_path(spark, "boroughs")
    zones = spark.createDataFrame([(5, "East"), (6, "West")], "locationid int, borough string")
    ride = '{{"tpep_pickup_datetime":{},"PULocationID":{},"total_amount":{}}}'
    millis = int(START.timestamp() * 1000)
    first = [(0, 0, 0, ride.format(millis, 5, 10.5)), (0, 0, 1, ride.format(millis, 5, 10.5)), (0, 1, 0, ride.format(millis + 60_000, 5, "null"))]
    second = [(1, 0, 2, first[0][3]), (1, 0, 3, ride.format(millis, 99, 1.0)), (1, 0, 4, "{"), (1, 0, 5, ride.format("null", 6, 3.0))]
    for part, rows in enumerate((first, second)):
        _messages(spark, rows, "yellow_rides").write.parquet(f"{base}/topic/part={part}")
        rides.run_borough_revenue(spark, messages.topic_stream(spark, f"{base}/topic"), zones, base)
    got = {(r.borough, r.service): (r.num_trips, r.total_revenue) for r in spark.read.parquet(f"{base}/revenue").collect()}
    assert got == {("East", "yellow"): (2, 10.5), (None, "yellow"): (1, 1.0)}
    assert spark.read.parquet(f"{base}/quarantine").count() == 1
