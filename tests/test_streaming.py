"""Ride-message decoding and stream jobs against a plain-Python reference."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter, defaultdict

import pytest

from farebox.streaming import jobs, messages, reports
from tests import stream_oracle as ref

GAP = dt.timedelta(minutes=5)
DELAY = dt.timedelta(seconds=5)


@pytest.fixture(scope="module")
def topic_rows(spark, small_root):
    rows = spark.read.parquet(os.path.join(small_root, "ride_messages.parquet")).collect()
    return [r.asDict() for r in rows]


def _approx(v):
    return None if v is None else round(v, 6)


def test_decode_edge_cases(spark):
    # Messages made up for the test: valid, a text zone, cut off, not an object, a bad time, explicit nulls.
    values = [
        b'{"lpep_pickup_datetime":"2024-10-01 10:00:00","PULocationID":5,"tip_amount":null,"extra_note":"x"}',
        b'{"lpep_pickup_datetime":"2024-10-01 10:00:00","PULocationID":"zone-7"}',
        b'{"lpep_pickup_datetime":"2024-10-01 10:00:00","PULocationID":5',
        b"[1, 2]",
        b'{"lpep_pickup_datetime":"2024/10/01 10:00"}',
        b'{"passenger_count":null,"trip_distance":3}',
        b"\xff\xfe not text",
        b'{"PULocationID":5} and more',
        b'{"PULocationID":5}{"PULocationID":6}',
        b'{"PULocationID":5}}',
    ]
    rows = [("green_rides", 0, i, dt.datetime(2024, 10, 1), None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, messages.ENVELOPE)
    got = {r.offset: r.valid for r in messages.decode_green(df).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False, 5: True, 6: False, 7: False, 8: False, 9: False}
    with pytest.raises(messages.MalformedMessages):
        messages.green_rows(df, strict=True)


def test_green_decode_matches_reference(spark, small_root, topic_rows):
    got = sorted(tuple(r) for r in jobs.green_message_decode(spark, small_root).collect())
    want = sorted(tuple(d.values()) for d in ref.decode_green(topic_rows))
    assert got == want


def test_pass_through_matches_reference(spark, small_root, topic_rows):
    got = sorted(tuple(r) for r in jobs.ride_message_pass_through(spark, small_root).collect())
    want = sorted(tuple(d.values()) for d in ref.decode_yellow(topic_rows))
    assert got == want


def test_zone_hourly_revenue(spark, small_root, topic_rows):
    got = {(r.window_start, r.PULocationID): (r.num_trips, _approx(r.total_revenue)) for r in jobs.zone_hourly_revenue_stream(spark, small_root).collect()}
    acc = ref.tumbling(ref.decode_yellow(topic_rows), "pickup_datetime", 3600, "total_amount")
    assert got == {k: (v[0], _approx(v[1])) for k, v in acc.items()}


def test_zone_pickups_5min_and_busiest(spark, small_root, topic_rows):
    got = {(r.window_start, r.PULocationID): r.num_trips for r in jobs.zone_pickups_5min_stream(spark, small_root).collect()}
    acc = ref.tumbling(ref.decode_green(topic_rows), "lpep_pickup_datetime", 300)
    assert got == {k: v[0] for k, v in acc.items()}
    ranked = sorted(acc.items(), key=lambda kv: (-kv[1][0], kv[0][0], (kv[0][1] is None, kv[0][1] or 0)))[:3]
    top = [(r.rank, r.window_start, r.PULocationID, r.num_trips) for r in reports.busiest_zone_windows(spark, small_root).orderBy("rank").collect()]
    assert top == [(i + 1, k[0], k[1], v[0]) for i, (k, v) in enumerate(ranked)]


def test_sliding_windows(spark, small_root, topic_rows):
    got = Counter()
    for r in jobs.zone_sliding_peaks_stream(spark, small_root).collect():
        assert r.window_end - r.window_start == dt.timedelta(hours=1)
        got[(r.window_start, r.PULocationID)] = r.num_trips
    want = Counter()
    for e in ref.decode_yellow(topic_rows):
        if e["pickup_datetime"] is None:
            continue
        last = ref.floor_time(e["pickup_datetime"], 900)
        for i in range(4):
            want[(last - dt.timedelta(minutes=15 * i), e["PULocationID"])] += 1
    assert got == want


def test_hourly_tips_closed_windows(spark, small_root, topic_rows):
    events = [e for e in ref.decode_green(topic_rows) if e["lpep_pickup_datetime"] is not None]
    latest = max(e["lpep_pickup_datetime"] for e in events)
    acc = defaultdict(lambda: None)
    for e in events:
        w = ref.floor_time(e["lpep_pickup_datetime"], 3600)
        acc.setdefault(w, None)
        if e["tip_amount"] is not None:
            acc[w] = (acc[w] or 0.0) + e["tip_amount"]
    want = {w: _approx(v) for w, v in acc.items() if w + dt.timedelta(hours=1) <= latest - DELAY}
    got = {r.window_start: _approx(r.total_tip) for r in jobs.hourly_tips_stream(spark, small_root).collect()}
    assert got == want


def _green_events(topic_rows):
    return [dict(t=e["lpep_pickup_datetime"], zone=e["PULocationID"]) for e in ref.decode_green(topic_rows) if e["lpep_pickup_datetime"] is not None]


def test_zone_sessions(spark, small_root, topic_rows):
    events = _green_events(topic_rows)
    latest = max(e["t"] for e in events)
    by_zone = defaultdict(list)
    for e in events:
        by_zone[e["zone"]].append(e)
    want = set()
    for zone, evs in by_zone.items():
        for first, last, members in ref.sessions(evs):
            if last + GAP <= latest - DELAY:
                want.add((first, last + GAP, zone, len(members)))
    got = {(r.window_start, r.window_end, r.PULocationID, r.num_trips) for r in jobs.zone_sessions_stream(spark, small_root).collect()}
    assert got == want


def test_running_counts(spark, small_root, topic_rows):
    events = ref.decode_green(topic_rows)
    row = jobs.running_trip_counts_stream(spark, small_root).collect()[0]
    assert (row.total_messages, row.long_trips) == (len(events), sum(1 for e in events if (e["trip_distance"] or 0) > 5.0))


def test_late_rows_within_lateness_correct_and_later_ones_drop(spark, tmp_path):
    from farebox.streaming import late

    # Ride messages made up for the test: one zone, 10-second windows, 5 s delay + 10 s lateness.
    base = dt.datetime(2024, 10, 1, 10, 0, 0)

    def message(offset, second):
        ms = int((base + dt.timedelta(seconds=second) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        value = f'{{"PULocationID":7,"DOLocationID":1,"trip_distance":1.0,"total_amount":5.0,"tpep_pickup_datetime":{ms}}}'
        return ("yellow_rides", 0, offset, base, b"7", value.encode())

    topic, sink, checkpoint = str(tmp_path / "topic"), str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    dropped = late.DroppedRows()
    spark.streams.addListener(dropped)
    for batch, second in enumerate([7, 20, 4, 40, 3]):
        spark.createDataFrame([message(batch, second)], messages.ENVELOPE).write.parquet(f"{topic}/batch={batch}")
        late.start_late_corrections(
            messages.topic_stream(spark, topic), sink, checkpoint, size="10 seconds", delay_seconds=5, lateness_seconds=10
        )
    counts = {r.window_start.second: r.num_trips for r in jobs.read_sink(spark, sink, late.LATE_COLUMNS).collect()}
    # 4 s arrives while the watermark is at 5 s: it corrects window [0, 10). 3 s arrives at 25 s: dropped.
    assert counts == {0: 2, 20: 1, 40: 1}
    deadline = time.monotonic() + 30
    while not dropped.total and time.monotonic() < deadline:
        time.sleep(0.1)
    spark.streams.removeListener(dropped)
    assert dropped.total == 1
