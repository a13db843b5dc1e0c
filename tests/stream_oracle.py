"""Plain-Python reference for the ride-message jobs, used by the tests.

Decodes every message with the ``json`` module and computes windows and
sessions by sorting in memory: slow, obvious, independent of Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

TIME_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _is_int(v, lo=INT_MIN, hi=INT_MAX):
    return isinstance(v, int) and not isinstance(v, bool) and lo <= v <= hi


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _obj(value: bytes):
    if value is None:
        return None
    try:
        doc = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


def decode_yellow(rows):
    out = []
    for r in rows:
        if r["topic"] != "yellow_rides":
            continue
        d = _obj(r["value"])
        if d is None:
            continue
        checks = [
            ("PULocationID", _is_int),
            ("DOLocationID", _is_int),
            ("tpep_pickup_datetime", lambda v: _is_int(v, LONG_MIN, LONG_MAX)),
            ("trip_distance", _is_num),
            ("total_amount", _is_num),
        ]
        if any(d.get(k) is not None and not ok(d[k]) for k, ok in checks):
            continue
        ms = d.get("tpep_pickup_datetime")
        pickup = None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
        out.append(
            dict(
                partition=r["partition"],
                offset=r["offset"],
                PULocationID=d.get("PULocationID"),
                DOLocationID=d.get("DOLocationID"),
                trip_distance=None if d.get("trip_distance") is None else float(d["trip_distance"]),
                total_amount=None if d.get("total_amount") is None else float(d["total_amount"]),
                pickup_datetime=pickup,
            )
        )
    return out


def decode_green(rows):
    out = []
    for r in rows:
        if r["topic"] != "green_rides":
            continue
        d = _obj(r["value"])
        if d is None:
            continue
        ok = True
        for k in ("PULocationID", "DOLocationID", "passenger_count"):
            if d.get(k) is not None and not _is_int(d[k]):
                ok = False
        for k in ("trip_distance", "tip_amount", "total_amount"):
            if d.get(k) is not None and not _is_num(d[k]):
                ok = False
        times = {}
        for k in ("lpep_pickup_datetime", "lpep_dropoff_datetime"):
            v = d.get(k)
            if v is None:
                times[k] = None
            elif isinstance(v, str) and TIME_TEXT.match(v):
                try:
                    times[k] = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
                except ValueError:
                    ok = False
            else:
                ok = False
        if not ok:
            continue
        out.append(
            dict(
                partition=r["partition"],
                offset=r["offset"],
                lpep_pickup_datetime=times["lpep_pickup_datetime"],
                lpep_dropoff_datetime=times["lpep_dropoff_datetime"],
                PULocationID=d.get("PULocationID"),
                DOLocationID=d.get("DOLocationID"),
                passenger_count=d.get("passenger_count"),
                trip_distance=None if d.get("trip_distance") is None else float(d["trip_distance"]),
                tip_amount=None if d.get("tip_amount") is None else float(d["tip_amount"]),
                total_amount=None if d.get("total_amount") is None else float(d["total_amount"]),
            )
        )
    return out


def floor_time(t: dt.datetime, seconds: int) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1)
    s = (t - epoch).total_seconds()
    return epoch + dt.timedelta(seconds=(s // seconds) * seconds)


def tumbling(events, time_key, seconds, value_key=None):
    acc = defaultdict(lambda: [0, None])
    for e in events:
        if e[time_key] is None:
            continue
        k = (floor_time(e[time_key], seconds), e["PULocationID"])
        acc[k][0] += 1
        if value_key and e[value_key] is not None:
            acc[k][1] = (acc[k][1] or 0.0) + e[value_key]
    return acc


def sessions(events, gap_seconds=300):
    """Sorted events -> list of (first, last, members)."""
    out = []
    for e in sorted(events, key=lambda e: e["t"]):
        if out and (e["t"] - out[-1][1]).total_seconds() <= gap_seconds:
            out[-1][1] = e["t"]
            out[-1][2].append(e)
        else:
            out.append([e["t"], e["t"], [e]])
    return out
