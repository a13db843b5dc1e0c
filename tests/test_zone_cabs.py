"""Balance of cabs and forecast of pickups per zone."""

import math
import random
from datetime import datetime, timedelta

import pytest

from farebox.plans import demand, demand_sql, forecast
from farebox.session import scratch_path
from tests.compare import assert_same_rows

MOVES = "pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
ZONES = "location_id int, zone string"
START, UNTIL, END = "2024-01-01", "2024-04-01", "2024-04-08"


def test_balance_matches_reference(spark, small_root):
    assert_same_rows(demand.zone_vehicle_balance(spark, small_root), small_root, demand_sql.ZONE_VEHICLE_BALANCE_SQL)


def test_balance_starts_anew_each_day(spark):
    night, next_day = datetime(2024, 1, 1, 23, 50), datetime(2024, 1, 2, 0, 10)
    rows = [(1, 2, night, next_day), (1, 1, night, night), (1, 2, datetime(2024, 1, 1, 8, 5), datetime(2024, 1, 1, 8, 20)), (9, 1, next_day, night)]
    got = demand.vehicle_balance(spark.createDataFrame(rows, MOVES), spark.createDataFrame([(1, "a"), (2, "a")], ZONES)).collect()
    day, second = (lambda h: datetime(2024, 1, 1, h)), datetime(2024, 1, 2)
    assert {tuple(r) for r in got} == {
        (1, "a", day(8), 1, 0, -1),
        (1, "a", day(23), 2, 2, -1),
        (2, "a", day(8), 0, 1, 1),
        (2, "a", second, 0, 1, 1),
        (9, None, second, 1, 0, -1),
    }


def hourly_rows(busy):
    """Pickups per hour of two zones: zone 1 follows ``busy``, zone 2 has few."""
    draw, hour, rows = random.Random(1), datetime(2024, 1, 1), []
    while hour < datetime(2024, 4, 8):
        rows += [(zone, hour, n) for zone, mean in ((1, busy(hour)), (2, 0.02)) if (n := sum(draw.random() < mean / 40 for _ in range(40)))]
        hour += timedelta(hours=1)
    return rows


def forecast_rows(spark, rows):
    hourly = spark.createDataFrame(rows, "location_id int, hour timestamp_ntz, pickups long")
    zones = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], ZONES)
    return forecast.forecast_pickups(hourly, zones, START, UNTIL, END)


def test_forecast_learns_the_hours_from_the_history_only(spark):
    rows = hourly_rows(lambda hour: 6 + 5 * math.sin(hour.hour / 24 * 2 * math.pi))
    predicted = forecast_rows(spark, rows)
    errors = predicted.transform(forecast.squared_errors).first()
    assert errors.forecast_error < 0.5 * errors.average_error
    known = {(r.location_id, r.hour): r for r in predicted.collect()}
    assert len(known) == 3 * 7 * 24
    counts = {(zone, hour): n for zone, hour, n in rows}
    assert all(r.actual_pickups == counts.get(key, 0) and 0 <= r.predicted_pickups < math.inf for key, r in known.items())
    assert all(r.predicted_pickups == 0 for key, r in known.items() if key[0] == 3)

    past = [r for r in rows if r[1] < datetime(2024, 4, 1)] + [(1, datetime(2023, 12, 31), 999), (1, datetime(2024, 4, 2), 999)]
    again = {(r.location_id, r.hour): r.predicted_pickups for r in forecast_rows(spark, past).collect()}
    assert again == pytest.approx({key: r.predicted_pickups for key, r in known.items()})


def test_forecast_without_history_is_zero(spark):
    rows = forecast_rows(spark, [(1, datetime(2024, 4, 1, 5), 2)]).collect()
    assert len(rows) == 504 and {r.predicted_pickups for r in rows} == {0.0} and sum(r.actual_pickups for r in rows) == 2


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_forecast_of_a_warehouse_reports_its_errors(spark, request, folder):
    target = scratch_path(spark, "forecast")
    rows = forecast.zone_demand_forecast(spark, request.getfixturevalue(folder), target=target)
    assert rows.columns == ["location_id", "zone", "hour", "actual_pickups", "predicted_pickups"]
    errors = spark.read.parquet(f"{target}/squared_errors").first()
    assert errors.forecast_error <= 1.05 * errors.average_error
