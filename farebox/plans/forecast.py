"""Forecast of hourly pickups per zone.

A zone's pickups per hour are its average over the history, times how busy the
hour of the week is, times how busy the latest weeks were. Both are measured over
all zones first; a zone departs from them only as far as its own trips show it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.time import hour_start, ntz_literal
from farebox.operators.dedup import keep_first
from farebox.operators.sinks import write_parquet
from farebox.plans import warehouse as wh
from farebox.session import scratch_path
from farebox.sources import tables

RECENT_DAYS = 91  # The latest weeks, which set the level of the forecast.
CITY_PRIOR = 20.0  # Pickups that must be seen before all zones' rhythm counts by half.
ZONE_PRIOR = 50.0  # The same for a zone that departs from that rhythm.


def busyness(seen: Column, expected: Column, prior: float) -> Column:
    """How many times as many pickups were seen as expected; near 1 while both are small beside ``prior``."""
    none = F.lit(0.0)
    return (F.coalesce(seen, none) + prior) / (F.coalesce(expected, none) + prior)


def hour_of_week(hour: str) -> Column:
    return F.dayofweek(hour) * 24 + F.hour(hour)


def hours_between(start: str, end: str) -> Column:
    """One row per hour from ``start`` up to, not including, ``end``."""
    hour = F.expr("INTERVAL '1' HOUR")
    return F.explode(F.sequence(ntz_literal(start), ntz_literal(end) - hour, hour)).alias("hour")


def hourly_pickups(fact: DataFrame) -> DataFrame:
    """Trips per pickup zone and hour."""
    keys = F.col("pickup_location_id").alias("location_id"), hour_start("pickup_datetime").alias("hour")
    return fact.select(*keys).groupBy("location_id", "hour").agg(F.count(F.lit(1)).alias("pickups"))


def forecast_pickups(hourly: DataFrame, zones: DataFrame, start: str, until: str, end: str) -> DataFrame:
    """Actual and predicted pickups of every zone and hour from ``until`` up to ``end``.

    Only hours from ``start`` up to ``until`` shape the prediction. ``zone_average``
    is the zone's average over them, the plainest forecast there is. A zone without
    trips in the history is predicted to have none.
    """
    spark = hourly.sparkSession
    past = hourly.where((F.col("hour") >= ntz_literal(start)) & (F.col("hour") < ntz_literal(until))).withColumn("slot", hour_of_week("hour"))
    is_recent = F.col("hour") >= ntz_literal(until) - F.expr(f"INTERVAL '{RECENT_DAYS}' DAY")
    recent_pickups = F.sum(F.when(is_recent, F.col("pickups")).otherwise(0))

    calendar = spark.range(1).select(hours_between(start, until))
    hours, recent_hours = calendar.agg(F.count(F.lit(1)), F.count_if(is_recent)).first()
    total, recent = past.agg(F.coalesce(F.sum("pickups"), F.lit(0)), F.coalesce(recent_pickups, F.lit(0))).first()
    level = (recent + CITY_PRIOR) / (total / hours * recent_hours + CITY_PRIOR)

    by_slot = past.groupBy("slot").agg(F.sum("pickups").alias("slot_pickups"))
    slots = (
        calendar.groupBy(hour_of_week("hour").alias("slot"))
        .agg(F.count(F.lit(1)).alias("slot_hours"))
        .join(by_slot, "slot", "left")
        .select("slot", "slot_hours", busyness(F.col("slot_pickups"), F.col("slot_hours") * (total / hours), CITY_PRIOR).alias("rhythm"))
    )
    by_zone = past.groupBy("location_id").agg((F.sum("pickups") / hours).alias("zone_average"), recent_pickups.alias("zone_recent"))
    by_zone_slot = past.groupBy("location_id", "slot").agg(F.sum("pickups").alias("zone_slot_pickups"))

    average, rhythm = F.coalesce("zone_average", F.lit(0.0)), F.coalesce("rhythm", F.lit(1.0))
    zone_level = busyness(F.col("zone_recent"), average * level * recent_hours, ZONE_PRIOR)
    zone_rhythm = busyness(F.col("zone_slot_pickups"), average * rhythm * F.col("slot_hours"), ZONE_PRIOR)
    return (
        zones.select("location_id", "zone", hours_between(until, end))
        .withColumn("slot", hour_of_week("hour"))
        .join(by_zone, "location_id", "left")
        .join(slots, "slot", "left")
        .join(by_zone_slot, ["location_id", "slot"], "left")
        .join(hourly, ["location_id", "hour"], "left")
        .select(
            "location_id",
            "zone",
            "hour",
            F.coalesce("pickups", F.lit(0)).cast("bigint").alias("actual_pickups"),
            (average * level * rhythm * zone_level * zone_rhythm).alias("predicted_pickups"),
            average.alias("zone_average"),
        )
    )


def squared_errors(forecast: DataFrame) -> DataFrame:
    """One row: the squared errors of the forecast and of always predicting a zone's average, each summed."""
    error = lambda guess: F.coalesce(F.sum(F.pow(F.col("actual_pickups") - F.col(guess), 2)), F.lit(0.0))
    return forecast.agg(error("predicted_pickups").alias("forecast_error"), error("zone_average").alias("average_error"))


def zone_demand_forecast(
    spark: SparkSession,
    root: str,
    start: str = "2023-01-01",
    until: str = "2024-12-01",
    end: str = "2025-01-01",
    target: str | None = None,
) -> DataFrame:
    """Next month's hourly pickups per zone, from the trip fact.

    Under ``target``, ``forecast`` holds the rows and ``squared_errors`` how far
    they are off, beside the error of each zone's plain average.
    """
    target = target or scratch_path(spark, "zone_demand_forecast")
    write_parquet(hourly_pickups(wh.build_fact(spark, root)), f"{target}/hourly_pickups", mode="overwrite")
    zones = keep_first(wh.dim_zones(tables.zones(spark, root)), ["location_id"], ["zone"])
    forecast = forecast_pickups(spark.read.parquet(f"{target}/hourly_pickups"), zones, start, until, end)
    write_parquet(forecast, f"{target}/forecast", mode="overwrite")
    forecast = spark.read.parquet(f"{target}/forecast")
    write_parquet(squared_errors(forecast), f"{target}/squared_errors", mode="overwrite")
    return forecast.drop("zone_average")
