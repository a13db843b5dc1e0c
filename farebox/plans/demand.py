"""Demand and travel reports over all trip services, and the audit of delivered files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.time import epoch_micros, hour_start, month_first_day
from farebox.operators.dedup import keep_first
from farebox.plans import reports
from farebox.plans import warehouse as wh
from farebox.sources import tables

# Pickup time and pickup zone columns of each service's raw trips.
SERVICE_PICKUPS = {
    "yellow_trips": ("tpep_pickup_datetime", "PULocationID"),
    "green_trips": ("lpep_pickup_datetime", "PULocationID"),
    "fhv_trips": ("pickup_datetime", "PUlocationID"),
    "hvfhv_trips": ("pickup_datetime", "PULocationID"),
}


def fhv_monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips per pickup month and dispatching base; case and outer spaces of the base don't count."""
    base = F.upper(F.trim("dispatching_base_num")).alias("dispatching_base_num")
    staged = wh.stage_fhv_trips(spark, root).select(month_first_day("pickup_datetime").alias("pickup_month"), base)
    return staged.groupBy("pickup_month", "dispatching_base_num").agg(F.count(F.lit(1)).alias("trips"))


def widest_gaps(hourly: DataFrame) -> DataFrame:
    """Per zone, the hours in which green and yellow pickups differ most; ties are all kept."""
    green, yellow = (F.coalesce(f"{s}_number_records", F.lit(0)).cast("bigint") for s in ("green", "yellow"))
    gaps = hourly.select("zone_id", "hour", "borough", "zone", green.alias("green_trips"), yellow.alias("yellow_trips"), (yellow - green).alias("gap"))
    widest = F.max(F.abs("gap")).over(Window.partitionBy("zone_id"))
    return gaps.withColumn("__widest", widest).where(F.abs("gap") == F.col("__widest")).drop("__widest")


def zone_hourly_demand_gap(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which green and yellow demand in a zone diverge most, from the hourly comparison."""
    return widest_gaps(reports.service_revenue_comparison_job(spark, root))


def monthly_zone_service_mix(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per month and zone of all four services, and the share of for-hire vehicles.

    Each service is counted on its own, so only one row per month and zone is
    shuffled. Trips without a zone form a row per month.
    """
    counted = []
    for name, (time, zone) in SERVICE_PICKUPS.items():
        trips = tables.read_table(spark, root, name, [time, zone])
        keyed = trips.select(month_first_day(time).alias("pickup_month"), wh.as_int(trips, zone).alias("zone_id"))
        counts = keyed.groupBy("pickup_month", "zone_id").agg(F.count(F.lit(1)).alias("trips"))
        counted.append(counts.select("pickup_month", "zone_id", *[(F.col("trips") if s == name else F.lit(0).cast("bigint")).alias(s) for s in SERVICE_PICKUPS]))
    mix = reduce(DataFrame.unionByName, counted).groupBy("pickup_month", "zone_id").agg(*[F.sum(s).alias(s) for s in SERVICE_PICKUPS])
    zones = keep_first(tables.zones(spark, root).select(F.col("locationid").alias("zone_id"), "borough", "zone"), ["zone_id"], ["borough", "zone"])
    for_hire = F.col("fhv_trips") + F.col("hvfhv_trips")
    share = (for_hire / (for_hire + F.col("yellow_trips") + F.col("green_trips"))).alias("for_hire_share")
    return mix.join(zones, "zone_id", "left").select("pickup_month", "zone_id", "borough", "zone", *SERVICE_PICKUPS, share)


def travel_times(fact: DataFrame) -> DataFrame:
    """Trips, median and 90th percentile minutes per pair of pickup and dropoff zones.

    Both percentiles are durations of actual trips. Trips that don't end after
    they start are clock faults and left out.
    """
    micros = epoch_micros("dropoff_datetime") - epoch_micros("pickup_datetime")
    timed = fact.withColumn("__micros", micros).where("__micros > 0")
    minutes = lambda share: (F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY __micros)") / 1e6 / 60).cast("double")
    return (
        timed.groupBy("pickup_location_id", "dropoff_location_id")
        .agg(
            F.min("pickup_zone").alias("pickup_zone"),
            F.min("dropoff_zone").alias("dropoff_zone"),
            F.count(F.lit(1)).alias("trips"),
            minutes(0.5).alias("median_minutes"),
            minutes(0.9).alias("p90_minutes"),
        )
    )


def zone_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Typical and slow travel times between zones, from the trip fact."""
    return travel_times(wh.build_fact(spark, root))


def vehicle_balance(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Cabs leaving and entering each zone per hour, and the day's balance up to and including that hour.

    A trip leaves its pickup zone and enters its dropoff zone, each on its own
    date. Trips are read once; one row per zone and hour goes on to the balance.
    """
    leaves = F.struct(F.col("pickup_location_id").alias("location_id"), hour_start("pickup_datetime").alias("hour"), F.lit(1).alias("left"))
    enters = F.struct(F.col("dropoff_location_id").alias("location_id"), hour_start("dropoff_datetime").alias("hour"), F.lit(0).alias("left"))
    moves = fact.select(F.inline(F.array(leaves, enters)))
    hourly = moves.groupBy("location_id", "hour").agg(F.sum("left").alias("departures"), F.sum(1 - F.col("left")).alias("arrivals"))
    so_far = Window.partitionBy("location_id", F.to_date("hour")).orderBy("hour")
    balance = F.sum(F.col("arrivals") - F.col("departures")).over(so_far).alias("balance")
    names = keep_first(zones.select("location_id", "zone"), ["location_id"], ["zone"])
    return hourly.select("*", balance).join(names, "location_id", "left").select("location_id", "zone", "hour", "departures", "arrivals", "balance")


def zone_vehicle_balance(spark: SparkSession, root: str) -> DataFrame:
    """Where cabs pile up and where they run short through each day, from the trip fact."""
    return vehicle_balance(wh.build_fact(spark, root), wh.dim_zones(tables.zones(spark, root)))


def audit_files(trips: DataFrame, pickup: str) -> DataFrame:
    """Rows, exact repeats, pickups outside the file's month and time span of each delivered file.

    Equal rows are counted first, which also tells the repeats; one row for
    each distinct row then goes into its file's totals.
    """
    distinct = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("__rows"))
    month = F.to_date(F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), F.lit("-01")))
    outside = F.when(month_first_day(pickup) != month, F.col("__rows")).otherwise(0)
    totals = distinct.groupBy("source_file").agg(
        F.sum("__rows").alias("row_count"),
        (F.sum("__rows") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(outside).alias("outside_month_rows"),
        F.min(pickup).alias("first_pickup"),
        F.max(pickup).alias("last_pickup"),
    )
    service = F.substring_index("source_file", "_tripdata_", 1).alias("service")
    return totals.select("source_file", service, month.alias("file_month"), *totals.columns[1:])


def trip_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of every delivered monthly file of all four services."""
    return reduce(DataFrame.unionByName, [audit_files(tables.read_table(spark, root, name), time) for name, (time, _) in SERVICE_PICKUPS.items()])
