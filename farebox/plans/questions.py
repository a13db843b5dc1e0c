"""Ad-hoc questions asked of the raw trip tables.

Each answers one analyst question with a filter that reaches the Parquet scan
(file name, time range, distance), an aggregate, and an ordered top-k where a
single answer is wanted. Ties are broken explicitly so answers are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.casts import steady_sum
from farebox.functions.codes import base_code
from farebox.functions.time import duration_hours, month_range
from farebox.operators.transforms import filter_dates, filter_time_range
from farebox.sources import tables


def month_file(service: str, month: str) -> str:
    """Name of a service's monthly delivery file, e.g. ``green_tripdata_2024-11.csv.gz``."""
    return f"{service}_tripdata_{month}.csv.gz"


def short_trip_count(spark: SparkSession, root: str, month: str = "2024-11", max_miles: float = 1.0) -> DataFrame:
    """Green trips of a month's file, picked up in that month, of at most ``max_miles``."""
    start, end = month_range(month)
    in_file = tables.green(spark, root).where(
        (F.col("source_file") == month_file("green", month)) & (F.col("trip_distance") <= max_miles)
    )
    rows = filter_time_range(in_file, "lpep_pickup_datetime", start, end)
    return rows.agg(F.count(F.lit(1)).alias("trips"))


def longest_distance_day(spark: SparkSession, root: str, month: str = "2024-11", below: float = 100.0) -> DataFrame:
    """Pickup day and distance of the longest green trip under ``below`` miles in a month's file."""
    rows = tables.green(spark, root).where(
        (F.col("source_file") == month_file("green", month)) & (F.col("trip_distance") < below)
    )
    return (
        rows.select(F.to_date("lpep_pickup_datetime").alias("pickup_day"), "trip_distance", "lpep_pickup_datetime")
        .orderBy(F.col("trip_distance").desc(), F.col("lpep_pickup_datetime").asc())
        .limit(1)
        .select("pickup_day", "trip_distance")
    )


def top_pickup_zone_day(spark: SparkSession, root: str, day: str = "2024-11-18") -> DataFrame:
    """Pickup zone name with the largest total amount of green trips on a day."""
    trips = filter_dates(tables.green(spark, root), "lpep_pickup_datetime", day).select("PULocationID", "total_amount")
    zones = tables.zones(spark, root).select("locationid", "zone")
    per_zone = (
        trips.join(zones, trips["PULocationID"] == zones["locationid"], "inner")
        .groupBy("zone")
        .agg(steady_sum("total_amount").alias("total"))
    )
    return per_zone.orderBy(F.col("total").desc_nulls_last(), F.col("zone").asc()).limit(1)


def largest_tip_dropoff(
    spark: SparkSession, root: str, pickup_zone: str = "Northgate Crossing", month: str = "2024-11"
) -> DataFrame:
    """Dropoff zone of the largest single green tip from a named pickup zone in a month."""
    start, end = month_range(month)
    zones = tables.zones(spark, root).select("locationid", "zone")
    pickup_ids = zones.where(F.col("zone") == pickup_zone).select(F.col("locationid").alias("__pu"))
    dropoff = zones.select(F.col("locationid").alias("__do"), F.col("zone").alias("dropoff_zone"))
    trips = filter_time_range(tables.green(spark, root), "lpep_pickup_datetime", start, end).where(
        F.col("tip_amount").isNotNull()
    ).select("PULocationID", "DOLocationID", "tip_amount")
    picked = trips.join(pickup_ids, trips["PULocationID"] == pickup_ids["__pu"], "left_semi")
    labelled = picked.join(dropoff, picked["DOLocationID"] == dropoff["__do"], "inner")
    return (
        labelled.select("dropoff_zone", "tip_amount")
        .orderBy(F.col("tip_amount").desc(), F.col("dropoff_zone").asc())
        .limit(1)
    )


def longest_trip_hours(spark: SparkSession, root: str, month: str = "2024-11") -> DataFrame:
    """Pickup date and hours of the longest-lasting yellow trip in a month's file."""
    rows = tables.yellow(spark, root).where(F.col("source_file") == month_file("yellow", month))
    per_day = rows.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.max(duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("max_hours")
    )
    return per_day.orderBy(F.col("max_hours").desc_nulls_last(), F.col("pickup_date").asc()).limit(1)


def least_used_zones(spark: SparkSession, root: str, month: str = "2024-11") -> DataFrame:
    """Pickups per zone name in a month's yellow file, zeros included, least used first.

    Trips are counted per zone id before the join, so only one row per id
    meets the lookup; ids sharing a name are then added together.
    """
    counts = (
        tables.yellow(spark, root)
        .where(F.col("source_file") == month_file("yellow", month))
        .groupBy("PULocationID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    zones = tables.zones(spark, root).select("locationid", "zone")
    joined = zones.join(counts, zones["locationid"] == counts["PULocationID"], "left")
    per_name = joined.groupBy("zone").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("trip_count"))
    return per_name.orderBy(F.col("trip_count").asc(), F.col("zone").asc())


def daily_trip_count(spark: SparkSession, root: str, month: str = "2024-11", day: str = "2024-11-15") -> DataFrame:
    """Yellow trips of a month's file that started on a given day."""
    in_file = tables.yellow(spark, root).where(F.col("source_file") == month_file("yellow", month))
    rows = filter_dates(in_file, "tpep_pickup_datetime", day)
    return rows.agg(F.count(F.lit(1)).alias("trips"))


def license_trip_extract(spark: SparkSession, root: str, licence: str = "HV1101") -> DataFrame:
    """Times and zones of one high-volume licence's trips."""
    return (
        tables.hvfhv(spark, root)
        .where(F.col("hvfhs_license_num") == licence)
        .select("pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID")
    )


def base_code_labels(spark: SparkSession, root: str) -> DataFrame:
    """High-volume trips labelled with the short code of their dispatching base."""
    return tables.hvfhv(spark, root).select(
        base_code("dispatching_base_num").alias("base_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        "PULocationID",
        "DOLocationID",
    )
