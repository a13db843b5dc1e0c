"""Batch revenue reports over raw green and yellow trips.

* ``monthly_location_revenue``: revenue per pickup zone id, month and service
  over raw (undeduplicated) trips, written as one Parquet file;
* ``hourly_zone_revenue``: amount and record count per pickup hour and zone,
  per service, each service written to its own folder;
* ``service_revenue_comparison``: both services' hourly revenue side by side,
  labelled with the zone's attributes;
* ``zone_pickup_counts``: yellow pickups for every zone, zeros included.

Each report aggregates before it joins, so only one row per group crosses a
shuffle, and zone attributes come from a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.casts import steady_avg, steady_sum
from farebox.functions.time import hour_start, month_start, ntz_literal
from farebox.operators.joins import join_count_with_zeros
from farebox.operators.sinks import read_parquet, write_parquet, write_sized
from farebox.operators.transforms import union_common_columns
from farebox.plans.warehouse import revenue_column
from farebox.session import scratch_path
from farebox.sources import tables

# Measures summed by the monthly location report, in output order.
LOCATION_SUMS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

SERVICE_TIME = {"green": "lpep_pickup_datetime", "yellow": "tpep_pickup_datetime"}


def _with_common_times(raw: DataFrame, prefix: str) -> DataFrame:
    return raw.withColumnsRenamed({f"{prefix}_pickup_datetime": "pickup_datetime", f"{prefix}_dropoff_datetime": "dropoff_datetime"})


def monthly_location_revenue(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone id and service; repeats count each time.

    Both services are renamed to common time columns and stacked on the
    columns they share; only the columns the report uses are read.
    """
    trips = union_common_columns({"green": _with_common_times(green, "lpep"), "yellow": _with_common_times(yellow, "tpep")})
    return (
        trips.select(
            F.col("PULocationID").alias("revenue_zone"),
            month_start("pickup_datetime").alias("revenue_month"),
            "service_type",
            *LOCATION_SUMS,
            F.col("passenger_count").cast("double").alias("passenger_count"),
            "trip_distance",
        )
        .groupBy("revenue_zone", "revenue_month", "service_type")
        .agg(
            *[steady_sum(c).alias(revenue_column(c)) for c in LOCATION_SUMS],
            steady_avg("passenger_count").alias("avg_monthly_passenger_count"),
            steady_avg("trip_distance").alias("avg_monthly_trip_distance"),
        )
    )


def run_monthly_location_revenue(
    spark: SparkSession,
    green_path: str,
    yellow_path: str,
    output_path: str,
    warehouse_table: str | None = None,
) -> DataFrame:
    """Batch entry point: read both inputs, write the report as one Parquet file.

    The report is small (zones x months x services), so a single output file
    is cheap; the output folder is overwritten. ``warehouse_table`` also saves
    it as a catalog table.
    """
    report = monthly_location_revenue(spark.read.parquet(green_path), spark.read.parquet(yellow_path))
    write_sized(report, output_path, files=1, mode="overwrite")
    written = read_parquet(spark, output_path)
    if warehouse_table:
        written.write.mode("overwrite").saveAsTable(warehouse_table)
    return written


def monthly_location_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """The monthly location report of a warehouse folder, written and read back."""
    out = scratch_path(spark, "monthly_location_revenue")
    return run_monthly_location_revenue(
        spark, tables.table_path(root, "green_trips"), tables.table_path(root, "yellow_trips"), out
    )


def hourly_revenue(raw: DataFrame, service: str, since: str) -> DataFrame:
    """Amount and record count per pickup hour and zone for one service."""
    time_col = SERVICE_TIME[service]
    return (
        raw.where(F.col(time_col) >= ntz_literal(since))
        .select(hour_start(time_col).alias("hour"), F.col("PULocationID").alias("zone"), "total_amount")
        .groupBy("hour", "zone")
        .agg(steady_sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records"))
    )


def hourly_zone_revenue_job(spark: SparkSession, root: str, since: str = "2023-01-01 00:00:00", files: int = 20) -> DataFrame:
    """Each service's hourly zone revenue written to its own folder, read back together."""
    base = scratch_path(spark, "hourly_zone_revenue")
    parts = []
    for service, raw in (("green", tables.green(spark, root)), ("yellow", tables.yellow(spark, root))):
        path = f"{base}/{service}"
        write_sized(hourly_revenue(raw, service, since), path, files=files)
        parts.append(read_parquet(spark, path).select(F.lit(service).alias("service_type"), "hour", "zone", "amount", "number_records"))
    return parts[0].unionByName(parts[1])


def service_revenue_comparison(green_hourly: DataFrame, yellow_hourly: DataFrame) -> DataFrame:
    """Green and yellow hourly revenue per (hour, zone); the missing side stays NULL."""
    g = green_hourly.select("hour", "zone", F.col("amount").alias("green_amount"), F.col("number_records").alias("green_number_records"))
    y = yellow_hourly.select("hour", "zone", F.col("amount").alias("yellow_amount"), F.col("number_records").alias("yellow_number_records"))
    return g.join(y, ["hour", "zone"], "full_outer")


def label_zones(joined: DataFrame, zones_raw: DataFrame) -> DataFrame:
    """Attach borough, zone name and service zone; rows without a zone drop out.

    The hourly ``zone`` id is renamed ``zone_id`` first, so the zone name keeps
    its own column (names are case-insensitive in Spark).
    """
    z = zones_raw.select(F.col("locationid").alias("__locationid"), "borough", "zone", "service_zone")
    ids = joined.withColumnRenamed("zone", "zone_id")
    out = ids.join(z, ids["zone_id"] == z["__locationid"], "inner").drop("__locationid")
    return out.select(
        "hour",
        "zone_id",
        "green_amount",
        "green_number_records",
        "yellow_amount",
        "yellow_number_records",
        "borough",
        "zone",
        "service_zone",
    )


def service_revenue_comparison_job(spark: SparkSession, root: str, since: str = "2023-01-01 00:00:00") -> DataFrame:
    """Both services' hourly revenue joined, written, then labelled with zones and written."""
    base = scratch_path(spark, "service_revenue_comparison")
    joined = service_revenue_comparison(
        hourly_revenue(tables.green(spark, root), "green", since),
        hourly_revenue(tables.yellow(spark, root), "yellow", since),
    )
    write_parquet(joined, f"{base}/revenue")
    labelled = label_zones(read_parquet(spark, f"{base}/revenue"), tables.zones(spark, root))
    write_parquet(labelled, f"{base}/revenue_zones")
    return read_parquet(spark, f"{base}/revenue_zones")


def zone_pickup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Yellow pickups for every zone of the lookup, 0 for zones without trips."""
    zones = tables.zones(spark, root).select(F.col("locationid").alias("location_id"), "zone")
    counted = join_count_with_zeros(zones, tables.yellow(spark, root), "location_id", "PULocationID")
    return counted.select("location_id", "zone", "trip_count")
