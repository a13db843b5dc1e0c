"""The interval pipeline: ingest, stage and report one time interval of trips.

A run covers ``[start, end)``. Ingestion reads the monthly files of the chosen
taxi types that overlap the interval and appends their rows with pickups
inside it to a raw table. Staging labels payments and keeps one trip per
(pickup, dropoff, both zones, fare), replacing the staged rows of the
interval. The report counts trips and fares per day, taxi type and payment
name, replacing the report's days of the interval. Rerunning an interval
leaves staging and report unchanged (the raw table is append-only).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from farebox.functions.casts import steady_avg, steady_sum, to_int_from_double
from farebox.functions.time import ntz_literal
from farebox.operators import incremental as inc
from farebox.operators import quality as q
from farebox.operators.dedup import keep_first
from farebox.session import scratch_path
from farebox.sources import tables

TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}

INGESTED_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
    "payment_type",
    "taxi_type",
]
STAGED_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]


def _parse(ts: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(ts)


def months_overlapping(start: str, end: str) -> list[str]:
    """``yyyy-MM`` of every month that overlaps ``[start, end)``."""
    s, e = _parse(start), _parse(end) - datetime.timedelta(microseconds=1)
    y, m = s.year, s.month
    out = []
    while (y, m) <= (e.year, e.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def ingest(raw_by_type: dict[str, DataFrame], start: str, end: str) -> DataFrame:
    """Rows of the files overlapping the interval, with pickups inside it, tagged by type.

    File selection is a filter on the file name and the time range is a filter
    on pickup; both reach the Parquet scan. A type without a file for a month
    simply contributes no rows.
    """
    parts = []
    for taxi_type, raw in raw_by_type.items():
        pickup, dropoff = TIME_COLUMNS[taxi_type]
        files = [f"{taxi_type}_tripdata_{m}.csv.gz" for m in months_overlapping(start, end)]
        rows = raw.where(
            F.col("source_file").isin(files) & (F.col(pickup) >= ntz_literal(start)) & (F.col(pickup) < ntz_literal(end))
        )
        ptype = rows.schema["payment_type"].dataType
        payment = to_int_from_double("payment_type") if isinstance(ptype, (DoubleType, FloatType)) else F.col("payment_type").try_cast("int")
        parts.append(
            rows.select(
                F.col(pickup).alias("pickup_datetime"),
                F.col(dropoff).alias("dropoff_datetime"),
                F.col("PULocationID").cast("int").alias("pickup_location_id"),
                F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
                F.col("fare_amount").cast("double").alias("fare_amount"),
                payment.alias("payment_type"),
                F.lit(taxi_type).alias("taxi_type"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage(ingested: DataFrame, payment_lookup: DataFrame) -> DataFrame:
    """Label payments and keep one trip per (pickup, dropoff, both zones, fare).

    The kept row is the first by taxi type, then payment name (NULLs last).
    """
    names = payment_lookup.select(F.col("payment_type_id").alias("__pid"), F.col("payment_type_name"))
    labelled = ingested.join(names, ingested["payment_type"] == names["__pid"], "left").select(
        *STAGED_KEY, "taxi_type", "payment_type_name"
    )
    return keep_first(labelled, STAGED_KEY, ["taxi_type", "payment_type_name"])


def daily_report(staged: DataFrame) -> DataFrame:
    """Trips, total and average fare per pickup day, taxi type and payment name."""
    return (
        staged.groupBy(
            F.to_date("pickup_datetime").alias("trip_date"),
            "taxi_type",
            F.col("payment_type_name").alias("payment_type"),
        )
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            steady_sum("fare_amount").alias("total_fare"),
            steady_avg("fare_amount").alias("avg_fare"),
        )
    )


def staging_checks(spark: SparkSession, staged: DataFrame) -> DataFrame:
    """The staged table is not empty and its pickup time is never NULL."""
    counts = staged.agg(
        F.when(F.count(F.lit(1)) > 0, 1).otherwise(0).alias("has_rows"),
        F.count_if(F.col("pickup_datetime").isNull()).alias("null_pickups"),
    )
    return q.check_custom(spark, "row_count_greater_than_zero", counts.select("has_rows"), 1).unionByName(
        q.check_custom(spark, "pickup_datetime_not_null", counts.select("null_pickups"), 0)
    )


def lookup_checks(payment_lookup: DataFrame) -> DataFrame:
    return q.check_table(
        payment_lookup,
        [q.not_null("payment_type_id"), q.unique("payment_type_id"), q.not_null("payment_type_name")],
    )


def run_interval(
    spark: SparkSession,
    raw_by_type: dict[str, DataFrame],
    payment_lookup: DataFrame,
    start: str,
    end: str,
    raw_path: str,
    staging_path: str,
    report_path: str,
) -> None:
    """One interval end to end: check the lookup, ingest, stage, check, report."""
    if _parse(start).time() != datetime.time(0) or _parse(end).time() != datetime.time(0):
        raise ValueError("interval bounds must fall on midnight")
    q.enforce(lookup_checks(payment_lookup))
    ingested = ingest(raw_by_type, start, end)
    ingested.withColumn("pickup_date", F.to_date("pickup_datetime")).write.mode("append").partitionBy("pickup_date").parquet(raw_path)
    raw = spark.read.parquet(raw_path).where(
        (F.col("pickup_datetime") >= ntz_literal(start)) & (F.col("pickup_datetime") < ntz_literal(end))
    )
    staged = stage(raw.select(*INGESTED_COLUMNS), payment_lookup).withColumn("pickup_date", F.to_date("pickup_datetime"))
    inc.replace_time_interval(spark, staged, staging_path, "pickup_datetime", start, end, "pickup_date")
    staged_now = spark.read.parquet(staging_path).where(
        (F.col("pickup_datetime") >= ntz_literal(start)) & (F.col("pickup_datetime") < ntz_literal(end))
    )
    q.enforce(staging_checks(spark, staged_now).select("check_name", F.lit("").alias("column_name"), F.col("value").alias("failures"), "status"))
    report = daily_report(staged_now).withColumn("report_date", F.col("trip_date"))
    start_day, end_day = start[:10], end[:10]
    inc.replace_time_interval(spark, report, report_path, "trip_date", start_day, end_day, "report_date")
    q.enforce(q.check_table(spark.read.parquet(report_path), [q.non_negative("trip_count")]))


DEFAULT_START = "2024-03-10 00:00:00"
DEFAULT_END = "2024-05-01 00:00:00"
DEFAULT_TYPES = ("yellow", "green")


def _raw_by_type(spark: SparkSession, root: str, types) -> dict[str, DataFrame]:
    return {t: tables.read_table(spark, root, f"{t}_trips") for t in types}


def _run(spark: SparkSession, root: str, start: str, end: str, types) -> str:
    base = scratch_path(spark, "interval")
    run_interval(
        spark,
        _raw_by_type(spark, root, types),
        tables.payment_lookup(spark, root),
        start,
        end,
        f"{base}/raw",
        f"{base}/staging",
        f"{base}/report",
    )
    return base


def interval_trip_ingest(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END, types=DEFAULT_TYPES) -> DataFrame:
    """Rows one interval run appends to the raw ingestion table."""
    path = scratch_path(spark, "interval_ingest")
    ingest(_raw_by_type(spark, root, types), start, end).write.parquet(path)
    return spark.read.parquet(path).select(*INGESTED_COLUMNS)


def interval_trip_staging(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END, types=DEFAULT_TYPES) -> DataFrame:
    """The staged trips of one interval, after a full pipeline run."""
    base = _run(spark, root, start, end, types)
    return spark.read.parquet(f"{base}/staging").select(*STAGED_KEY, "taxi_type", "payment_type_name")


def daily_payment_report(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END, types=DEFAULT_TYPES) -> DataFrame:
    """The daily payment report of one interval, after a full pipeline run."""
    base = _run(spark, root, start, end, types)
    return spark.read.parquet(f"{base}/report").select("trip_date", "taxi_type", "payment_type", "trip_count", "total_fare", "avg_fare")


def staging_custom_checks(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END, types=DEFAULT_TYPES) -> DataFrame:
    """The staging checks over one interval's staged trips."""
    staged = stage(ingest(_raw_by_type(spark, root, types), start, end), tables.payment_lookup(spark, root))
    return staging_checks(spark, staged)
