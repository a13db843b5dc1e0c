"""Questions answered from the stream jobs' result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.casts import round_money
from farebox.streaming import jobs
from farebox.streaming.sessions import SESSION_SCHEMA


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


def window_rollup(zone_windows: DataFrame) -> DataFrame:
    """One row per window: zones (a NULL zone counts), trips, and revenue to cents."""
    return zone_windows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("num_trips").cast("bigint").alias("total_trips"),
        round_money(F.sum(F.col("total_revenue").cast("decimal(38,9)")), 2).alias("revenue"),
    )


def zone_window_rollup(spark: SparkSession, root: str) -> DataFrame:
    zone_windows = _or_empty(
        spark, jobs.zone_hourly_revenue_stream(spark, root), "window_start timestamp_ntz, PULocationID int, num_trips bigint, total_revenue double"
    )
    return window_rollup(zone_windows)


def busiest_windows(zone_windows: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest (window, zone) rows, ranked; ties by earlier window, then smaller zone."""
    order = [F.col("num_trips").desc(), F.col("window_start").asc(), F.col("PULocationID").asc_nulls_last()]
    top = zone_windows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "window_start", "PULocationID", "num_trips"
    )


def busiest_zone_windows(spark: SparkSession, root: str) -> DataFrame:
    windows = _or_empty(spark, jobs.zone_pickups_5min_stream(spark, root), "window_start timestamp_ntz, PULocationID int, num_trips bigint")
    return busiest_windows(windows)


def longest_session(sessions: DataFrame) -> DataFrame:
    """The session with the most trips; ties by earlier start, then smaller zone."""
    return (
        sessions.orderBy(F.col("num_trips").desc(), F.col("window_start").asc(), F.col("PULocationID").asc_nulls_last())
        .limit(1)
        .select("PULocationID", "window_start", "window_end", "num_trips")
    )


def longest_zone_session(spark: SparkSession, root: str) -> DataFrame:
    return longest_session(_or_empty(spark, jobs.zone_sessions_stream(spark, root), SESSION_SCHEMA))


def peak_tip_hour(spark: SparkSession, root: str) -> DataFrame:
    """The hour with the highest total tips (NULL totals last; ties to the earlier hour)."""
    tips = jobs.hourly_tips_stream(spark, root)
    return tips.orderBy(F.col("total_tip").desc_nulls_last(), F.col("window_start").asc()).limit(1).select("window_start", "total_tip")
