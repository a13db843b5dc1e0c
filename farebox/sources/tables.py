"""Access to the raw tables of a trip warehouse folder.

A warehouse folder holds one Parquet table per name (``<root>/<name>.parquet``):
the four trip services, the zone and payment lookups, the message topic, the
REST page store and the product feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one raw table; ``columns`` prunes the scan to those columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def yellow(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "yellow_trips")


def green(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "green_trips")


def fhv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fhv_trips")


def hvfhv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hvfhv_trips")


def zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxi_zones")


def payment_types(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payment_types")


def payment_lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payment_lookup")


def ride_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ride_messages")
