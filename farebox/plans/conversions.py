"""File conversions: monthly CSV to partitioned Parquet, sized Parquet copies, drifting files merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.operators.sinks import write_parquet, write_sized
from farebox.session import scratch_path
from farebox.sources import files, tables


def converted_months(spark: SparkSession, dst: str) -> set[tuple[int, int]]:
    """(year, month) partitions already present under ``dst`` (from its folder names)."""
    done = set()
    for path in files.list_files(spark, dst):
        parts = dict(seg.split("=", 1) for seg in path.split("/") if seg.startswith(("year=", "month=")))
        if "year" in parts and "month" in parts:
            done.add((int(parts["year"]), int(parts["month"])))
    return done


def convert_csv_to_parquet(spark: SparkSession, landing: str, dst: str, schema: StructType) -> list[tuple[int, int]]:
    """Convert the monthly CSV files under ``landing`` that are not yet in ``dst``.

    Pending months are read together with the declared schema (a malformed
    value fails the run) and appended partitioned by ``year`` and ``month``,
    taken from each file's name. Months already converted are skipped, so a
    rerun after a new file arrives converts only that file. Returns the
    months converted.
    """
    done = converted_months(spark, dst)
    pending = {}
    for path in files.list_files(spark, landing):
        m = files.MONTH_IN_NAME.search(path)
        if m and (int(m.group(1)), int(m.group(2))) not in done:
            pending.setdefault((int(m.group(1)), int(m.group(2))), []).append(path)
    if not pending:
        return []
    paths = [p for ps in pending.values() for p in ps]
    rows = files.scan_csv_typed(spark, paths, schema)
    year, month = files.file_month()
    dated = rows.select("*", year, month)
    write_parquet(dated.hint("rebalance", "year", "month"), dst, mode="append", partition_by=["year", "month"])
    return sorted(pending)


def hvfhv_parquet_copy(spark: SparkSession, root: str, files_out: int = 24) -> DataFrame:
    """High-volume trips copied to Parquet as exactly ``files_out`` files, read back."""
    path = scratch_path(spark, "hvfhv_parquet_copy")
    write_sized(tables.hvfhv(spark, root), path, files_out)
    return spark.read.parquet(path)


def merge_drifting_files(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """All Parquet files under ``folder`` merged by column name into one table, read back."""
    merged = files.scan_parquet_by_name(spark, files.list_files(spark, folder, ".parquet"))
    write_parquet(merged, out_path)
    return spark.read.parquet(out_path)


def external_trip_summary(table: DataFrame) -> DataFrame:
    """Row count, distinct non-NULL pickup zones and zero-fare trips (negative zero included)."""
    return table.agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_distinct("PULocationID").alias("distinct_pickup_zones"),
        F.count_if(F.col("fare_amount") == 0).alias("zero_fare_trips"),
    )
