"""Loading monthly trip files into fingerprinted and partitioned tables.

* ``load_trip_month``: the scheduled monthly load. A month's rows are staged
  (truncate and reload) with a row fingerprint and their file name, then
  merged insert-only into the trip table: reruns add nothing.
* ``backfill_months``: a span of months in one read. Per fingerprint, the rows
  of the earliest file carrying it win, which is what loading the months one
  by one would keep; the result is merged insert-only as well.
* ``write_fingerprinted_by_day`` / ``write_clustered_by_dropoff``: tables
  partitioned by date so date-range queries read only their days.
* ``refresh_fact``: the incremental trip fact (high-water mark, then upsert on
  trip_id into the date-partitioned fact).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.functions.keys import fingerprint_of
from farebox.operators import incremental as inc
from farebox.operators import quality as q
from farebox.operators.sinks import write_parquet, write_partitioned
from farebox.plans import warehouse as wh
from farebox.session import scratch_path
from farebox.sources import tables
from farebox.sources.files import external_table

# Fields whose equality makes two yellow rows the same delivered record.
FINGERPRINT_FIELDS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "fare_amount",
    "trip_distance",
]
# The shorter fingerprint of the scheduled cloud load: fare and distance left out.
SHORT_FINGERPRINT_FIELDS = FINGERPRINT_FIELDS[:5]

GREEN_FINGERPRINT_FIELDS = [c.replace("tpep_", "lpep_") for c in FINGERPRINT_FIELDS]

# Id columns the monthly loads keep as decimal text.
TEXT_ID_COLUMNS = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID"]

YELLOW_RAW_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

LOADED_COLUMNS = ["unique_row_id", "filename"] + YELLOW_RAW_COLUMNS

GREEN_RAW_COLUMNS = [
    "VendorID",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "store_and_fwd_flag",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "trip_type",
    "congestion_surcharge",
]
# Green files deliver these whole numbers as floating-point values.
GREEN_INT_COLUMNS = ["passenger_count", "payment_type", "trip_type"]

# Buckets of the trip tables by fingerprint; about one for each 128 MB of stored keys.
KEY_BUCKETS = 8

FILE_MONTH = re.compile(r"(\d{4}-\d{2})")


def file_month(col: str = "source_file"):
    """The ``yyyy-MM`` month written in a delivery file name."""
    return F.regexp_extract(F.col(col), r"(\d{4}-\d{2})", 1)


def stamp_rows(raw: DataFrame, fields: list[str] | None = None, binary: bool = False) -> DataFrame:
    """Raw rows with their fingerprint and file name first; ids as decimal text."""
    fp = fingerprint_of(raw, fields or FINGERPRINT_FIELDS, binary=binary)
    return raw.select(
        fp.alias("unique_row_id"),
        F.col("source_file").alias("filename"),
        *[F.col(c).cast("string").alias(c) if c in TEXT_ID_COLUMNS else F.col(c) for c in YELLOW_RAW_COLUMNS],
    )


def stamp_green_rows(raw: DataFrame) -> DataFrame:
    """Raw green rows with their fingerprint and file name first; ids as whole-number text, codes as int."""

    def typed(name: str):
        if name in TEXT_ID_COLUMNS:
            return wh.as_int(raw, name).cast("string").alias(name)
        return wh.as_int(raw, name).alias(name) if name in GREEN_INT_COLUMNS else F.col(name)

    fingerprint = fingerprint_of(raw, GREEN_FINGERPRINT_FIELDS).alias("unique_row_id")
    return raw.select(fingerprint, F.col("source_file").alias("filename"), *map(typed, GREEN_RAW_COLUMNS))


def load_trip_month(spark: SparkSession, month_rows: DataFrame, staging_path: str, target_path: str) -> None:
    """Stage one month's file (truncate and reload) and merge it insert-only."""
    month_rows.write.mode("overwrite").parquet(staging_path)
    inc.merge_insert_only(spark, spark.read.parquet(staging_path), target_path, "unique_row_id", buckets=KEY_BUCKETS)


def monthly_files(raw: DataFrame) -> list[str]:
    """Delivered file names in month order (a short list: one per month)."""
    names = [r[0] for r in raw.select("source_file").distinct().collect()]
    return sorted(names, key=lambda n: (FILE_MONTH.search(n).group(1) if FILE_MONTH.search(n) else "", n))


def land_by_file(stamped: DataFrame, landing: str) -> None:
    """Land stamped rows once, partitioned by delivered file name.

    Each monthly load then reads only its own file's folder instead of
    filtering the whole raw table again.
    """
    write_partitioned(stamped.withColumn("__file", F.col("filename")), landing, "__file")


def monthly_trip_load_job(spark: SparkSession, root: str, target_path: str | None = None) -> DataFrame:
    """Load every monthly yellow file in month order through staging into the trip table."""
    return load_files(spark, stamp_rows(tables.yellow(spark, root)), target_path)


def monthly_green_trip_load_job(spark: SparkSession, root: str, target_path: str | None = None) -> DataFrame:
    """Load every monthly green file in month order through staging into the green trip table."""
    return load_files(spark, stamp_green_rows(tables.green(spark, root)), target_path)


def load_files(spark: SparkSession, stamped: DataFrame, target_path: str | None = None) -> DataFrame:
    """Load stamped rows file by file into the table at ``target_path`` (a new one if not given) and read it."""
    base = scratch_path(spark, "monthly_trip_load")
    target_path = target_path or f"{base}/trips"
    land_by_file(stamped, f"{base}/landing")
    landed = spark.read.parquet(f"{base}/landing")
    for name in monthly_files(landed.select(F.col("__file").alias("source_file"))):
        month_rows = landed.where(F.col("__file") == name).select(*stamped.columns)
        load_trip_month(spark, month_rows, f"{base}/staging", target_path)
    return spark.read.parquet(target_path).select(*stamped.columns)


def earliest_file_rows(stamped: DataFrame) -> DataFrame:
    """Per fingerprint, every row of the earliest file (by month) that carries it.

    The earliest month per fingerprint is a partial-then-final aggregate; the
    join back is a sort-merge join that adaptive execution splits when one
    fingerprint is very common.
    """
    with_month = stamped.withColumn("__file_month", file_month("filename"))
    firsts = with_month.groupBy("unique_row_id").agg(F.min("__file_month").alias("__first_month"))
    kept = with_month.join(firsts, "unique_row_id").where(F.col("__file_month") == F.col("__first_month"))
    return kept.drop("__file_month", "__first_month")


def months_between(first: str, last: str) -> list[str]:
    y, m = (int(p) for p in first.split("-"))
    ly, lm = (int(p) for p in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def backfill_months(spark: SparkSession, raw: DataFrame, target_path: str, first: str, last: str, service: str = "yellow") -> None:
    """Load a service's files of months ``first``..``last`` in one read, idempotently."""
    names = [f"{service}_tripdata_{m}.csv.gz" for m in months_between(first, last)]
    stamp = {"yellow": stamp_rows, "green": stamp_green_rows}[service]
    kept = earliest_file_rows(stamp(raw.where(F.col("source_file").isin(names))))
    inc.merge_insert_only(spark, kept, target_path, "unique_row_id", buckets=KEY_BUCKETS)


def backfill_trip_months_job(spark: SparkSession, root: str, first: str = "2023-03", last: str = "2023-08") -> DataFrame:
    """Backfill a span of yellow months into an empty trip table and read it back."""
    target = scratch_path(spark, "backfill_trip_months") + "/trips"
    backfill_months(spark, tables.yellow(spark, root), target, first, last)
    return spark.read.parquet(target).select(*LOADED_COLUMNS)


def load_month_by_day(spark: SparkSession, location: str, schema: StructType, names: str, staging_path: str, target_path: str) -> None:
    """Load one month's yellow file into the table partitioned by pickup date, for a monthly schedule.

    The file is declared as the external table ``<names>_files`` where it lies.
    Its rows go to the catalog table ``<names>_staging``, emptied first, with a
    short binary fingerprint and the file name. Those whose fingerprint the trip
    table lacks are then inserted, so loading a month again adds nothing.
    """
    delivered = external_table(spark, f"{names}_files", location, "parquet", schema)
    stamped = stamp_rows(delivered, SHORT_FINGERPRINT_FIELDS, binary=True)
    inc.reload_staging(spark, stamped.withColumn("pickup_date", F.to_date("tpep_pickup_datetime")), f"{names}_staging", staging_path)
    # The fingerprint covers the pickup time, so equal ones share a pickup date.
    inc.merge_insert_only(spark, spark.table(f"{names}_staging"), target_path, "unique_row_id", partition_col="pickup_date")


def partitioned_monthly_trip_load_job(spark: SparkSession, root: str, target_path: str | None = None) -> DataFrame:
    """Load every monthly yellow file in month order into the table partitioned by pickup date."""
    raw, base = tables.yellow(spark, root), scratch_path(spark, "partitioned_monthly_trip_load")
    target_path, names = target_path or f"{base}/trips", f"yellow_{base.rsplit('-', 1)[-1]}"
    write_partitioned(raw.withColumn("file", F.col("source_file")), f"{base}/delivered", "file")
    for file in monthly_files(raw):
        load_month_by_day(spark, f"{base}/delivered/file={file}", raw.schema, names, f"{base}/staging", target_path)
    return spark.read.parquet(target_path).select(*LOADED_COLUMNS)


def write_fingerprinted_by_day(raw: DataFrame, path: str) -> None:
    """Yellow rows with fingerprint and file name, partitioned by pickup date."""
    stamped = raw.select(
        fingerprint_of(raw, FINGERPRINT_FIELDS).alias("unique_row_id"),
        F.col("source_file").alias("filename"),
        *YELLOW_RAW_COLUMNS,
        F.to_date("tpep_pickup_datetime").alias("pickup_date"),
    )
    write_partitioned(stamped, path, "pickup_date")


def partitioned_trip_table(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprinted yellow trips written partitioned by pickup date, read back."""
    path = scratch_path(spark, "partitioned_trip_table")
    write_fingerprinted_by_day(tables.yellow(spark, root), path)
    return spark.read.parquet(path).select("unique_row_id", "filename", *YELLOW_RAW_COLUMNS, "pickup_date")


def write_clustered_by_dropoff(raw: DataFrame, path: str) -> None:
    """Yellow trips partitioned by dropoff date and sorted by vendor inside each file."""
    dated = raw.withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime"))
    write_partitioned(dated, path, "dropoff_date", sort_cols=["VendorID"])


def vendors_in_period_from(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """Distinct vendors dropped off from ``first`` to ``last`` (inclusive dates).

    The date predicate is on the partition column, so only those days'
    folders are listed and read.
    """
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    return spark.read.parquet(path).where((F.col("dropoff_date") >= lo) & (F.col("dropoff_date") <= hi)).select("VendorID").distinct()


def vendors_in_period(spark: SparkSession, root: str, first: str = "2024-03-01", last: str = "2024-03-15") -> DataFrame:
    """Write the clustered dropoff-date table, then list the vendors of a date range."""
    path = scratch_path(spark, "vendors_in_period")
    write_clustered_by_dropoff(tables.yellow(spark, root), path)
    return vendors_in_period_from(spark, path, first, last)


def refresh_fact(
    spark: SparkSession,
    green_raw: DataFrame,
    yellow_raw: DataFrame,
    payment_types: DataFrame,
    zones_raw: DataFrame,
    fact_path: str,
    extra_money: tuple[str, ...] = (),
) -> None:
    """Build or refresh the trip fact at ``fact_path``.

    The fact's columns are checked against the contract before anything is
    written. The first run writes the whole fact partitioned by pickup date;
    later runs read the fact's latest pickup first, take only trips picked up
    strictly after it, and upsert them on trip_id, rewriting only the days
    they touch. ``extra_money`` names raw amount columns that the source has
    gained: the fact gains them too, and trips loaded before read NULL.
    """
    unioned = wh.trips_unioned(wh.stage_green(green_raw, extra_money), wh.stage_yellow(yellow_raw, extra_money))
    trips = wh.unique_trips(unioned).withColumn("pickup_date", F.to_date("pickup_datetime"))

    def fact_of(kept: DataFrame) -> DataFrame:
        return wh.fact_trips(wh.labelled_trips(kept, payment_types), wh.dim_zones(zones_raw))

    dated = fact_of(trips)
    q.enforce(q.check_contract(dated.drop("pickup_date", *extra_money), wh.FACT_CONTRACT).select(
        F.lit("contract").alias("check_name"), "column_name", F.when(F.col("status") == "pass", 0).otherwise(1).cast("bigint").alias("failures"), "status"
    ))
    mark = inc.high_water_mark(spark, fact_path, "pickup_datetime")
    if mark is None:
        # Dealt out by day before ids and names are attached, which more than double a row.
        write_parquet(fact_of(trips.hint("rebalance", "pickup_date")), fact_path, mode="overwrite", partition_by=["pickup_date"])
        return
    fresh = dated.where(F.col("pickup_datetime") > F.lit(mark).cast("timestamp_ntz"))
    # trip_id is built from the pickup time, so a trip never changes pickup day.
    inc.merge_upsert(spark, fresh, fact_path, ["trip_id"], "pickup_date", partition_follows_key=True)


def repair_fact(spark: SparkSession, source: DataFrame, fact_path: str) -> DataFrame:
    """Add to the stored fact the trips that it lacks, and correct those that differ from ``source``.

    ``source`` is the fact computed from everything delivered. Returns every trip
    with what happened to it in ``repair``: ``added``, ``corrected`` or ``kept``.
    Only days with an added or corrected trip are written; they are noted while the
    trips are compared. Stored trips that the source lacks stay. A source made unique
    by ``trip_id`` meets the stored trips without another shuffle.
    """
    row = F.struct(*wh.FACT_COLUMNS)
    stored = read_fact(spark, fact_path).select("trip_id", row.alias("old"))
    both = source.select("trip_id", row.alias("new")).join(stored, "trip_id", "full")
    same = F.col("new").isNull() | F.col("new").eqNullSafe(F.col("old"))
    repair = F.when(F.col("old").isNull(), "added").when(same, "kept").otherwise("corrected")
    labelled = both.select(F.coalesce("new", "old").alias("trip"), repair.alias("repair")).select("trip.*", "repair")
    path = scratch_path(spark, "repaired_fact")
    changed = Observation()
    day = F.when(F.col("repair") != "kept", F.struct("pickup_date"))
    dated = labelled.withColumn("pickup_date", F.to_date("pickup_datetime")).observe(changed, F.collect_set(day).alias("days"))
    dated.write.option("compression", "zstd").parquet(path)
    repaired = spark.read.schema(dated.schema).parquet(path)
    touched = [r.pickup_date for r in changed.get["days"]]
    new_rows = repaired.where(inc.in_partitions("pickup_date", touched)).drop("repair")
    inc.overwrite_partitions(spark, fact_path, "pickup_date", touched, new_rows, none_emptied=True)
    return repaired.drop("pickup_date")


def read_fact(spark: SparkSession, fact_path: str, added: tuple[str, ...] = ()) -> DataFrame:
    """The fact's declared columns, and the ``added`` ones that later refreshes brought."""
    return spark.read.option("mergeSchema", bool(added)).parquet(fact_path).select(*wh.FACT_COLUMNS, *added)
