"""File and database sources: CSV, Parquet with drifting schemas, monthly files, external tables.

Listing files happens on the driver; footers and rows are read by executors.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegerType, LongType, StructType

# Text form of wall-clock timestamps in delivered CSV files.
CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"

# Files whose footers are read at the same time, each by a small job.
FOOTERS_AT_ONCE = 32

MONTH_IN_NAME = re.compile(r"(\d{4})-(\d{2})")


def scan_csv_typed(spark: SparkSession, paths: list[str] | str, schema: StructType | str, mode: str = "FAILFAST") -> DataFrame:
    """CSV (plain or gzipped) with a header and declared types; a bad value fails the read."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", mode)
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .option("timestampFormat", CSV_TIMESTAMP)
        .csv(paths)
    )


def scan_csv_inferred(spark: SparkSession, paths: list[str] | str, infer: bool = True, sampling_ratio: float = 1.0) -> DataFrame:
    """CSV with a header: all columns as text, or types inferred from the data (or a sample of it)."""
    reader = spark.read.option("header", "true")
    if infer:
        reader = (
            reader.option("inferSchema", "true")
            .option("samplingRatio", sampling_ratio)
            .option("timestampNTZFormat", CSV_TIMESTAMP)
            .option("preferDate", "false")
        )
    return reader.csv(paths)


def write_csv(df: DataFrame, path: str, compression: str | None = "gzip", mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """CSV with a header and ``yyyy-MM-dd HH:mm:ss`` timestamps (gzipped by default)."""
    writer = df.write.mode(mode).option("header", "true").option("timestampNTZFormat", CSV_TIMESTAMP)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def scan_json_records(spark: SparkSession, paths: list[str] | str, field: str | None = None, schema: StructType | str | None = None) -> DataFrame:
    """Rows from JSON documents holding an array of records, top-level or under ``field``.

    Each file is one JSON document (``multiLine``); with ``field`` the array is
    taken from that key of the top-level object and exploded into rows.
    """
    reader = spark.read.option("multiLine", "true")
    if field is None:
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(paths)
    docs = reader.json(paths)
    return docs.select(F.inline(F.col(field)))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files under ``folder`` (recursive), skipping hidden and marker files."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    root = fs.makeQualified(path).toUri().getPath()
    it = fs.listFiles(path, True)
    out = []
    while it.hasNext():
        p = it.next().getPath()
        # Files under hidden folders are leftovers of unfinished writes.
        below = p.toUri().getPath()[len(root) :].strip("/").split("/")
        if any(part.startswith(("_", ".")) for part in below) or not p.getName().endswith(suffix):
            continue
        out.append(p.toString())
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


_NUMERIC_RANK = {IntegerType: 1, LongType: 2, FloatType: 3, DoubleType: 4}


def _wider(a: DataType, b: DataType) -> DataType:
    ra, rb = _NUMERIC_RANK.get(type(a)), _NUMERIC_RANK.get(type(b))
    if ra and rb:
        return a if ra >= rb else b
    if a == b:
        return a
    raise TypeError(f"cannot merge column types {a.simpleString()} and {b.simpleString()}")


def scan_parquet_by_name(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Parquet files whose columns come and go and whose numeric types drift.

    Executors read the footers, many files at once. Files are grouped by their
    footer schema and each group is read in one scan. Columns match by name, ignoring case; a column's type is the widest
    numeric type seen (bigint and double give double); files without a column
    read NULL in it.
    """
    groups: dict[str, list[str]] = {}
    schemas: dict[str, StructType] = {}
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        footers = list(pool.map(lambda p: spark.read.parquet(p).schema, paths))
    for p, schema in zip(paths, footers):
        key = schema.json()
        groups.setdefault(key, []).append(p)
        schemas[key] = schema
    names: dict[str, str] = {}
    types: dict[str, DataType] = {}
    for schema in schemas.values():
        for f in schema.fields:
            k = f.name.lower()
            names.setdefault(k, f.name)
            types[k] = _wider(types[k], f.dataType) if k in types else f.dataType
    frames = []
    for key, files in groups.items():
        df = spark.read.schema(schemas[key]).parquet(*files)
        present = {c.lower(): c for c in df.columns}
        frames.append(
            df.select(
                *[
                    (F.col(present[k]) if k in present else F.lit(None)).cast(types[k]).alias(names[k])
                    for k in names
                ]
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def month_paths(root: str, service: str, months: list[str], suffix: str = ".parquet") -> list[str]:
    return [f"{root.rstrip('/')}/{service}_tripdata_{m}{suffix}" for m in months]


def scan_month_range(
    spark: SparkSession,
    root: str,
    services: dict[str, str],
    months: list[str],
    start: str,
    end: str,
    suffix: str = ".parquet",
) -> DataFrame:
    """Each service's monthly files for ``months``, missing files skipped, tagged and time-filtered.

    ``services`` maps a service name to its pickup-time column. Rows keep
    pickups in ``[start, end)``; the service is in ``taxi_type``.
    """
    frames = []
    for service, pickup in services.items():
        existing = [p for p in month_paths(root, service, months, suffix) if path_exists(spark, p)]
        if not existing:
            continue
        df = spark.read.parquet(*existing)
        lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
        frames.append(df.where((F.col(pickup) >= lo) & (F.col(pickup) < hi)).withColumn("taxi_type", F.lit(service)))
    if not frames:
        raise FileNotFoundError("no monthly file found for the interval")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def external_table(
    spark: SparkSession, name: str, location: str, fmt: str, schema: StructType, options: dict[str, str] | None = None
) -> DataFrame:
    """Declare a table over files in place (no copy); returns the table.

    For CSV the header row is skipped; fields beyond the declared columns are
    ignored.
    """
    opts = {"header": "true", "timestampNTZFormat": CSV_TIMESTAMP} if fmt == "csv" else {}
    opts.update(options or {})
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    opt_sql = ", ".join(f"'{k}' '{v}'" for k, v in opts.items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING {fmt} " + (f"OPTIONS ({opt_sql}) " if opts else "") + f"LOCATION '{location}'")
    return spark.table(name)


def load_seed(spark: SparkSession, path: str, schema: StructType | str, name: str | None = None) -> DataFrame:
    """A lookup file (CSV with a header, or Parquet) with declared types; saved as a catalog table when ``name`` is given."""
    reader = spark.read.schema(schema)
    df = reader.option("header", "true").option("mode", "FAILFAST").csv(path) if path.endswith(".csv") else reader.parquet(path)
    if name:
        df.write.mode("overwrite").saveAsTable(name)
        return spark.table(name)
    return df


def scan_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    split_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A database query result, read in ``partitions`` parallel ranges of ``split_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q").options(**(properties or {}))
    if split_column is not None:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()


def file_month(path_col: str = "_metadata.file_path"):
    """(year, month) written in a file path such as ``.../green_tripdata_2024-01.csv.gz/...``."""
    path = F.col(path_col)
    return (
        F.regexp_extract(path, r"(\d{4})-(\d{2})", 1).cast("int").alias("year"),
        F.regexp_extract(path, r"(\d{4})-(\d{2})", 2).cast("int").alias("month"),
    )
