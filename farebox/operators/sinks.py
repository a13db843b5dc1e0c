"""Writers: Parquet files and folders, sized outputs, partitioned and clustered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per output file; bounds file size when one partition value is very large.
MAX_RECORDS_PER_FILE = 5_000_000


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write Parquet; by default fail if the path exists, ``mode='overwrite'`` replaces it."""
    writer = df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_sized(df: DataFrame, path: str, files: int, mode: str = "errorifexists") -> None:
    """Write exactly ``files`` data files (fewer only if there are fewer rows).

    A round-robin repartition spreads rows evenly, whatever the key skew. One
    file is meant for small results such as reports.
    """
    df.repartition(files).write.mode(mode).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    mode: str = "errorifexists",
    sort_cols: list[str] | None = None,
) -> None:
    """Write a table partitioned by ``partition_col``.

    Rows are rebalanced on the partition column first: adaptive execution
    then merges small partition values into one task and splits a value
    holding a large share of the rows (a day with a third of all trips) over
    several tasks, so files stay near the advisory size either way.
    ``sort_cols`` clusters rows inside each file so Parquet min/max statistics
    can skip row groups (for example by vendor).
    """
    balanced = df.hint("rebalance", partition_col)
    if sort_cols:
        balanced = balanced.sortWithinPartitions(partition_col, *sort_cols)
    write_parquet(balanced, path, mode=mode, partition_by=[partition_col])


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines records, keeping NULL fields as ``null``."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 100_000, properties=None) -> None:
    """Recreate (``overwrite``) or append a database table, sending rows in batches."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", "false")
        .options(**(properties or {}))
        .mode(mode)
        .save()
    )


def write_connector(df: DataFrame, fmt: str, options: dict[str, str], mode: str = "overwrite") -> None:
    """Save through a named data source connector (for example a warehouse table)."""
    df.write.format(fmt).options(**options).mode(mode).save()


def materialize_table(df: DataFrame, table: str, schema: str | None = None, path: str | None = None) -> None:
    """Create or fully replace a catalog table, creating its schema if needed."""
    spark = df.sparkSession
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        table = f"{schema}.{table}"
    writer = df.write.mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model under a name without storing rows."""
    df.createOrReplaceTempView(name)
    return df
