"""Keeping partitioned Parquet tables current: merges, reloads and appends.

Parquet tables do not support ``MERGE``, ``UPDATE`` or ``DELETE``. Every
change here is expressed as "the new contents of the partitions it touches":

1. work out which partition values the change touches (a short list: one
   value per day or per file);
2. compute those partitions' new rows with joins (anti-join the batch keys
   out of the old rows, union the batch) and stage them in the checkpoint
   folder, which also cuts the lineage back to the table being rewritten;
3. overwrite exactly those partitions with dynamic partition overwrite;
   untouched partitions keep their files;
4. empty the touched partitions that have no rows left, through a static
   ``INSERT OVERWRITE ... PARTITION`` of no rows.

This assumes a single writer per table and is not atomic across partitions.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from farebox.operators.sinks import write_partitioned
from farebox.session import scratch_path


# ---------------------------------------------------------------------------
# Table helpers


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    """The table at ``path``, or None if it does not exist yet; ``merge_schema`` reads the columns of all its files."""
    if not table_exists(spark, path):
        return None
    try:
        return spark.read.option("mergeSchema", merge_schema).parquet(path)
    except AnalysisException:
        return None


def remove_own_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this run created under the checkpoint root."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP'{value.isoformat(sep=' ')}'"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl(df: DataFrame, exclude: str | None = None) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != exclude)


def empty_partitions(spark: SparkSession, path: str, partition_col: str, values: list) -> None:
    """Remove the rows of the given partitions, through Spark's partition overwrite.

    The table is registered for the statement only (an external table over
    ``path``; dropping the registration leaves the files).
    """
    if not values:
        return
    current = spark.read.parquet(path)
    name = f"farebox_partitions_{uuid.uuid4().hex[:12]}"
    pcol = current.schema[partition_col]
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(current, partition_col)}, `{partition_col}` {pcol.dataType.simpleString()}) "
        f"USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
    )
    try:
        nulls = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in current.schema.fields if f.name != partition_col
        )
        for value in values:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = {_sql_literal(value)}) SELECT {nulls} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _distinct_values(df: DataFrame, col: str) -> list:
    """Distinct partition values: one per day or file, small by construction."""
    return [r[0] for r in df.select(col).distinct().collect()]


def in_partitions(col: str, values: list) -> Column:
    """Whether a row lies in one of the partitions; None stands for the NULL partition."""
    known = F.coalesce(F.col(col).isin([v for v in values if v is not None]), F.lit(False))
    return known | F.col(col).isNull() if None in values else known


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    partition_col: str,
    touched: list,
    new_rows: DataFrame,
    label: str = "rewrite",
) -> None:
    """Replace the contents of the ``touched`` partitions with ``new_rows``.

    ``new_rows`` must only hold rows of touched partitions. They are staged in
    the checkpoint folder first, then written with dynamic partition
    overwrite; touched partitions that end up without rows are emptied.
    """
    if not touched:
        return
    stage = scratch_path(spark, label)
    new_rows.write.parquet(stage)
    overwrite_partitions(spark, path, partition_col, touched, spark.read.schema(new_rows.schema).parquet(stage))
    remove_own_scratch(spark, stage)


def overwrite_partitions(
    spark: SparkSession, path: str, partition_col: str, touched: list, staged: DataFrame, none_emptied: bool = False
) -> None:
    """``rewrite_partitions`` for rows that are stored elsewhere already and so need no staging.

    ``none_emptied`` states that ``staged`` has rows of every touched partition,
    so it isn't read to find those left without any.
    """
    present = set(touched if none_emptied else _distinct_values(staged, partition_col))
    if present:
        (
            staged.hint("rebalance", partition_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
    empty_partitions(spark, path, partition_col, [v for v in touched if v not in present])


def stage_batch(spark: SparkSession, batch: DataFrame, partition_col: str, label: str) -> tuple[DataFrame, str, list]:
    """Write a batch once to the checkpoint folder and read it back.

    Merges read their batch several times (its partitions, its keys, its
    rows); staging computes it once and cuts its lineage. Returns the staged
    rows, the staging path (removed by the caller when done) and the batch's
    partition values.
    """
    path = scratch_path(spark, label)
    batch.write.parquet(path)
    staged = spark.read.schema(batch.schema).parquet(path)
    return staged, path, _distinct_values(staged, partition_col)


# ---------------------------------------------------------------------------
# Write operators


def create_partitioned(df: DataFrame, path: str, partition_col: str, mode: str = "errorifexists") -> None:
    """Write a new table partitioned by ``partition_col`` (rebalanced, see ``write_partitioned``)."""
    write_partitioned(df, path, partition_col, mode=mode)


def merge_insert_only(
    spark: SparkSession, source: DataFrame, path: str, key: str | list[str], partition_col: str | None = None, buckets: int | None = None
) -> None:
    """Insert the source rows whose key is not yet in the table; never update.

    Rows of one batch sharing a new key all go in (the batch is not
    deduplicated). The first run creates the table.

    Two layouts spare a load from shuffling all stored keys. A table partitioned
    by ``partition_col``, which must be a function of the key, is compared only
    in the source's partitions. With ``buckets`` the table is stored in so many
    buckets by key: the source is dealt into the same ones and meets the stored
    keys there. Their number is fixed for the life of a table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if partition_col:
        target = read_table(spark, path)
        if target is not None:
            same_days = target.where(in_partitions(partition_col, _distinct_values(source, partition_col)))
            source = source.join(same_days.select(*keys), keys, "left_anti")
        write_partitioned(source, path, partition_col, mode="append")
        return
    if not buckets:
        target = read_table(spark, path)
        fresh = source if target is None else source.join(target.select(*keys), keys, "left_anti")
        fresh.write.mode("append").parquet(path)
        return
    table = f"farebox_buckets_{hashlib.md5(path.encode()).hexdigest()}"
    clustered = ", ".join(f"`{k}`" for k in keys)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(source)}) USING parquet "
        f"CLUSTERED BY ({clustered}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    stored = spark.table(table)
    fresh = source.repartition(buckets, *keys).join(stored.select(*keys), keys, "left_anti")
    fresh.select(*stored.columns).write.insertInto(table)


def _append(rows: DataFrame, path: str, partition_col: str | None) -> None:
    if partition_col:
        write_partitioned(rows, path, partition_col, mode="append")
    else:
        rows.write.mode("append").parquet(path)


def merge_upsert(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: list[str],
    partition_col: str,
    partition_follows_key: bool = False,
) -> None:
    """Replace target rows whose key is in the batch and insert the rest.

    Touched partitions are those the batch writes to plus those holding a
    batch key today (a key that moves to another day leaves its old day); only
    they are rewritten, and any left empty are removed. Rerunning the same
    batch changes nothing. Columns that only the batch has are added to the
    table: rows written before read NULL there (read it with ``mergeSchema``).

    ``partition_follows_key`` states that the partition value is a function
    of the key (a window's day, a trip's pickup day), so no key can sit in
    another partition: only the batch's partitions are read and rewritten,
    without scanning the rest of the table for moved keys.
    """
    target = read_table(spark, path, merge_schema=True)
    if target is None:
        create_partitioned(source, path, partition_col)
        return
    staged, stage_path, batch_parts = stage_batch(spark, source, partition_col, "upsert_batch")
    batch_keys = staged.select(*[F.col(k).alias(f"__key_{k}") for k in keys]).distinct()
    touched = list(batch_parts)
    if not partition_follows_key:
        moved = _null_safe(target, batch_keys, keys, "left_semi").select(partition_col).distinct()
        touched += [v for v in _distinct_values(moved, partition_col) if v not in set(batch_parts)]
    in_touched = target.where(in_partitions(partition_col, touched))
    kept = _null_safe(in_touched, batch_keys, keys, "left_anti")
    new_rows = kept.unionByName(staged, allowMissingColumns=True)
    rewrite_partitions(spark, path, partition_col, touched, new_rows, label="upsert")
    remove_own_scratch(spark, stage_path)


def merge_totals(
    spark: SparkSession, source: DataFrame, path: str, keys: list[str], totals: dict[str, str], partition_col: str, batch: str
) -> None:
    """Fold a batch's partial totals into the table's rows with the same keys.

    ``totals`` gives each measure's aggregate (``sum``, ``min`` or ``max``).
    ``partition_col`` must be a function of the keys. Every partition records
    the last ``batch`` folded into it in the column ``applied``, written together
    with the totals, so a batch that is replayed after a failure counts once.
    """
    source = source.select(*dict.fromkeys([*keys, *totals, partition_col])).withColumn("applied", F.lit(batch))
    target = read_table(spark, path)
    if target is None:
        write_partitioned(source, path, partition_col, mode="append")
        return
    staged, stage_path, touched = stage_batch(spark, source, partition_col, "totals_batch")
    stored = target.where(in_partitions(partition_col, touched))
    done = set(_distinct_values(stored.where(F.col("applied") == batch), partition_col))
    left = [v for v in touched if v not in done]
    if left:
        both = stored.unionByName(staged).where(in_partitions(partition_col, left))
        measures = [F.expr(f"{how}(`{name}`)").cast(source.schema[name].dataType).alias(name) for name, how in totals.items()]
        merged = both.groupBy(*dict.fromkeys([*keys, partition_col])).agg(*measures, F.lit(batch).alias("applied"))
        rewrite_partitions(spark, path, partition_col, left, merged.select(*source.columns), label="totals")
    remove_own_scratch(spark, stage_path)


def _null_safe(rows: DataFrame, batch_keys: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``keys`` where NULL matches NULL (keys prefixed ``__key_`` on the right)."""
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(batch_keys[f"__key_{k}"])
        cond = c if cond is None else cond & c
    return rows.join(batch_keys, cond, how)


def delete_insert(spark: SparkSession, source: DataFrame, path: str, key: str, partition_col: str) -> None:
    """Delete every target row whose key occurs in the batch, then insert the batch.

    Many rows may share a key. When the table is partitioned by the key, only
    the batch's partitions are rewritten.
    """
    target = read_table(spark, path)
    if target is None:
        create_partitioned(source, path, partition_col)
        return
    staged, stage_path, batch_parts = stage_batch(spark, source, partition_col, "delete_insert_batch")
    if key == partition_col:
        touched = list(batch_parts)
        new_rows = staged.select(*target.columns)
    else:
        batch_keys = staged.select(key).distinct()
        moved = target.join(batch_keys, [key], "left_semi").select(partition_col).distinct()
        touched = list(batch_parts) + [v for v in _distinct_values(moved, partition_col) if v not in set(batch_parts)]
        kept = target.where(in_partitions(partition_col, touched)).join(batch_keys, [key], "left_anti")
        new_rows = kept.unionByName(staged.select(*target.columns))
    rewrite_partitions(spark, path, partition_col, touched, new_rows, label="delete_insert")
    remove_own_scratch(spark, stage_path)


def replace_time_interval(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    time_col: str,
    start: str,
    end: str,
    partition_col: str,
) -> None:
    """Delete the target rows with ``start <= time_col < end`` and insert the source rows.

    The source must hold rows of the interval only. Partitions overlapping the
    interval, or receiving source rows, are rewritten; rows outside the
    interval stay.
    """
    dtype = source.schema[time_col].dataType
    lo, hi = F.lit(start).cast(dtype), F.lit(end).cast(dtype)
    in_interval = (F.col(time_col) >= lo) & (F.col(time_col) < hi)
    target = read_table(spark, path)
    if target is None:
        create_partitioned(source, path, partition_col)
        return
    staged, stage_path, batch_parts = stage_batch(spark, source, partition_col, "replace_interval_batch")
    old_parts = _distinct_values(target.where(in_interval).select(partition_col).distinct(), partition_col)
    touched = list(batch_parts) + [v for v in old_parts if v not in set(batch_parts)]
    kept = target.where(in_partitions(partition_col, touched) & ~F.coalesce(in_interval, F.lit(False)))
    new_rows = kept.unionByName(staged.select(*target.columns))
    rewrite_partitions(spark, path, partition_col, touched, new_rows, label="replace_interval")
    remove_own_scratch(spark, stage_path)


def high_water_mark(spark: SparkSession, path: str, time_col: str):
    """The largest ``time_col`` in the table as text, or None for an absent or empty table.

    Text keeps the wall-clock time whatever the zone of the host.
    """
    target = read_table(spark, path)
    if target is None:
        return None
    return target.agg(F.max(time_col).cast("string")).first()[0]


def load_after_high_water(
    spark: SparkSession, source: DataFrame, path: str, time_col: str, partition_col: str | None = None
) -> DataFrame:
    """Append source rows strictly newer than the table's latest ``time_col``.

    An absent or empty table loads everything. Rows at or before the mark are
    never loaded, even if new. Returns the appended rows.
    """
    mark = high_water_mark(spark, path, time_col)
    fresh = source if mark is None else source.where(F.col(time_col) > F.lit(mark).cast(source.schema[time_col].dataType))
    _append(fresh, path, partition_col)
    return fresh


def append_new_columns(spark: SparkSession, source: DataFrame, table: str) -> None:
    """Append rows by column name, first adding the source's new columns to the table.

    Older rows read NULL in the added columns; table columns missing from the
    source are written as NULL. No column is dropped or retyped.
    """
    current = spark.table(table)
    existing = {c.lower() for c in current.columns}
    added = [f for f in source.schema.fields if f.name.lower() not in existing]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    current = spark.table(table)
    by_name = {c.lower(): c for c in source.columns}
    aligned = source.select(
        *[
            (F.col(by_name[f.name.lower()]) if f.name.lower() in by_name else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in current.schema.fields
        ]
    )
    aligned.write.mode("append").saveAsTable(table)


def reload_staging(spark: SparkSession, df: DataFrame, table: str, path: str) -> None:
    """Create the staging table if absent, then truncate and bulk-load it."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet LOCATION '{path}'")
    df.write.insertInto(table, overwrite=True)
