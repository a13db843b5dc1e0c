"""Reruns change nothing; untouched partitions keep their files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from farebox.operators import incremental as inc
from farebox.plans import interval, loads
from farebox.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _data_files(folder):
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_untouched_partitions_keep_their_files(spark):
    path = tempfile.mkdtemp(prefix="farebox-idem-") + "/t"
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    inc.create_partitioned(spark.createDataFrame([(f"k{i}", i, d) for i, d in enumerate(days)], "id string, v int, day date"), path, "day")
    before = _data_files(os.path.join(path, "day=2024-01-01"))
    inc.merge_upsert(spark, spark.createDataFrame([("k2", 99, days[2])], "id string, v int, day date"), path, ["id"], "day")
    assert _data_files(os.path.join(path, "day=2024-01-01")) == before
    assert _rows(spark.read.parquet(path).select("id", "v")) == [("k0", 0), ("k1", 1), ("k2", 99)]


def test_overlapping_backfills_add_nothing(spark, small_root):
    raw = tables.yellow(spark, small_root)
    once = tempfile.mkdtemp(prefix="farebox-idem-") + "/t"
    loads.backfill_months(spark, raw, once, "2023-03", "2023-08")
    twice = tempfile.mkdtemp(prefix="farebox-idem-") + "/t"
    loads.backfill_months(spark, raw, twice, "2023-03", "2023-05")
    loads.backfill_months(spark, raw, twice, "2023-03", "2023-08")
    loads.backfill_months(spark, raw, twice, "2023-04", "2023-08")
    assert _rows(spark.read.parquet(once)) == _rows(spark.read.parquet(twice))


def test_monthly_load_matches_backfill_and_rerun_adds_nothing(spark, small_root):
    base = tempfile.mkdtemp(prefix="farebox-idem-")
    raw = tables.yellow(spark, small_root)
    stamped = loads.stamp_rows(raw.where(loads.file_month().isin(loads.months_between("2023-03", "2023-05"))))
    for _ in range(2):
        for name in loads.monthly_files(raw.where(loads.file_month().isin(loads.months_between("2023-03", "2023-05")))):
            loads.load_trip_month(spark, stamped.where(F.col("filename") == name), f"{base}/staging", f"{base}/trips")
    backfilled = tempfile.mkdtemp(prefix="farebox-idem-") + "/t"
    loads.backfill_months(spark, raw, backfilled, "2023-03", "2023-05")
    assert _rows(spark.read.parquet(f"{base}/trips")) == _rows(spark.read.parquet(backfilled))


def test_interval_rerun_leaves_staging_and_report(spark, small_root):
    base = tempfile.mkdtemp(prefix="farebox-idem-")
    raw_by_type = {t: tables.read_table(spark, small_root, f"{t}_trips") for t in ("yellow", "green")}
    lookup = tables.payment_lookup(spark, small_root)
    args = ("2024-03-10 00:00:00", "2024-05-01 00:00:00", f"{base}/raw", f"{base}/staging", f"{base}/report")
    interval.run_interval(spark, raw_by_type, lookup, *args)
    staging, report = _rows(spark.read.parquet(f"{base}/staging")), _rows(spark.read.parquet(f"{base}/report"))
    raw_count = spark.read.parquet(f"{base}/raw").count()
    interval.run_interval(spark, raw_by_type, lookup, *args)
    assert _rows(spark.read.parquet(f"{base}/staging")) == staging
    assert _rows(spark.read.parquet(f"{base}/report")) == report
    assert spark.read.parquet(f"{base}/raw").count() == 2 * raw_count


def test_monthly_job_equals_backfill_of_all_months(spark, small_root):
    monthly = loads.monthly_trip_load_job(spark, small_root)
    raw = tables.yellow(spark, small_root)
    months = sorted({loads.FILE_MONTH.search(n).group(1) for n in loads.monthly_files(raw)})
    target = tempfile.mkdtemp(prefix="farebox-idem-") + "/t"
    loads.backfill_months(spark, raw, target, months[0], months[-1])
    assert _rows(monthly) == _rows(spark.read.parquet(target).select(*loads.LOADED_COLUMNS))
