"""Parquet files whose columns and types change from month to month."""

import pytest
from pyspark.errors import PySparkException

from farebox.session import scratch_path
from farebox.sources import files


def write_months(spark, columns):
    """One file per month with one row; returns the paths."""
    folder = scratch_path(spark, "months")
    paths = [f"{folder}/{month:02d}" for month in range(len(columns))]
    for month, (path, select) in enumerate(zip(paths, columns)):
        spark.range(month, month + 1).selectExpr(*select).coalesce(1).write.parquet(path)
    return paths


def test_types_that_change_back_and_forth(spark):
    whole, fraction = ["id", "cast(id as int) zone"], ["id", "id + 0.5D as ZONE", "'x' note"]
    paths = write_months(spark, [whole, whole, whole, fraction, fraction, whole, ["id"], fraction])
    merged = files.scan_parquet_by_name(spark, paths)
    assert merged.dtypes == [("id", "bigint"), ("zone", "double"), ("note", "string")]
    assert sorted(map(tuple, merged.collect())) == [
        (0, 0.0, None), (1, 1.0, None), (2, 2.0, None), (3, 3.5, "x"), (4, 4.5, "x"), (5, 5.0, None), (6, None, None), (7, 7.5, "x"),
    ]


def test_text_and_numbers_do_not_merge(spark):
    with pytest.raises(TypeError):
        files.scan_parquet_by_name(spark, write_months(spark, [["id"], ["string(id) id"]]))


def test_missing_file_is_an_error(spark):
    with pytest.raises(PySparkException):
        files.scan_parquet_by_name(spark, [scratch_path(spark, "nowhere")])
