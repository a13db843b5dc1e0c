"""General operators on small rows built in the tests."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from farebox.functions import time as time_fns
from farebox.operators import transforms as t
from farebox.sources import files


def test_project_with_default(spark):
    # Product records made up for the test: brand present, explicit null, absent.
    df = spark.createDataFrame([('{"brand":"Acme ","price":1}',), ('{"brand":null}',), ('{"price":2}',)], "j string")
    got = [r[0] for r in df.select(*t.project_with_default("j", ["brand"])).collect()]
    assert got == ["Acme ", None, "N/A"]


def test_filter_dates_is_inclusive(spark):
    rows = [(dt.datetime(2024, 3, 1, 0, 0),), (dt.datetime(2024, 3, 15, 23, 59, 59),), (dt.datetime(2024, 3, 16),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert t.filter_dates(df, "t", "2024-03-01", "2024-03-15").count() == 2


def test_unions(spark):
    y = spark.createDataFrame([(1, 2.0)], "a int, b double")
    g = spark.createDataFrame([(3, 4.0, 5)], "a int, b double, c int")
    aligned = t.union_aligned([g, y], fill={"c": (1, "int")})
    assert sorted(tuple(r) for r in aligned.collect()) == [(1, 2.0, 1), (3, 4.0, 5)]
    common = t.union_common_columns({"green": g, "yellow": y})
    assert common.columns == ["a", "b", "service_type"]
    assert sorted(tuple(r) for r in common.collect()) == [(1, 2.0, "yellow"), (3, 4.0, "green")]


def test_top_k_groups_and_share(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 5.0), ("a", 6.0), ("c", None)], "k string, v double")
    assert [tuple(r) for r in t.top_k_groups(df, ["k"], F.sum("v"), 2).collect()] == [("a", 7.0), ("b", 5.0)]
    assert df.agg(t.conditional_share(F.col("v") > 2)).first()[0] == 50.0


def test_python_table_function(spark):
    params = spark.createDataFrame([("yellow", 2), ("green", 1)], "service string, n int")

    def rows(service, n):
        return pd.DataFrame({"service": [service] * n, "i": list(range(n))})

    out = t.python_table_function(params, rows, "service string, i long")
    assert sorted(tuple(r) for r in out.collect()) == [("green", 0), ("yellow", 0), ("yellow", 1)]


def test_scan_json_records(spark, tmp_path):
    # A made-up product document with its records under a field.
    (tmp_path / "doc.json").write_text('{"products": [{"id": 1, "brand": "A"}, {"id": 2}], "total": 2}')
    rows = files.scan_json_records(spark, str(tmp_path / "doc.json"), field="products").collect()
    assert sorted((r.id, r.brand) for r in rows) == [(1, "A"), (2, None)]
    (tmp_path / "top.json").write_text('[{"id": 3}, {"id": 4}]')
    assert sorted(r.id for r in files.scan_json_records(spark, str(tmp_path / "top.json")).collect()) == [3, 4]


def test_sql_over_views_and_date_parts(spark):
    trips = spark.createDataFrame([(dt.datetime(2024, 2, 3, 4, 5), 1.5), (dt.datetime(2024, 2, 9), 2.5)], "t timestamp_ntz, x double")
    with_parts = trips.select("x", *time_fns.date_parts("t"))
    out = t.sql_over_views(spark, {"trips": with_parts}, "SELECT year_month, sum(x) AS s FROM trips WHERE x > :lo GROUP BY year_month", {"lo": 1.0})
    assert [tuple(r) for r in out.collect()] == [("2024-02", 4.0)]


def test_assemble_context(spark):
    from farebox.operators.retrieval import assemble_context

    ranked = spark.createDataFrame([(1, 2, 10), (1, 1, 11), (2, 1, 10)], "question_id bigint, rank int, match_id bigint")
    docs = spark.createDataFrame([(10, "ten"), (11, "eleven")], "doc_id bigint, text string")
    got = {r.question_id: r.context for r in assemble_context(ranked, docs, sep=" | ").collect()}
    assert got == {1: "eleven | ten", 2: "ten"}


def test_scan_month_range_skips_missing_months(spark, tmp_path):
    root = str(tmp_path)
    jan = [(dt.datetime(2024, 1, 5), 1), (dt.datetime(2024, 1, 20), 2)]
    feb = [(dt.datetime(2024, 2, 10), 3), (dt.datetime(2024, 2, 16), 4)]
    for month, rows in (("2024-01", jan), ("2024-02", feb)):
        spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, v int").write.parquet(f"{root}/yellow_tripdata_{month}.parquet")
    got = files.scan_month_range(
        spark, root, {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"},
        ["2024-01", "2024-02", "2024-03"], "2024-01-10 00:00:00", "2024-02-15 00:00:00",
    )
    assert sorted((r.v, r.taxi_type) for r in got.collect()) == [(2, "yellow"), (3, "yellow")]
