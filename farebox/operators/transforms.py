"""General row and column operators shared by the jobs.

Projections, time-range filters, unions of services with different columns,
top-k, shares, and user Python run per row of a parameter table. Each is a
composition of DataFrame operations, so Catalyst still pushes filters into
scans and prunes columns through them.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.time import ntz_literal


def project_with_default(json_text: str | Column, columns: list[str], default: str = "N/A") -> list[Column]:
    """Chosen keys of a JSON object text: a missing key gives ``default``, an explicit null stays NULL."""
    text = F.col(json_text) if isinstance(json_text, str) else json_text
    keys = F.json_object_keys(text)
    return [F.when(F.array_contains(keys, c), F.get_json_object(text, f"$.{c}")).otherwise(F.lit(default)).alias(c) for c in columns]


def filter_time_range(df: DataFrame, col: str, start: str, end: str | None = None) -> DataFrame:
    """Rows with ``start <= col < end`` (no upper bound when ``end`` is None)."""
    cond = F.col(col) >= ntz_literal(start)
    if end is not None:
        cond = cond & (F.col(col) < ntz_literal(end))
    return df.where(cond)


def filter_dates(df: DataFrame, col: str, first: str, last: str | None = None) -> DataFrame:
    """Rows whose timestamp falls on ``first`` .. ``last`` (inclusive calendar dates)."""
    last_day = datetime.date.fromisoformat(last or first)
    return filter_time_range(df, col, f"{first} 00:00:00", f"{last_day + datetime.timedelta(days=1)} 00:00:00")


def union_aligned(frames: list[DataFrame], fill: dict[str, tuple[object, str]] | None = None) -> DataFrame:
    """``UNION ALL`` by name on the widest column set; missing columns take ``fill`` or NULL."""
    fill = fill or {}
    columns: list[str] = []
    types: dict[str, object] = {}
    for f in frames:
        for field in f.schema.fields:
            if field.name not in types:
                columns.append(field.name)
                types[field.name] = field.dataType
    aligned = []
    for f in frames:
        cols = []
        for c in columns:
            if c in f.columns:
                cols.append(F.col(c))
            elif c in fill:
                cols.append(F.lit(fill[c][0]).cast(fill[c][1]).alias(c))
            else:
                cols.append(F.lit(None).cast(types[c]).alias(c))
        aligned.append(f.select(*cols))
    out = aligned[0]
    for f in aligned[1:]:
        out = out.unionByName(f)
    return out


def union_common_columns(frames: dict[str, DataFrame], tag: str = "service_type") -> DataFrame:
    """``UNION ALL`` on the columns every frame has, in the first frame's order, tagged by its key."""
    names = list(frames)
    common = [c for c in frames[names[0]].columns if all(c in frames[n].columns for n in names[1:])]
    parts = [frames[n].select(*common, F.lit(n).alias(tag)) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_k_rows(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (a distributed take-ordered)."""
    return df.orderBy(*order).limit(k)


def top_k_groups(df: DataFrame, keys: list[str], measure: Column, k: int, name: str = "total") -> DataFrame:
    """Aggregate ``measure`` per group, then keep the ``k`` largest groups (ties by key)."""
    grouped = df.groupBy(*keys).agg(measure.alias(name))
    return top_k_rows(grouped, [F.col(name).desc_nulls_last(), *[F.col(c).asc() for c in keys]], k)


def conditional_share(predicate: Column) -> Column:
    """Percentage (0 to 100) of rows where ``predicate`` holds; NULL counts as no."""
    return F.avg(F.when(predicate, F.lit(100.0)).otherwise(F.lit(0.0)))


def python_table_function(params: DataFrame, fn: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """Run user Python once per parameter row, on the executors, returning its rows.

    ``fn`` receives the row's fields as keyword arguments and returns a pandas
    DataFrame matching ``schema``. Parameter rows are spread over tasks.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for record in batch.to_dict("records"):
                yield fn(**record)

    return params.mapInPandas(run, schema)


def sql_over_views(spark, frames: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Name DataFrames as temporary views and query them with Spark SQL (CTEs allowed).

    ``args`` are bound as named parameters (``:name``) rather than pasted into
    the text.
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args) if args else spark.sql(sql)
