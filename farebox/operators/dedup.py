"""Keep one row per key, chosen by an explicit order.

``keep_first`` is ``row_number() = 1`` over a window partitioned by the key.
Catalyst turns this into a window group limit that also runs before the
shuffle: every map task keeps only its best row per key, so a key holding a
large share of the rows (one busy zone, one repeated trip) sends one row per
task across the network, not all of them. Ties are broken by every remaining
column, which makes the choice independent of partitioning and input order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_key(name: str, direction: str) -> Column:
    col = F.col(name)
    return col.desc_nulls_last() if direction == "desc" else col.asc_nulls_last()


def keep_first(df: DataFrame, keys: list[str], order: list[tuple[str, str] | str]) -> DataFrame:
    """One row per ``keys`` (NULLs group together): the first by ``order``, then by all other columns.

    ``order`` items are column names (ascending) or ``(name, 'asc'|'desc')``;
    NULLs sort last in both directions.
    """
    order = [(o, "asc") if isinstance(o, str) else o for o in order]
    named = {name for name, _ in order}
    rest = [c for c in df.columns if c not in keys and c not in named]
    sort_keys = [_sort_key(n, d) for n, d in order] + [_sort_key(c, "asc") for c in rest]
    ranked = df.withColumn("__rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_keys)))
    return ranked.where(F.col("__rank") == 1).drop("__rank")
