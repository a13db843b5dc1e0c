"""Equi-joins of trip facts with lookups and with each other.

Adaptive execution broadcasts a lookup if it turns out small enough and
shuffles it otherwise. Facts are aggregated before they are joined where the
result allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup_default(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    label_col: str,
    out_label: str,
    null_key=0,
    default_label: str = "Unknown",
) -> DataFrame:
    """Replace a NULL key by ``null_key``, then label it from ``dim``.

    A code with no entry keeps its value and is labelled ``default_label``.
    """
    keyed = fact.withColumn(fact_key, F.coalesce(F.col(fact_key), F.lit(null_key).cast(fact.schema[fact_key].dataType)))
    labels = dim.select(F.col(dim_key).alias("__lookup_key"), F.col(label_col).alias(out_label))
    joined = keyed.join(labels, F.col(fact_key) == F.col("__lookup_key"), "left")
    return joined.drop("__lookup_key").withColumn(out_label, F.coalesce(F.col(out_label), F.lit(default_label)))


def join_dimension_roles(
    fact: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: dict[str, str],
    columns: list[str],
    how: str = "left",
) -> DataFrame:
    """Join one dimension once per role, prefixing its columns with the role.

    ``roles`` maps a role prefix (``pickup``) to the fact's key column
    (``pickup_location_id``); ``columns`` are the dimension columns to attach
    as ``<role>_<column>``.
    """
    small = dim.select(dim_key, *columns)
    out = fact
    for role, fact_key in roles.items():
        alias_key = f"__{role}_{dim_key}"
        side = small.select(F.col(dim_key).alias(alias_key), *[F.col(c).alias(f"{role}_{c}") for c in columns])
        out = out.join(side, out[fact_key] == side[alias_key], how).drop(alias_key)
    return out


def join_count_with_zeros(dim: DataFrame, fact: DataFrame, dim_key: str, fact_key: str, out: str = "trip_count") -> DataFrame:
    """Count fact rows per dimension row, with 0 for rows without facts.

    The fact is aggregated first (a partial aggregate per task), so only one
    row per key crosses the shuffle before the join.
    """
    counts = fact.groupBy(F.col(fact_key).alias("__key")).agg(F.count(F.lit(1)).alias(out))
    joined = dim.join(counts, dim[dim_key] == counts["__key"], "left").drop("__key")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("bigint")))
