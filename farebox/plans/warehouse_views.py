"""The warehouse models as Spark SQL over named views.

Teams that keep their models as SQL can run them this way: staged tables are
published as temporary views and each later model is one SQL statement over
the views before it. Catalyst inlines the views, so the plan is the same
lazy plan as the DataFrame models build (one deduplication shuffle, one
aggregate shuffle, broadcast lookups).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.sinks import materialize_view
from farebox.plans import warehouse as wh
from farebox.sources import tables


def _list(columns: list[str], changed: dict[str, str] | None = None) -> str:
    """A select list of the columns; ``changed`` gives the expressions of those that are computed."""
    changed = changed or {}
    return ", ".join(f"{changed[c]} AS {c}" if c in changed else c for c in columns)


def _field_text(column: str) -> str:
    text = f"CAST({column} AS STRING)"
    if column == "pickup_datetime":  # to the microsecond, whatever the session zone
        text = f"concat(substring({text}, 1, 19), '.', rpad(substring({text}, 21, 6), 6, '0'))"
    return f"coalesce(concat(length({text}), ':', {text}), 'N')"


def _with_zone(trips: str, role: str) -> str:
    """``trips`` with the borough and zone of the pickup or dropoff; trips without a known one are kept."""
    zones = f"SELECT location_id AS {role}_location_id, borough AS {role}_borough, zone AS {role}_zone FROM dim_zones"
    return f"(SELECT * FROM {trips} LEFT JOIN ({zones}) USING ({role}_location_id))"


UNIONED = f"""
SELECT {_list(wh.UNIONED_COLUMNS, {"service_type": "'Green'"})} FROM stg_green_tripdata
UNION ALL
SELECT {_list(wh.UNIONED_COLUMNS, {"trip_type": "1", "ehail_fee": "CAST(0 AS DECIMAL(18,3))", "service_type": "'Yellow'"})} FROM stg_yellow_tripdata
"""

# One trip for each key: the earliest dropoff, then the smallest of the other columns.
TIE_ORDER = ["dropoff_datetime", *[c for c in wh.UNIONED_COLUMNS if c not in {*wh.TRIP_KEY, "dropoff_datetime"}]]
CLEAN = f"""
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY {_list(wh.TRIP_KEY)} ORDER BY {", ".join(f"{c} NULLS LAST" for c in TIE_ORDER)}) AS place
  FROM int_trips_unioned
), coded AS (
  SELECT * EXCEPT (payment_type), coalesce(payment_type, 0) AS payment_type FROM placed WHERE place = 1
)
SELECT {_list(wh.CLEAN_COLUMNS, {
    "trip_id": f"md5(concat_ws('|', {', '.join(map(_field_text, wh.TRIP_KEY))}))",
    "payment_type_description": "coalesce(description, 'Unknown')",
})}
FROM coded LEFT JOIN payment_type_lookup USING (payment_type)
"""

MINUTE = "(datediff(to_date({0}), DATE'1970-01-01') * 1440L + hour({0}) * 60 + minute({0}))"
FACT = f"""
SELECT {_list(wh.FACT_COLUMNS, {"trip_duration_minutes": f"{MINUTE.format('dropoff_datetime')} - {MINUTE.format('pickup_datetime')}"})}
FROM {_with_zone(_with_zone("int_trips", "pickup"), "dropoff")}
"""

MONTHLY_REVENUE = f"""
WITH trips AS (
  SELECT * EXCEPT (pickup_zone), coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, trunc(to_date(pickup_datetime), 'MM') AS revenue_month
  FROM fct_trips
)
SELECT pickup_zone, revenue_month, service_type,
       {", ".join(f"CAST(sum({c}) AS DECIMAL(38,3)) AS {wh.revenue_column(c)}" for c in wh.MONEY_COLUMNS)},
       count(*) AS total_monthly_trips,
       {", ".join(f"CAST(sum({c}) AS DOUBLE) / nullif(count({c}), 0) AS avg_monthly_{c}" for c in ("passenger_count", "trip_distance"))}
FROM trips GROUP BY ALL
"""

MODELS = [
    ("int_trips_unioned", UNIONED),
    ("int_trips", CLEAN),
    ("fct_trips", FACT),
    ("fct_monthly_zone_revenue", MONTHLY_REVENUE),
]


def publish_sources(spark: SparkSession, root: str) -> None:
    """Publish the staged tables and lookups of a warehouse folder as views."""
    materialize_view(wh.stage_green(tables.green(spark, root)), "stg_green_tripdata")
    materialize_view(wh.stage_yellow(tables.yellow(spark, root)), "stg_yellow_tripdata")
    materialize_view(tables.payment_types(spark, root), "payment_type_lookup")
    materialize_view(wh.dim_zones(tables.zones(spark, root)), "dim_zones")


def build_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Run every SQL model in order, each published as a view for the next."""
    publish_sources(spark, root)
    built = {}
    for name, sql in MODELS:
        built[name] = materialize_view(spark.sql(sql), name)
    return built


def monthly_zone_revenue_sql(spark: SparkSession, root: str) -> DataFrame:
    """The monthly zone revenue mart built by the SQL models."""
    return build_views(spark, root)["fct_monthly_zone_revenue"]
