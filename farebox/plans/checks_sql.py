"""Reference SQL (DuckDB dialect) for the raw-table checks."""

from farebox.plans.warehouse_sql import DIM_ZONES_SQL, FACT_TRIPS_SQL

RAW_NOT_NULL_CHECK_SQL = """
WITH c AS (
  SELECT COUNT(*) FILTER (WHERE VendorID IS NULL) AS a,
         COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS b,
         COUNT(*) FILTER (WHERE passenger_count IS NULL) AS c,
         COUNT(*) FILTER (WHERE RatecodeID IS NULL) AS d
  FROM yellow_trips),
u AS (SELECT 'VendorID' AS column_name, a AS failures FROM c UNION ALL SELECT 'tpep_pickup_datetime', b FROM c
      UNION ALL SELECT 'passenger_count', c FROM c UNION ALL SELECT 'RatecodeID', d FROM c)
SELECT column_name, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM u
"""

ZONE_NAME_UNIQUE_CHECK_SQL = """
SELECT zone, COUNT(*) AS occurrences FROM taxi_zones WHERE zone IS NOT NULL GROUP BY zone HAVING COUNT(*) > 1
"""

RAW_TRIP_GRAIN_CHECK_SQL = """
SELECT VendorID, tpep_pickup_datetime, PULocationID, COUNT(*) AS occurrences
FROM yellow_trips GROUP BY ALL HAVING COUNT(*) > 1
"""

PAYMENT_ACCEPTED_VALUES_CHECK_SQL = """
SELECT 'yellow' AS service, CAST(payment_type AS INTEGER) AS payment_type, COUNT(*) AS rows FROM yellow_trips
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5) GROUP BY payment_type
UNION ALL
SELECT 'green', CAST(payment_type AS INTEGER), COUNT(*) FROM green_trips
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5) GROUP BY payment_type
"""


def _relationship(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"CAST(COUNT(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT locationid FROM taxi_zones)) AS BIGINT) AS failures "
        f"FROM {table}"
    )


ZONE_RELATIONSHIP_CHECK_SQL = (
    "SELECT table_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ("
    + " UNION ALL ".join(
        _relationship(t, c)
        for t, cols in [
            ("yellow_trips", ("PULocationID", "DOLocationID")),
            ("green_trips", ("PULocationID", "DOLocationID")),
            ("hvfhv_trips", ("PULocationID", "DOLocationID")),
            ("fhv_trips", ("PUlocationID", "DOlocationID")),
        ]
        for c in cols
    )
    + ")"
)

NON_NEGATIVE_CHECK_SQL = """
WITH c AS (
  SELECT COUNT(*) FILTER (WHERE fare_amount < 0) AS a, COUNT(*) FILTER (WHERE total_amount < 0) AS b,
         COUNT(*) FILTER (WHERE trip_distance <= 0) AS d
  FROM yellow_trips),
u AS (SELECT 'non_negative' AS check_name, 'fare_amount' AS column_name, a AS failures FROM c
      UNION ALL SELECT 'non_negative', 'total_amount', b FROM c
      UNION ALL SELECT 'positive', 'trip_distance', d FROM c)
SELECT check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM u
"""

SOURCE_FRESHNESS_CHECK_SQL = """
WITH l AS (
  SELECT 'yellow_trips' AS source, MAX(tpep_pickup_datetime) AS latest FROM yellow_trips
  UNION ALL SELECT 'green_trips', MAX(lpep_pickup_datetime) FROM green_trips),
a AS (SELECT source, latest,
             date_diff('microsecond', latest, TIMESTAMP '2025-01-02 12:00:00') / 3600000000.0 AS age_hours FROM l)
SELECT source, latest, age_hours,
       CASE WHEN age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

FACT_TRIPS_TESTS_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL}), z AS ({DIM_ZONES_SQL}),
u AS (
  SELECT 'unique' AS check_name, 'trip_id' AS column_name,
         (SELECT COUNT(*) FROM (SELECT trip_id FROM f WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING COUNT(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'trip_id', (SELECT COUNT(*) FROM f WHERE trip_id IS NULL)
  UNION ALL SELECT 'not_null', 'vendor_id', (SELECT COUNT(*) FROM f WHERE vendor_id IS NULL)
  UNION ALL SELECT 'not_null', 'service_type', (SELECT COUNT(*) FROM f WHERE service_type IS NULL)
  UNION ALL SELECT 'not_null', 'pickup_datetime', (SELECT COUNT(*) FROM f WHERE pickup_datetime IS NULL)
  UNION ALL SELECT 'not_null', 'total_amount', (SELECT COUNT(*) FROM f WHERE total_amount IS NULL)
  UNION ALL SELECT 'accepted_values', 'service_type',
         (SELECT COUNT(DISTINCT service_type) FROM f WHERE service_type IS NOT NULL AND service_type NOT IN ('Green', 'Yellow'))
  UNION ALL SELECT 'relationships', 'pickup_location_id',
         (SELECT COUNT(*) FROM f WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT location_id FROM z))
  UNION ALL SELECT 'relationships', 'dropoff_location_id',
         (SELECT COUNT(*) FROM f WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT location_id FROM z)))
SELECT check_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM u
"""
