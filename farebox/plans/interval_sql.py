"""Reference SQL (DuckDB dialect) for the interval pipeline and the date-range vendor query.

Parameters are the Spark functions' defaults: interval 2024-03-10 to
2024-05-01, yellow and green.
"""

_FILES = "('2024-03', '2024-04')"


def _ingest(table: str, pickup: str, dropoff: str, taxi_type: str, payment: str) -> str:
    return f"""
SELECT {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(fare_amount AS DOUBLE) AS fare_amount, {payment} AS payment_type, '{taxi_type}' AS taxi_type
FROM {table}
WHERE regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) IN {_FILES}
  AND {pickup} >= TIMESTAMP '2024-03-10 00:00:00' AND {pickup} < TIMESTAMP '2024-05-01 00:00:00'
"""


INTERVAL_TRIP_INGEST_SQL = (
    _ingest("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime", "yellow", "CAST(payment_type AS INTEGER)")
    + " UNION ALL "
    + _ingest("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime", "green", "CAST(ROUND(payment_type) AS INTEGER)")
)

INTERVAL_TRIP_STAGING_SQL = f"""
WITH i AS ({INTERVAL_TRIP_INGEST_SQL}),
l AS (SELECT i.*, p.payment_type_name FROM i LEFT JOIN payment_lookup p ON i.payment_type = p.payment_type_id),
r AS (SELECT *, row_number() OVER (
        PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
        ORDER BY taxi_type ASC NULLS LAST, payment_type_name ASC NULLS LAST) AS rn FROM l)
SELECT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount, taxi_type, payment_type_name
FROM r WHERE rn = 1
"""

DAILY_PAYMENT_REPORT_SQL = f"""
WITH s AS ({INTERVAL_TRIP_STAGING_SQL})
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name AS payment_type,
       COUNT(*) AS trip_count, CAST(SUM(CAST(fare_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_fare,
       CAST(SUM(CAST(fare_amount AS DECIMAL(38,10))) AS DOUBLE) / COUNT(fare_amount) AS avg_fare
FROM s GROUP BY 1, 2, 3
"""

STAGING_CUSTOM_CHECKS_SQL = f"""
WITH s AS ({INTERVAL_TRIP_STAGING_SQL}),
c AS (SELECT CASE WHEN COUNT(*) > 0 THEN 1 ELSE 0 END AS has_rows,
             COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS nulls FROM s)
SELECT 'row_count_greater_than_zero' AS check_name, CAST(has_rows AS BIGINT) AS value, CAST(1 AS BIGINT) AS expected,
       CASE WHEN has_rows = 1 THEN 'pass' ELSE 'fail' END AS status FROM c
UNION ALL
SELECT 'pickup_datetime_not_null', CAST(nulls AS BIGINT), CAST(0 AS BIGINT),
       CASE WHEN nulls = 0 THEN 'pass' ELSE 'fail' END FROM c
"""

VENDORS_IN_PERIOD_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
"""
