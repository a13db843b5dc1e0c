"""Reference SQL (DuckDB dialect) for the trip questions and batch reports.

The raw tables are registered as views under their names. Parameters are the
defaults of the Spark functions.
"""

SHORT_TRIP_COUNT_SQL = """
SELECT COUNT(*) AS trips FROM green_trips
WHERE source_file = 'green_tripdata_2024-11.csv.gz'
  AND lpep_pickup_datetime >= TIMESTAMP '2024-11-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2024-12-01 00:00:00'
  AND trip_distance <= 1
"""

LONGEST_DISTANCE_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, trip_distance FROM green_trips
WHERE source_file = 'green_tripdata_2024-11.csv.gz' AND trip_distance < 100
ORDER BY trip_distance DESC, lpep_pickup_datetime ASC
LIMIT 1
"""

TOP_PICKUP_ZONE_DAY_SQL = """
SELECT z.zone, CAST(SUM(CAST(g.total_amount AS DECIMAL(38,10))) AS DOUBLE) AS total
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.locationid
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-11-18 00:00:00'
  AND g.lpep_pickup_datetime < TIMESTAMP '2024-11-19 00:00:00'
GROUP BY z.zone
ORDER BY total DESC NULLS LAST, z.zone ASC
LIMIT 1
"""

LARGEST_TIP_DROPOFF_SQL = """
SELECT d.zone AS dropoff_zone, g.tip_amount
FROM green_trips g
JOIN taxi_zones d ON g.DOLocationID = d.locationid
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-11-01 00:00:00'
  AND g.lpep_pickup_datetime < TIMESTAMP '2024-12-01 00:00:00'
  AND g.tip_amount IS NOT NULL
  AND g.PULocationID IN (SELECT locationid FROM taxi_zones WHERE zone = 'Northgate Crossing')
ORDER BY g.tip_amount DESC, dropoff_zone ASC
LIMIT 1
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT pickup_date, max_hours FROM (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         MAX(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600.0) AS max_hours
  FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-11.csv.gz'
  GROUP BY 1)
ORDER BY max_hours DESC NULLS LAST, pickup_date ASC
LIMIT 1
"""

LEAST_USED_ZONES_SQL = """
SELECT z.zone, CAST(COUNT(y.PULocationID) AS BIGINT) AS trip_count
FROM taxi_zones z
LEFT JOIN (SELECT PULocationID FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-11.csv.gz') y
  ON y.PULocationID = z.locationid
GROUP BY z.zone
ORDER BY trip_count ASC, z.zone ASC
"""

DAILY_TRIP_COUNT_SQL = """
SELECT COUNT(*) AS trips FROM yellow_trips
WHERE source_file = 'yellow_tripdata_2024-11.csv.gz' AND CAST(tpep_pickup_datetime AS DATE) = DATE '2024-11-15'
"""

LICENSE_TRIP_EXTRACT_SQL = """
SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID FROM hvfhv_trips
WHERE hvfhs_license_num = 'HV1101'
"""

BASE_CODE_LABELS_SQL = """
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(substr(dispatching_base_num, 2), '[0-9]{1,18}')
                 THEN CAST(substr(dispatching_base_num, 2) AS BIGINT) END AS n
  FROM hvfhv_trips)
SELECT CASE WHEN n IS NOT NULL THEN
         (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END) ||
         (CASE WHEN length(lower(hex(n))) < 3 THEN lpad(lower(hex(n)), 3, '0') ELSE lower(hex(n)) END)
       END AS base_id,
       CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(dropoff_datetime AS DATE) AS dropoff_date,
       PULocationID, DOLocationID
FROM b
"""

ZONE_PICKUP_COUNTS_SQL = """
SELECT z.locationid AS location_id, z.zone, CAST(COUNT(y.PULocationID) AS BIGINT) AS trip_count
FROM taxi_zones z LEFT JOIN yellow_trips y ON y.PULocationID = z.locationid
GROUP BY z.locationid, z.zone
"""

def _xsum(c: str) -> str:
    """Exact sum of a double column (decimal addition), as double."""
    return f"CAST(SUM(CAST({c} AS DECIMAL(38,10))) AS DOUBLE)"


_LOCATION_SUMS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge"]


def _service_trips(table: str, time_col: str, service: str) -> str:
    cols = ", ".join(_LOCATION_SUMS)
    return (
        f"SELECT PULocationID AS revenue_zone, {time_col} AS pickup_datetime, {cols}, "
        f"CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, '{service}' AS service_type FROM {table}"
    )


MONTHLY_LOCATION_REVENUE_SQL = f"""
WITH t AS ({_service_trips('green_trips', 'lpep_pickup_datetime', 'green')}
           UNION ALL {_service_trips('yellow_trips', 'tpep_pickup_datetime', 'yellow')})
SELECT revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       {', '.join(f"{_xsum(c)} AS revenue_monthly_{'fare' if c == 'fare_amount' else c}" for c in _LOCATION_SUMS)},
       {_xsum('passenger_count')} / COUNT(passenger_count) AS avg_monthly_passenger_count,
       {_xsum('trip_distance')} / COUNT(trip_distance) AS avg_monthly_trip_distance
FROM t GROUP BY 1, 2, 3
"""


def _hourly(table: str, time_col: str, service: str) -> str:
    return (
        f"SELECT '{service}' AS service_type, date_trunc('hour', {time_col}) AS hour, PULocationID AS zone, "
        f"{_xsum('total_amount')} AS amount, COUNT(*) AS number_records FROM {table} "
        f"WHERE {time_col} >= TIMESTAMP '2023-01-01 00:00:00' GROUP BY 1, 2, 3"
    )


HOURLY_ZONE_REVENUE_SQL = f"""
{_hourly('green_trips', 'lpep_pickup_datetime', 'green')}
UNION ALL
{_hourly('yellow_trips', 'tpep_pickup_datetime', 'yellow')}
"""

SERVICE_REVENUE_COMPARISON_SQL = f"""
WITH g AS ({_hourly('green_trips', 'lpep_pickup_datetime', 'green')}),
     y AS ({_hourly('yellow_trips', 'tpep_pickup_datetime', 'yellow')}),
     j AS (SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone_id,
                  g.amount AS green_amount, g.number_records AS green_number_records,
                  y.amount AS yellow_amount, y.number_records AS yellow_number_records
           FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT j.hour, j.zone_id, j.green_amount, j.green_number_records, j.yellow_amount, j.yellow_number_records,
       z.borough, z.zone, z.service_zone
FROM j JOIN taxi_zones z ON j.zone_id = z.locationid
"""
