"""Reference SQL of the demand reports."""

from farebox.plans.warehouse_sql import DIM_ZONES_SQL, FACT_TRIPS_SQL

ZONE_VEHICLE_BALANCE_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL}), z AS ({DIM_ZONES_SQL}),
moves AS (
  SELECT pickup_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour, 1 AS gone, 0 AS come FROM f
  UNION ALL SELECT dropoff_location_id, date_trunc('hour', dropoff_datetime), 0, 1 FROM f),
hourly AS (
  SELECT location_id, hour, CAST(sum(gone) AS BIGINT) AS departures, CAST(sum(come) AS BIGINT) AS arrivals
  FROM moves GROUP BY location_id, hour)
SELECT h.location_id, z.zone, h.hour, h.departures, h.arrivals,
       (SELECT CAST(sum(e.arrivals - e.departures) AS BIGINT) FROM hourly e
        WHERE e.location_id = h.location_id AND e.hour::DATE = h.hour::DATE AND e.hour <= h.hour) AS balance
FROM hourly h LEFT JOIN z ON h.location_id = z.location_id
"""
