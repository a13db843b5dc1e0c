"""Reference SQL (DuckDB dialect) for the warehouse models.

Each constant states a model's result over the raw tables registered as views
under their names (``green_trips``, ``yellow_trips``, ``payment_types``,
``taxi_zones``, ``fhv_trips``). The tests run them in DuckDB and compare with
the Spark models row for row.
"""

MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount"]


def _money(c: str) -> str:
    return f"CAST(ROUND({c}, 3) AS DECIMAL(18,3)) AS {c}"


STAGE_GREEN_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id,
       CAST(ROUND(RatecodeID) AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(ROUND(passenger_count) AS INTEGER) AS passenger_count,
       {_money('trip_distance')},
       CAST(ROUND(trip_type) AS INTEGER) AS trip_type,
       {', '.join(_money(c) for c in MONEY)},
       CAST(ROUND(payment_type) AS INTEGER) AS payment_type
FROM green_trips
WHERE VendorID IS NOT NULL
"""

STAGE_YELLOW_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id,
       CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS INTEGER) AS passenger_count,
       {_money('trip_distance')},
       {', '.join(_money(c) for c in MONEY if c != 'ehail_fee')},
       CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_trips
WHERE VendorID IS NOT NULL
"""

STAGE_FHV_SQL = """
SELECT dispatching_base_num,
       Affiliated_base_number AS affiliated_base_number,
       pickup_datetime,
       dropOff_datetime AS dropoff_datetime,
       CAST(ROUND(PUlocationID) AS INTEGER) AS pickup_location_id,
       CAST(ROUND(DOlocationID) AS INTEGER) AS dropoff_location_id,
       CAST(SR_Flag AS VARCHAR) AS sr_flag
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
"""

_UNIONED_COLS = (
    "vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime, "
    "store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, service_type"
)

TRIPS_UNIONED_SQL = f"""
WITH g AS ({STAGE_GREEN_SQL}), y AS ({STAGE_YELLOW_SQL})
SELECT {_UNIONED_COLS} FROM (SELECT *, 'Green' AS service_type FROM g)
UNION ALL
SELECT {_UNIONED_COLS} FROM (
  SELECT *, CAST(1 AS INTEGER) AS trip_type, CAST(0 AS DECIMAL(18,3)) AS ehail_fee, 'Yellow' AS service_type FROM y)
"""


def _token(expr: str) -> str:
    return f"coalesce(CAST(length({expr}) AS VARCHAR) || ':' || {expr}, 'N')"


_TRIP_ID = (
    "md5(concat_ws('|', "
    + ", ".join(
        [
            _token("CAST(vendor_id AS VARCHAR)"),
            _token("strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f')"),
            _token("CAST(pickup_location_id AS VARCHAR)"),
            _token("service_type"),
        ]
    )
    + "))"
)

_TIE_ORDER = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in [
        "dropoff_datetime",
        "rate_code_id",
        "dropoff_location_id",
        "store_and_fwd_flag",
        "passenger_count",
        "trip_distance",
        "trip_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
    ]
)

TRIPS_CLEAN_SQL = f"""
WITH u AS ({TRIPS_UNIONED_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type ORDER BY {_TIE_ORDER}) AS rn
  FROM u),
kept AS (SELECT * EXCLUDE (rn, payment_type), coalesce(payment_type, 0) AS payment_type FROM ranked WHERE rn = 1)
SELECT {_TRIP_ID} AS trip_id, vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id,
       pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       kept.payment_type, coalesce(p.description, 'Unknown') AS payment_type_description
FROM kept LEFT JOIN payment_types p ON kept.payment_type = p.payment_type
"""

DIM_ZONES_SQL = """
SELECT CAST(locationid AS INTEGER) AS location_id, borough, zone, service_zone FROM taxi_zones
"""

FACT_TRIPS_SQL = f"""
WITH c AS ({TRIPS_CLEAN_SQL}), z AS ({DIM_ZONES_SQL})
SELECT c.trip_id, c.vendor_id, c.service_type, c.rate_code_id,
       c.pickup_location_id, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       c.dropoff_location_id, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       c.pickup_datetime, c.dropoff_datetime, c.store_and_fwd_flag, c.passenger_count, c.trip_distance, c.trip_type,
       CAST(date_diff('minute', date_trunc('minute', c.pickup_datetime), date_trunc('minute', c.dropoff_datetime)) AS BIGINT)
         AS trip_duration_minutes,
       c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee, c.improvement_surcharge,
       c.total_amount, c.payment_type, c.payment_type_description
FROM c
LEFT JOIN z pz ON c.pickup_location_id = pz.location_id
LEFT JOIN z dz ON c.dropoff_location_id = dz.location_id
"""

DIM_VENDORS_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL})
SELECT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM f)
"""

_MART_SUMS = ",\n       ".join(
    f"CAST(SUM({c}) AS DECIMAL(38,3)) AS revenue_monthly_{'fare' if c == 'fare_amount' else c}" for c in MONEY
)

MONTHLY_ZONE_REVENUE_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL})
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       {_MART_SUMS},
       COUNT(*) AS total_monthly_trips,
       CAST(SUM(passenger_count) AS DOUBLE) / COUNT(passenger_count) AS avg_monthly_passenger_count,
       CAST(SUM(trip_distance) AS DOUBLE) / COUNT(trip_distance) AS avg_monthly_trip_distance
FROM f
GROUP BY 1, 2, 3
"""

MART_ROW_COUNT_SQL = f"""
SELECT COUNT(*) AS row_count FROM ({MONTHLY_ZONE_REVENUE_SQL})
"""

FHV_STAGED_COUNT_SQL = f"""
SELECT COUNT(*) AS trips FROM ({STAGE_FHV_SQL})
"""

BEST_REVENUE_ZONE_SQL = f"""
WITH m AS ({MONTHLY_ZONE_REVENUE_SQL})
SELECT pickup_zone, CAST(SUM(revenue_monthly_total_amount) AS DECIMAL(38,3)) AS total_revenue
FROM m WHERE service_type = 'Green' AND revenue_month >= DATE '2024-01-01' AND revenue_month < DATE '2025-01-01'
GROUP BY pickup_zone
ORDER BY total_revenue DESC NULLS LAST, pickup_zone ASC
LIMIT 1
"""

SERVICE_MONTH_TRIPS_SQL = f"""
WITH m AS ({MONTHLY_ZONE_REVENUE_SQL})
SELECT CAST(coalesce(SUM(total_monthly_trips), 0) AS BIGINT) AS trips
FROM m WHERE service_type = 'Green' AND revenue_month = DATE '2024-10-01'
"""

_CLOSED_SQL = MONTHLY_ZONE_REVENUE_SQL
for _table, _pickup in (("green_trips", "lpep_pickup_datetime"), ("yellow_trips", "tpep_pickup_datetime")):
    _CLOSED_SQL = _CLOSED_SQL.replace(
        f"FROM {_table}",
        rf"FROM (SELECT * FROM {_table} WHERE regexp_extract(source_file, '(\d{{4}}-\d{{2}})', 1) <= strftime({_pickup}, '%Y-%m'))",
    )

MONTHLY_REVENUE_RESTATEMENT_SQL = f"""
SELECT pickup_zone, revenue_month, service_type, coalesce(c.total_monthly_trips, 0) AS closed_trips, n.total_monthly_trips AS current_trips,
       c.revenue_monthly_total_amount AS closed_revenue, n.revenue_monthly_total_amount AS current_revenue,
       coalesce(n.revenue_monthly_total_amount, 0) - coalesce(c.revenue_monthly_total_amount, 0) AS revenue_change
FROM ({MONTHLY_ZONE_REVENUE_SQL}) n LEFT JOIN ({_CLOSED_SQL}) c USING (pickup_zone, revenue_month, service_type)
"""
