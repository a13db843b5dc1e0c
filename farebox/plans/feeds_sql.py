"""Reference SQL (DuckDB dialect) for the product extract and the published message values."""

PRODUCT_BRAND_EXTRACT_SQL = """
WITH p AS (SELECT unnest(CAST(json_extract(body, '$.products') AS JSON[])) AS p FROM product_docs)
SELECT CAST(p->>'id' AS BIGINT) AS id,
       CASE WHEN list_contains(json_keys(p), 'brand') THEN p->>'brand' ELSE 'N/A' END AS brand,
       CAST(p->>'price' AS DOUBLE) AS price
FROM p
"""


def _measure(c: str) -> str:
    return f"coalesce(CASE WHEN isnan({c}) THEN 0.0 ELSE {c} END, 0.0) AS {c}"


PUBLISH_GREEN_TRIPS_SQL = f"""
SELECT strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
       CAST(PULocationID AS INTEGER) AS PULocationID,
       CAST(DOLocationID AS INTEGER) AS DOLocationID,
       CAST(ROUND(passenger_count) AS INTEGER) AS passenger_count,
       {_measure('trip_distance')}, {_measure('tip_amount')}, {_measure('total_amount')}
FROM green_trips
"""

PUBLISH_YELLOW_RIDES_SQL = """
SELECT CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
       trip_distance, total_amount, epoch_ms(tpep_pickup_datetime) AS tpep_pickup_datetime
FROM yellow_trips
"""
