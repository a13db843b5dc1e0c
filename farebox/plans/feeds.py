"""JSON feeds: the paginated trips endpoint and the product catalogue.

* ``rest_trip_load``: read each trips feed up to its first empty page,
  flatten the records (snake-case names, nested ``device`` flattened, ``tags``
  lists to a child table) and append them to the trips table;
* ``rest_feed_summary``: first pickup, last dropoff, credit-card share and
  total tips of the loaded feed, in one aggregate;
* ``product_brand_extract`` / ``brand_average_price``: products of the
  catalogue responses with chosen fields ('N/A' for an absent brand key),
  exported as JSON records, and the average price per brand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from farebox.functions.casts import steady_sum
from farebox.operators.sinks import write_json
from farebox.operators.transforms import conditional_share
from farebox.session import scratch_path
from farebox.sources import rest, tables

# Declared fields of a trip record of the paginated endpoint.
TRIP_RECORD = StructType(
    [
        StructField("vendor_name", StringType()),
        StructField("Trip_Pickup_DateTime", StringType()),
        StructField("Trip_Dropoff_DateTime", StringType()),
        StructField("Passenger_Count", LongType()),
        StructField("Trip_Distance", DoubleType()),
        StructField("Start_Lon", DoubleType()),
        StructField("Start_Lat", DoubleType()),
        StructField("Rate_Code", StringType()),
        StructField("store_and_forward", StringType()),
        StructField("End_Lon", DoubleType()),
        StructField("End_Lat", DoubleType()),
        StructField("Payment_Type", StringType()),
        StructField("Fare_Amt", DoubleType()),
        StructField("surcharge", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("Tip_Amt", DoubleType()),
        StructField("Tolls_Amt", DoubleType()),
        StructField("Total_Amt", DoubleType()),
        StructField(
            "device",
            StructType(
                [
                    StructField("model", StringType()),
                    StructField("firmware", StructType([StructField("major", LongType()), StructField("minor", LongType())])),
                ]
            ),
        ),
        StructField("tags", ArrayType(StringType())),
    ]
)

TRIP_TIMES = {"trip_pickup_date_time", "trip_dropoff_date_time"}
# Fields that the endpoint declares but never fills.
UNUSED_FIELDS = {"rate_code", "store_and_forward", "mta_tax"}


def load_trip_feed(spark: SparkSession, pages: DataFrame, table_path: str) -> DataFrame:
    """Flatten the feed's records and append them (and the tag child rows) to tables.

    Returns the appended parent rows as read back. A rerun appends again.
    """
    recs = rest.records(rest.pages_until_empty(pages))
    flat, children = rest.normalize(recs, TRIP_RECORD, TRIP_TIMES, UNUSED_FIELDS)
    flat.write.mode("append").parquet(f"{table_path}/trips")
    for name, child in children.items():
        child.write.mode("append").parquet(f"{table_path}/trips__{name}")
    return spark.read.parquet(f"{table_path}/trips")


def rest_trip_load(spark: SparkSession, root: str) -> DataFrame:
    """The trips feed of a warehouse folder's page store, flattened and loaded."""
    return load_trip_feed(spark, tables.read_table(spark, root, "api_trip_pages"), scratch_path(spark, "rest_trip_load"))


def feed_summary(trips: DataFrame) -> DataFrame:
    """First pickup, last dropoff, percentage of 'Credit' payments and total tips."""
    return trips.agg(
        F.min("trip_pickup_date_time").alias("start_date"),
        F.max("trip_dropoff_date_time").alias("end_date"),
        conditional_share(F.col("payment_type") == "Credit").alias("credit_share"),
        steady_sum("tip_amt").alias("total_tips"),
    )


def rest_feed_summary(spark: SparkSession, root: str) -> DataFrame:
    return feed_summary(rest_trip_load(spark, root))


# ---------------------------------------------------------------------------
# Product catalogue

PRODUCT_FIELDS = StructType([StructField("id", LongType()), StructField("brand", StringType()), StructField("price", DoubleType())])


def products(docs: DataFrame, default_brand: str = "N/A") -> DataFrame:
    """One row per product of every response: id, brand, price.

    A product without a ``brand`` key gets ``default_brand``; an explicit null
    stays NULL; brand text is kept exactly (trailing spaces included).
    """
    items = docs.select(F.explode(F.from_json("body", "products array<string>").getField("products")).alias("p"))
    fields = F.from_json("p", PRODUCT_FIELDS)
    has_brand = F.array_contains(F.json_object_keys("p"), "brand")
    return items.select(
        fields.getField("id").alias("id"),
        F.when(has_brand, fields.getField("brand")).otherwise(F.lit(default_brand)).alias("brand"),
        fields.getField("price").alias("price"),
    )


def product_brand_extract(spark: SparkSession, root: str) -> DataFrame:
    """Products of the catalogue responses exported as JSON records, read back."""
    path = scratch_path(spark, "product_brand_extract")
    write_json(products(tables.read_table(spark, root, "product_docs")), path)
    return spark.read.schema(PRODUCT_FIELDS).json(path)


def average_price_by_brand(items: DataFrame) -> DataFrame:
    """Mean non-null price per exact brand value, to cents (halves away from zero), highest first."""
    mean = F.avg(F.col("price").cast("decimal(30,10)"))
    return (
        items.groupBy("brand")
        .agg(F.round(mean, 2).cast("double").alias("avg_price"))
        .orderBy(F.col("avg_price").desc_nulls_last(), F.col("brand").asc_nulls_last())
    )


def brand_average_price(spark: SparkSession, root: str) -> DataFrame:
    return average_price_by_brand(products(tables.read_table(spark, root, "product_docs")))
