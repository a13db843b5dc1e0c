"""Publishing trip rows as JSON ride messages.

Each row becomes one message: key = the pickup zone as text, value = UTF-8
JSON with exactly the message's fields, NULLs written as explicit ``null``.
Messages go to a broker topic (with the Kafka connector) or to files carrying
the broker's columns, written in parallel by every task; nothing passes
through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.casts import fill_missing, to_int_from_double
from farebox.functions.jsonio import encode_json_bytes
from farebox.functions.time import epoch_millis, format_wall_clock
from farebox.operators.incremental import remove_own_scratch
from farebox.session import scratch_path
from farebox.sources import tables
from farebox.sources.files import path_exists
from farebox.streaming import jobs
from farebox.streaming import messages as msg


def green_message_fields(green: DataFrame) -> list[Column]:
    """The eight published fields of a green trip: text times, ints kept NULL, measures 0.0 if missing."""
    pc = green.schema["passenger_count"].dataType.simpleString()
    passengers = to_int_from_double("passenger_count") if pc in ("double", "float") else F.col("passenger_count").cast("int")
    return [
        format_wall_clock("lpep_pickup_datetime").alias("lpep_pickup_datetime"),
        format_wall_clock("lpep_dropoff_datetime").alias("lpep_dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        passengers.alias("passenger_count"),
        fill_missing(F.col("trip_distance").cast("double"), 0.0).alias("trip_distance"),
        fill_missing(F.col("tip_amount").cast("double"), 0.0).alias("tip_amount"),
        fill_missing(F.col("total_amount").cast("double"), 0.0).alias("total_amount"),
    ]


def yellow_message_fields(yellow: DataFrame) -> list[Column]:
    """The five published fields of a yellow trip; pickup as epoch milliseconds (wall clock read as UTC)."""
    return [
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("total_amount").cast("double").alias("total_amount"),
        epoch_millis("tpep_pickup_datetime").alias("tpep_pickup_datetime"),
    ]


def to_messages(rows: DataFrame, fields: list[Column], topic: str) -> DataFrame:
    """Rows to (topic, key, value) messages; one message per row, repeats included."""
    shaped = rows.select(*fields)
    return shaped.select(
        F.lit(topic).alias("topic"),
        F.col("PULocationID").cast("string").cast("binary").alias("key"),
        encode_json_bytes(shaped.columns).alias("value"),
    )


def publish(messages: DataFrame, path: str | None = None, kafka_servers: str | None = None, partitions: int = 3) -> None:
    """Send messages to a broker, or append them to a topic stored as files with the broker's columns."""
    if kafka_servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
        return
    staged = scratch_path(messages.sparkSession, "messages")
    place = F.monotonically_increasing_id()
    # Equal keys share a partition; messages without a key are spread.
    dealt = F.pmod(F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(place), F.lit(partitions))
    messages.withColumns({"partition": dealt.cast("int"), "place": place}).write.parquet(staged)
    number_messages(messages.sparkSession.read.parquet(staged), path).write.mode("append").parquet(path)
    remove_own_scratch(messages.sparkSession, staged)


def number_messages(staged: DataFrame, path: str) -> DataFrame:
    """Staged messages with offsets that continue those stored at ``path``, without gaps in any partition.

    ``place`` holds the task that staged a message and its place there. Messages
    are numbered within each task's share of a partition, and a share starts
    where the earlier tasks' shares end, so no task handles a whole partition.
    """
    staged = staged.withColumn("task", F.shiftright("place", 33))
    partition = ["topic", "partition"]
    earlier = Window.partitionBy(*partition).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = staged.groupBy(*partition, "task").agg(F.count(F.lit(1)).alias("size"))
    shares = shares.select(*partition, "task", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    if path_exists(staged.sparkSession, path):
        stored = msg.start_offsets(staged.sparkSession.read.schema(msg.ENVELOPE).parquet(path), "latest")
        shares = shares.join(stored, partition, "left").withColumn("first", F.col("first") + F.coalesce("offset", F.lit(0))).drop("offset")
    within = F.row_number().over(Window.partitionBy(*partition, "task").orderBy("place")) - 1
    numbered = staged.withColumn("within", within).join(shares, [*partition, "task"])
    return numbered.select("topic", "partition", (F.col("first") + F.col("within")).alias("offset"), F.current_timestamp().alias("timestamp"), "key", "value")


def _published(spark: SparkSession, path: str, schema) -> DataFrame:
    sent = spark.read.parquet(path)
    decoded = F.from_json(F.col("value").cast("string"), schema)
    return sent.select(decoded.alias("m")).select("m.*")


def publish_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every green trip published as a message; returns the published values."""
    path = scratch_path(spark, "publish_green_trips")
    green = tables.green(spark, root)
    publish(to_messages(green, green_message_fields(green), msg.GREEN_TOPIC), path)
    return _published(spark, path, msg.GREEN_MESSAGE)


def publish_yellow_rides(spark: SparkSession, root: str) -> DataFrame:
    """Every yellow trip published as a message; returns the published values."""
    path = scratch_path(spark, "publish_yellow_rides")
    yellow = tables.yellow(spark, root)
    publish(to_messages(yellow, yellow_message_fields(yellow), msg.YELLOW_TOPIC), path)
    return _published(spark, path, msg.YELLOW_MESSAGE)


def yellow_ride_replay(spark: SparkSession, root: str) -> DataFrame:
    """Hourly zone revenue restated by replaying every delivered yellow trip through the ride topic.

    JSON has no NaN or infinite numbers; such amounts and distances are sent as null.
    """
    base, yellow = scratch_path(spark, "yellow_ride_replay"), tables.yellow(spark, root)
    finite = {c: F.when(F.abs(c) < float("inf"), F.col(c)) for c in ("trip_distance", "total_amount")}
    publish(to_messages(yellow.withColumns(finite), yellow_message_fields(yellow), msg.YELLOW_TOPIC), f"{base}/topic")
    jobs.run_zone_hourly_revenue(spark, msg.topic_stream(spark, f"{base}/topic"), f"{base}/sink", f"{base}/checkpoint")
    return jobs.read_sink(spark, f"{base}/sink", jobs.ZONE_REVENUE_COLUMNS, jobs.ZONE_REVENUE_SCHEMA)
