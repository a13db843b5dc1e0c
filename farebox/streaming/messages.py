"""Ride messages: the topic source and decoding of message values.

Messages carry the broker's columns (``topic, partition, offset, timestamp,
key, value``). A value is valid when it is UTF-8 JSON of an object whose
present fields have the declared JSON types; absent fields and unknown fields
are fine. Anything else (cut off, not an object, a text zone, a time that is
not ``yyyy-MM-dd HH:mm:ss``) is quarantined, never silently turned into a row
of NULLs. Decoding is a column expression, so batch and streaming share it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from farebox.functions.jsonio import CORRUPT, decode_json
from farebox.functions.time import from_epoch_millis, parse_wall_clock, to_instant
from farebox.sources.files import path_exists

YELLOW_TOPIC = "yellow_rides"
GREEN_TOPIC = "green_rides"

ENVELOPE = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# Declared fields of a yellow ride message; the pickup time is epoch milliseconds.
YELLOW_MESSAGE = StructType(
    [
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("tpep_pickup_datetime", LongType()),
    ]
)

# Declared fields of a green ride message; times are ``yyyy-MM-dd HH:mm:ss`` text.
GREEN_MESSAGE = StructType(
    [
        StructField("lpep_pickup_datetime", StringType()),
        StructField("lpep_dropoff_datetime", StringType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
    ]
)


def topic_stream(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the message files at ``table_path`` (a folder, or a single file).

    Files are read in arrival order from the earliest; each trigger picks up
    files that appeared since the last one. A single-file table is streamed by
    watching its folder for that file name only.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, table_path):
        folder, name = table_path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(table_path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def kafka_stream(spark: SparkSession, servers: str, topic: str, position: str = "earliest") -> DataFrame:
    """The same envelope read from a broker (needs the Kafka connector on the classpath).

    ``position`` is as for ``start_offsets`` and counts only without a checkpoint.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if position in ("earliest", "latest"):
        reader = reader.option("startingOffsets", position)
    else:
        millis = int(datetime.datetime.fromisoformat(position).timestamp() * 1000)
        reader = reader.option("startingTimestamp", millis).option("startingOffsetsByTimestampStrategy", "latest")
    return reader.load().select(*[f.name for f in ENVELOPE.fields])


def start_offsets(messages: DataFrame, position: str) -> DataFrame:
    """(topic, partition, offset) of the first message to read in each partition of a stored topic.

    ``position`` is ``earliest``, ``latest`` (whatever arrives from now on) or a
    time with its zone (``2024-10-08T00:00:00Z``): the first message appended at
    or after it, or the next to arrive if there is none.
    """
    following = F.max("offset") + 1
    if position == "earliest":
        first = F.min("offset")
    elif position == "latest":
        first = following
    else:
        first = F.coalesce(F.min(F.when(F.col("timestamp") >= F.lit(position).cast("timestamp"), F.col("offset"))), following)
    return messages.groupBy("topic", "partition").agg(first.alias("offset"))


def before(offsets: list[Row]) -> Column:
    """Whether a message precedes the given offsets; partitions not among them have nothing before."""
    column = F.lit(False)
    for o in offsets:
        column = column | ((F.col("topic") == o["topic"]) & (F.col("partition") == o["partition"]) & (F.col("offset") < o["offset"]))
    return column


def topic_stream_from(spark: SparkSession, table_path: str, position: str, checkpoint: str) -> DataFrame:
    """The stored topic as a stream that starts at ``position`` (see ``start_offsets``).

    The position is resolved once and kept beside the checkpoint: a restart goes
    on from the checkpoint, and only a new checkpoint takes a new position. The
    condition reaches the Parquet scan, which skips what lies before the start.
    """
    saved = f"{checkpoint}/start"
    if not path_exists(spark, f"{saved}/_SUCCESS"):
        start_offsets(spark.read.schema(ENVELOPE).parquet(table_path), position).coalesce(1).write.mode("overwrite").parquet(saved)
    offsets = spark.read.schema("topic string, partition int, offset long").parquet(saved).collect()
    return topic_stream(spark, table_path).where(~before(offsets))


def _utf8_text(value: str = "value") -> Column:
    text = F.col(value).cast("string")
    return F.when(F.expr(f"is_valid_utf8(CAST({value} AS STRING))"), text)


def _decoded(messages: DataFrame, topic: str, schema: StructType) -> DataFrame:
    parsed = decode_json(_utf8_text("value"), schema)
    return messages.where(F.col("topic") == topic).select("topic", "partition", "offset", "timestamp", "key", "value", parsed.alias("m"))


def decode_yellow(messages: DataFrame) -> DataFrame:
    """Yellow messages with ``valid`` and the decoded fields; event time from epoch ms."""
    d = _decoded(messages, YELLOW_TOPIC, YELLOW_MESSAGE)
    valid = F.col("m").isNotNull() & F.col(f"m.{CORRUPT}").isNull()
    return d.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        valid.alias("valid"),
        F.col("m.PULocationID").alias("PULocationID"),
        F.col("m.DOLocationID").alias("DOLocationID"),
        F.col("m.trip_distance").alias("trip_distance"),
        F.col("m.total_amount").alias("total_amount"),
        F.col("m.tpep_pickup_datetime").alias("pickup_millis"),
        from_epoch_millis(F.col("m.tpep_pickup_datetime")).alias("pickup_datetime"),
        F.timestamp_millis(F.col("m.tpep_pickup_datetime")).alias("event_time"),
    )


def decode_green(messages: DataFrame) -> DataFrame:
    """Green messages with ``valid`` and the decoded, typed fields."""
    d = _decoded(messages, GREEN_TOPIC, GREEN_MESSAGE)
    pickup_text, dropoff_text = F.col("m.lpep_pickup_datetime"), F.col("m.lpep_dropoff_datetime")
    pickup, dropoff = parse_wall_clock(pickup_text), parse_wall_clock(dropoff_text)
    times_ok = (pickup_text.isNull() | pickup.isNotNull()) & (dropoff_text.isNull() | dropoff.isNotNull())
    valid = F.col("m").isNotNull() & F.col(f"m.{CORRUPT}").isNull() & times_ok
    return d.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        pickup.alias("lpep_pickup_datetime"),
        dropoff.alias("lpep_dropoff_datetime"),
        F.col("m.PULocationID").alias("PULocationID"),
        F.col("m.DOLocationID").alias("DOLocationID"),
        F.col("m.passenger_count").alias("passenger_count"),
        F.col("m.trip_distance").alias("trip_distance"),
        F.col("m.tip_amount").alias("tip_amount"),
        F.col("m.total_amount").alias("total_amount"),
        to_instant(pickup).alias("event_time"),
    )


YELLOW_ROW = ["partition", "offset", "PULocationID", "DOLocationID", "trip_distance", "total_amount", "pickup_datetime"]
GREEN_ROW = [
    "partition",
    "offset",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "tip_amount",
    "total_amount",
]
QUARANTINE_ROW = ["topic", "partition", "offset", "timestamp", "value"]


class MalformedMessages(ValueError):
    """Raised by strict decoding when a message does not decode."""


def green_rows(messages: DataFrame, quarantine_path: str | None = None, strict: bool = False) -> DataFrame:
    """Valid green messages as typed rows (batch).

    Malformed messages are written with their raw value to
    ``quarantine_path``; with ``strict`` the first one fails the job instead.
    """
    decoded = decode_green(messages)
    if strict:
        bad = decoded.where(~F.col("valid")).select("partition", "offset").limit(1).collect()
        if bad:
            raise MalformedMessages(f"malformed message at partition {bad[0][0]}, offset {bad[0][1]}")
    elif quarantine_path:
        decoded.where(~F.col("valid")).select(*QUARANTINE_ROW).write.mode("append").parquet(quarantine_path)
    return decoded.where(F.col("valid")).select(*GREEN_ROW)
