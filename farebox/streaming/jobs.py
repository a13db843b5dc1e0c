"""Event-time stream jobs over ride messages.

Every job reads the topic from the earliest message, decodes it, aggregates
with Structured Streaming and writes through a sink that survives restarts:

* window totals (zone windows, sliding windows) are counted within each
  micro-batch and added to a table partitioned by window day. The stream keeps
  no state, so it can run for ever, a message corrects its window however late
  it is, and the table records the batches it holds, so none counts twice;
* sessions are upserted into such a table once they are closed;
* final results (hourly tips) are appended once per window when the
  watermark passes its end;
* running totals use complete mode.

Production runs trigger every 10 seconds; ``available_now`` processes what is
in the topic and stops, which is how the query functions run them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.casts import steady_sum
from farebox.functions.time import to_wall_clock
from farebox.operators import incremental as inc
from farebox.session import scratch_path
from farebox.sources import tables
from farebox.streaming import messages as msg

DEFAULT_TRIGGER = "10 seconds"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=DEFAULT_TRIGGER)


def upsert_batches(sink_path: str, keys: list[str], day_col: str = "window_day") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch on ``keys``.

    Rows are stored partitioned by ``day_col``, the day of the window start,
    which is part of every key: a batch reads and rewrites only its own days.
    The batch is written once before it is merged, since the merge reads it more
    than once: every job over the batch itself makes each task report on the
    state of all partitions to the driver.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows, path, days = inc.stage_batch(spark, batch, day_col, "stream_batch")
        if days:
            inc.merge_upsert(spark, rows, sink_path, keys, day_col, partition_follows_key=True)
        inc.remove_own_scratch(spark, path)

    return apply


def run_window_totals(
    events: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    sink_path: str,
    checkpoint: str,
    keys: list[str],
    totals: dict[str, str],
    available_now: bool = True,
    after: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Add each micro-batch's window totals to the table at ``sink_path``.

    ``count`` turns a batch's events into rows of ``keys``, ``totals`` (see
    ``merge_totals``) and ``window_day``. ``after`` is called with each batch
    once its totals are stored.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        inc.merge_totals(batch.sparkSession, count(batch), sink_path, keys, totals, "window_day", f"{checkpoint}:{batch_id}")
        if after:
            after(batch)

    query = _trigger(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply), available_now).start()
    if available_now:
        query.awaitTermination()
    return query


def _with_window_columns(agg: DataFrame, window_col: str = "window") -> DataFrame:
    start = to_wall_clock(F.col(f"{window_col}.start"))
    end = to_wall_clock(F.col(f"{window_col}.end"))
    return agg.withColumns({"window_start": start, "window_end": end}).drop(window_col).withColumn(
        "window_day", F.to_date("window_start")
    )


def run_upsert(
    agg: DataFrame,
    sink_path: str,
    checkpoint: str,
    keys: list[str],
    available_now: bool = True,
    output_mode: str = "update",
) -> StreamingQuery:
    writer = agg.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(
        upsert_batches(sink_path, keys)
    )
    query = _trigger(writer, available_now).start()
    if available_now:
        query.awaitTermination()
    return query


def read_sink(spark: SparkSession, sink_path: str, columns: list[str], schema: str | None = None) -> DataFrame | None:
    """The sink's rows. A sink no batch wrote to is empty: ``schema`` rows, or None."""
    if not inc.table_exists(spark, sink_path):
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(sink_path).select(*columns)


# ---------------------------------------------------------------------------
# Aggregations of decoded messages


def zone_window_revenue(yellow: DataFrame, size: str = "1 hour") -> DataFrame:
    """Trips and revenue per pickup zone per tumbling event-time window."""
    agg = yellow.where(F.col("valid")).groupBy(F.window("event_time", size), "PULocationID").agg(
        F.count(F.lit(1)).alias("num_trips"), F.sum("total_amount").alias("total_revenue")
    )
    return _with_window_columns(agg)


def zone_window_counts(stream: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Message counts per pickup zone per tumbling (or sliding) event-time window."""
    valid = stream.where(F.col("valid"))
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    agg = valid.groupBy(window, "PULocationID").agg(F.count(F.lit(1)).alias("num_trips"))
    return _with_window_columns(agg)


def window_tips(green: DataFrame, size: str = "1 hour", delay: str = "5 seconds") -> DataFrame:
    """Total tips per tumbling window across zones, final once the watermark passes."""
    valid = green.where(F.col("valid")).withWatermark("event_time", delay)
    agg = valid.groupBy(F.window("event_time", size)).agg(steady_sum("tip_amount").alias("total_tip"))
    return _with_window_columns(agg)


def zone_sessions(green: DataFrame, gap: str = "5 minutes", delay: str = "5 seconds") -> DataFrame:
    """Trips per pickup zone session; a gap longer than ``gap`` closes a session.

    Messages exactly ``gap`` apart share a session, which ends at its last
    message plus ``gap``. Sessions are emitted once the watermark passes their
    end. Each zone's sessions are kept by that zone's task.
    """
    valid = green.where(F.col("valid")).withWatermark("event_time", delay)
    # Merge sessions inside each input partition before the shuffle, so a busy
    # zone sends partial sessions rather than all of its messages to one task.
    green.sparkSession.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    agg = valid.groupBy(F.session_window("event_time", gap), "PULocationID").agg(F.count(F.lit(1)).alias("num_trips"))
    return _with_window_columns(agg, "session_window")


def gap_buckets(green: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Per gap-sized tumbling bucket and zone: message count and first/last event time.

    These small rows are what global sessions are merged from: no two
    messages in one bucket are more than a gap apart.
    """
    valid = green.where(F.col("valid"))
    agg = valid.groupBy(F.window("event_time", gap), "PULocationID").agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    return _with_window_columns(agg)


def running_counts(green: DataFrame, min_distance: float = 5.0) -> DataFrame:
    """Running totals of valid messages and of those longer than ``min_distance``."""
    valid = green.where(F.col("valid"))
    return valid.agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.count_if(F.col("trip_distance") > min_distance).alias("long_trips"),
    )


# ---------------------------------------------------------------------------
# Jobs over a warehouse folder


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return msg.topic_stream(spark, tables.table_path(root, "ride_messages"))


ZONE_REVENUE_COLUMNS = ["window_start", "PULocationID", "num_trips", "total_revenue"]
ZONE_REVENUE_SCHEMA = "window_start timestamp_ntz, PULocationID int, num_trips bigint, total_revenue double"


def run_zone_hourly_revenue(spark: SparkSession, topic: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True):
    """Hourly trips and revenue per zone, kept by (window_start, zone)."""
    totals = {"num_trips": "sum", "total_revenue": "sum"}
    return run_window_totals(msg.decode_yellow(topic), zone_window_revenue, sink_path, checkpoint, ["window_start", "PULocationID"], totals, available_now)


def zone_hourly_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "zone_hourly_revenue_stream")
    run_zone_hourly_revenue(spark, _topic(spark, root), f"{base}/sink", f"{base}/checkpoint")
    return read_sink(spark, f"{base}/sink", ZONE_REVENUE_COLUMNS, ZONE_REVENUE_SCHEMA)


def zone_pickups_5min_stream(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup zone per five-minute window of green rides."""
    base, events = scratch_path(spark, "zone_pickups_5min_stream"), msg.decode_green(_topic(spark, root))
    count = partial(zone_window_counts, size="5 minutes")
    run_window_totals(events, count, f"{base}/sink", f"{base}/checkpoint", ["window_start", "PULocationID"], {"num_trips": "sum"})
    return read_sink(
        spark, f"{base}/sink", ["window_start", "PULocationID", "num_trips"], "window_start timestamp_ntz, PULocationID int, num_trips bigint"
    )


def zone_sliding_peaks_stream(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup zone in one-hour windows sliding every 15 minutes (yellow)."""
    base, events = scratch_path(spark, "zone_sliding_peaks_stream"), msg.decode_yellow(_topic(spark, root))
    count, keys = partial(zone_window_counts, size="1 hour", slide="15 minutes"), ["window_start", "window_end", "PULocationID"]
    run_window_totals(events, count, f"{base}/sink", f"{base}/checkpoint", keys, {"num_trips": "sum"})
    return read_sink(
        spark,
        f"{base}/sink",
        ["window_start", "window_end", "PULocationID", "num_trips"],
        "window_start timestamp_ntz, window_end timestamp_ntz, PULocationID int, num_trips bigint",
    )


def hourly_tips_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly tips across zones of green rides, each window appended once when closed."""
    base = scratch_path(spark, "hourly_tips_stream")
    agg = window_tips(msg.decode_green(_topic(spark, root))).select("window_start", "window_end", "total_tip")
    query = (
        agg.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{base}/sink")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("window_start timestamp_ntz, window_end timestamp_ntz, total_tip double").parquet(f"{base}/sink")


SESSION_COLUMNS = ["window_start", "window_end", "PULocationID", "num_trips"]


def zone_sessions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-zone activity sessions of green rides, upserted on (start, end, zone)."""
    base = scratch_path(spark, "zone_sessions_stream")
    agg = zone_sessions(msg.decode_green(_topic(spark, root))).select(*SESSION_COLUMNS, "window_day")
    run_upsert(agg, f"{base}/sink", f"{base}/checkpoint", ["window_start", "window_end", "PULocationID"], output_mode="append")
    return read_sink(
        spark, f"{base}/sink", SESSION_COLUMNS, "window_start timestamp_ntz, window_end timestamp_ntz, PULocationID int, num_trips bigint"
    )


def running_trip_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of valid green messages and of long trips, after the whole topic."""
    base = scratch_path(spark, "running_trip_counts_stream")
    agg = running_counts(msg.decode_green(_topic(spark, root)))

    def keep_latest(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/sink")

    query = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(keep_latest)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/sink").select("total_messages", "long_trips")


def pass_through(decoded: DataFrame, rows: list[str], sink_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True):
    """Append valid messages to a table and malformed ones to a quarantine table.

    Both are file sinks, which commit each micro-batch exactly once, so a
    restart from the checkpoint neither repeats nor skips messages.
    """
    valid = (
        decoded.where(F.col("valid"))
        .select(*rows)
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", f"{checkpoint}/rows")
    )
    bad = (
        decoded.where(~F.col("valid"))
        .select(*msg.QUARANTINE_ROW)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
    )
    queries = [_trigger(valid, available_now).start(), _trigger(bad, available_now).start()]
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def ride_message_pass_through(spark: SparkSession, root: str) -> DataFrame:
    """Every valid yellow message appended to a table with its UTC pickup time."""
    base = scratch_path(spark, "ride_message_pass_through")
    pass_through(msg.decode_yellow(_topic(spark, root)), msg.YELLOW_ROW, f"{base}/rows", f"{base}/quarantine", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/rows").select(*msg.YELLOW_ROW)


def green_message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Green messages decoded to typed rows; malformed ones go to a quarantine table."""
    base = scratch_path(spark, "green_message_decode")
    rows = msg.green_rows(tables.ride_messages(spark, root), quarantine_path=f"{base}/quarantine")
    rows.write.parquet(f"{base}/rows")
    return spark.read.parquet(f"{base}/rows")
