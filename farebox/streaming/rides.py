"""Tables of single rides kept by streams: a ride log with backfills, and live revenue by borough.

The ride log takes every message once. A stream writes each micro-batch to a
folder of its own, which a replay writes again, so several streams can fill one
log. A stream that starts anew without its checkpoint leaves a gap; a batch job
fills it with the messages that the log lacks.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.time import hour_start
from farebox.operators import incremental as inc
from farebox.session import scratch_path
from farebox.sources import tables
from farebox.streaming import jobs
from farebox.streaming import messages as msg

LOG_KEY = ["topic", "partition", "offset"]


def _log(messages: DataFrame, folder: str) -> None:
    """Write green messages to one folder of the log: rides typed, malformed ones as they came."""
    kind = F.when(F.col("valid"), "ride").otherwise("malformed")
    rows = messages.select("topic", "timestamp", *msg.GREEN_ROW, F.when(~F.col("valid"), F.col("value")).alias("value"), kind.alias("kind"))
    rows.write.mode("overwrite").partitionBy("kind").parquet(folder)


def stream_rides(spark: SparkSession, topic_path: str, log_path: str, checkpoint: str, position: str = "latest", available_now: bool = True) -> StreamingQuery:
    """Log green rides from ``position`` on (see ``messages.start_offsets``), or from the checkpoint if there is one.

    A failure of the stream is raised here.
    """
    run = hashlib.md5(checkpoint.encode()).hexdigest()

    def apply(batch: DataFrame, batch_id: int) -> None:
        _log(batch, f"{log_path}/loaded_by=stream/run=s{run}/batch={batch_id}")

    events = msg.decode_green(msg.topic_stream_from(spark, topic_path, position, checkpoint))
    query = jobs._trigger(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply), available_now).start()
    if available_now:
        query.awaitTermination()
    return query


def backfill_rides(spark: SparkSession, topic_path: str, log_path: str, since: str, until: str) -> None:
    """Log the green messages from position ``since`` up to, not including, ``until`` that the log lacks."""
    topic = spark.read.schema(msg.ENVELOPE).parquet(topic_path).where(F.col("topic") == msg.GREEN_TOPIC)
    first, last = msg.start_offsets(topic, since).collect(), msg.start_offsets(topic, until).collect()
    gap = topic.where(msg.before(last) & ~msg.before(first))
    logged = inc.read_table(spark, log_path)
    if logged is not None:
        gap = gap.join(logged.where(~msg.before(first)).select(*LOG_KEY), LOG_KEY, "left_anti")
    _log(msg.decode_green(gap), f"{log_path}/loaded_by=backfill/run=b{uuid.uuid4().hex}/batch=0")


def logged_rides(spark: SparkSession, log_path: str) -> DataFrame:
    """The rides of a log and what loaded them."""
    return spark.read.parquet(log_path).where(F.col("kind") == "ride").select(*msg.GREEN_ROW, "loaded_by")


# ---------------------------------------------------------------------------
# Live revenue by borough


def _rides(batch: DataFrame) -> DataFrame:
    """Valid rides of both topics; ``ride`` is equal for messages equal in topic, key and value."""
    both = {"yellow": (msg.decode_yellow(batch), "pickup_datetime"), "green": (msg.decode_green(batch), "lpep_pickup_datetime")}
    parts = []
    for service, (decoded, pickup) in both.items():
        ride = F.concat(F.lit(service), F.sha2("value", 256), F.coalesce(F.sha2("key", 256), F.lit("-")))
        hour = hour_start(pickup)
        rows = decoded.where(F.col("valid") & F.col(pickup).isNotNull())
        parts.append(
            rows.select(ride.alias("ride"), F.lit(service).alias("service"), "PULocationID", "total_amount", hour.alias("window_start"), F.to_date(hour).alias("window_day"))
        )
    return parts[0].unionByName(parts[1])


def run_borough_revenue(spark: SparkSession, topic: DataFrame, zones: DataFrame, base: str, available_now: bool = True) -> StreamingQuery:
    """Keep trips and revenue per hour, borough and service in the table ``<base>/revenue``.

    Each ride is stored once in ``<base>/rides``, by the day of its pickup, which
    resent copies share. The days that a batch touches are then counted anew from
    their rides, so neither copies nor replayed batches change a total. Malformed
    messages go to ``<base>/quarantine``.
    """
    boroughs = zones.select(F.col("locationid").alias("PULocationID"), "borough").dropDuplicates(["PULocationID"])
    keys = ["window_start", "borough", "service"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for decoded in (msg.decode_yellow(batch), msg.decode_green(batch)):
            bad = decoded.where(~F.col("valid")).select(*msg.QUARANTINE_ROW)
            bad.withColumn("name", F.col("topic")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("name").parquet(
                f"{base}/quarantine/batch={batch_id}"
            )
        rides, staged, days = inc.stage_batch(spark, _rides(batch).dropDuplicates(["ride"]), "window_day", "rides")
        if days:
            inc.merge_insert_only(spark, rides, f"{base}/rides", "ride", partition_col="window_day")
            touched = spark.read.parquet(f"{base}/rides").where(F.col("window_day").isin(days)).join(boroughs, "PULocationID", "left")
            counted = touched.groupBy(*keys, "window_day").agg(F.count(F.lit(1)).alias("num_trips"), F.sum("total_amount").alias("total_revenue"))
            inc.rewrite_partitions(spark, f"{base}/revenue", "window_day", days, counted, label="boroughs")
        inc.remove_own_scratch(spark, staged)

    query = jobs._trigger(topic.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(apply), available_now).start()
    if available_now:
        query.awaitTermination()
    return query


def live_borough_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per hour, borough and service of both ride topics; resent messages count once."""
    base = scratch_path(spark, "live_borough_revenue")
    run_borough_revenue(spark, jobs._topic(spark, root), tables.zones(spark, root), base)
    columns = ["window_start", "borough", "service", "num_trips", "total_revenue"]
    return jobs.read_sink(spark, f"{base}/revenue", columns, "window_start timestamp_ntz, borough string, service string, num_trips bigint, total_revenue double")
