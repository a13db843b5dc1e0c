"""Window counts that accept late rows up to an allowed lateness.

Windows are updated in place while the watermark (latest event time minus
``delay + lateness``) has not passed their end: a row arriving late but within
the lateness corrects its window's count in the sink. Rows older than the
watermark are dropped by Spark and counted by ``DroppedRows``; windows behind the watermark leave the
state, so it stays bounded for a long-running job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from farebox.functions.time import to_wall_clock
from farebox.streaming import jobs
from farebox.streaming import messages as msg

LATE_COLUMNS = ["window_start", "window_end", "PULocationID", "num_trips"]
LATE_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, PULocationID int, num_trips bigint"


def late_tolerant_counts(yellow: DataFrame, size: str = "10 minutes", delay_seconds: int = 5, lateness_seconds: int = 3600) -> DataFrame:
    """Trips per zone per window, kept open for ``delay + lateness`` behind the latest event."""
    watermark = f"{delay_seconds + lateness_seconds} seconds"
    valid = yellow.where(F.col("valid")).withWatermark("event_time", watermark)
    agg = valid.groupBy(F.window("event_time", size), "PULocationID").agg(F.count(F.lit(1)).alias("num_trips"))
    return agg.select(
        to_wall_clock(F.col("window.start")).alias("window_start"),
        to_wall_clock(F.col("window.end")).alias("window_end"),
        "PULocationID",
        "num_trips",
    ).withColumn("window_day", F.to_date("window_start"))


class DroppedRows(StreamingQueryListener):
    """Adds up the rows that watermarks drop, over all triggers of the session's streams.

    Register it with ``spark.streams.addListener`` before the stream starts. A
    query's own progress reports reach back a limited number of triggers only.
    """

    def __init__(self):
        self.total = 0

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.total += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def start_late_corrections(
    topic: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    size: str = "10 minutes",
    delay_seconds: int = 5,
    lateness_seconds: int = 3600,
):
    """Start upserting late-tolerant window counts of yellow rides into ``sink``; returns the query."""
    agg = late_tolerant_counts(msg.decode_yellow(topic), size, delay_seconds, lateness_seconds)
    return jobs.run_upsert(agg, sink, checkpoint, ["window_start", "PULocationID"], available_now)


def run_late_corrections(spark: SparkSession, topic: DataFrame, sink: str, checkpoint: str, **options) -> DataFrame:
    """Run the late-tolerant counts over what has arrived; returns the sink's rows."""
    start_late_corrections(topic, sink, checkpoint, **options)
    return jobs.read_sink(spark, sink, LATE_COLUMNS, LATE_SCHEMA)
