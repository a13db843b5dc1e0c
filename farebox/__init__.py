"""farebox: taxi trip analytics on Spark.

Batch models (staging, deduplication, a star schema, revenue marts), incremental
table maintenance, data-quality checks, JSON and REST ingestion, message
publishing, event-time stream aggregation and vector retrieval, all written as
DataFrame / Spark SQL / Structured Streaming jobs.
"""

__version__ = "0.1.0"
