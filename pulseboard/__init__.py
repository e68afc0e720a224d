"""pulseboard: product analytics for app event data on Apache Spark.

Raw JSON event batches are validated, flattened and deduplicated into a Parquet
event store; dashboard statistics (counts, sessions, devices, screen time,
funnels, conversion, category and error breakdowns, recent-event feeds) are
computed from that store as DataFrame transformations, with Structured
Streaming counterparts for live ingest and monitoring.
"""

__all__ = ["schema", "defaults"]
