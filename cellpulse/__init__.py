"""cellpulse: Spark-native analytics for cellular-network signal telemetry.

Readings of latency, throughput, packet loss, speed, range and dropped
connections arrive from cell sites as keyed JSON payloads.  The package turns
them into typed readings, per-minute site health, five-minute geographic
density, rule-based anomalies and readable alerts, and keeps a date-partitioned
raw archive and a columnar history for ad-hoc SQL.

Every transform is a DataFrame -> DataFrame function built from Spark's own
functions, so the same code runs in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
