"""Column names and types of a reading and of the derived products."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The thirteen fields a device sends for one reading, in producer order.
STRING_FIELDS = ("record_id", "timestamp", "site_id", "city", "network_type")
NUMBER_FIELDS = (
    "lat",
    "lon",
    "latency_ms",
    "throughput_mbps",
    "packet_loss_pct",
    "speed_mbps",
    "range_km",
)
BOOLEAN_FIELDS = ("network_drop",)
READING_FIELDS = (
    "record_id",
    "timestamp",
    "site_id",
    "city",
    "lat",
    "lon",
    "network_type",
    "latency_ms",
    "throughput_mbps",
    "packet_loss_pct",
    "speed_mbps",
    "range_km",
    "network_drop",
)


def _field_type(name: str):
    if name in STRING_FIELDS:
        return StringType()
    if name in NUMBER_FIELDS:
        return DoubleType()
    return BooleanType()


READING_SCHEMA = StructType([StructField(n, _field_type(n), True) for n in READING_FIELDS])

# A stored reading: the thirteen fields plus the instant it entered the stream.
STORED_READING_SCHEMA = StructType(
    list(READING_SCHEMA.fields) + [StructField("arrival_time", TimestampType(), False)]
)

ANOMALY_COLUMNS = (
    "record_id",
    "site_id",
    "city",
    "lat",
    "lon",
    "latency_ms",
    "packet_loss_pct",
    "throughput_mbps",
    "network_drop",
    "event_time",
)

ALERT_COLUMNS = ("record_id", "site_id", "breaches", "subject", "message")
