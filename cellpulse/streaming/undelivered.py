"""Watching the alert sender: alerts that no delivery followed within a limit.

Two streams are joined, the alerts and the sender's attempts.  Each alert waits
for a successful attempt until both streams have passed its limit, and is then
reported once.  A reading that is sent again is the same alert, so a first query
keeps each alert at its first arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.rules import Thresholds, is_anomalous
from ..plans.storage import ensure_folder
from .outputs import DRAIN, Trigger, _batch_sink, _file_sink, _overwrite_batch

DELIVERY_LIMIT = "300 seconds"
ALERT_SCHEMA = "record_id string, alerted_at timestamp, batch_id long"


def start_first_alerts(readings: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN, thresholds: Thresholds | None = None) -> StreamingQuery:
    """Keep (record_id, alerted_at) of each alert at ``path``: its first breaching arrival, also where later micro-batches repeat it.

    Ids are looked up among the earlier alerts, which are a small part of the readings.
    """
    spark = readings.sparkSession
    ensure_folder(spark, path)

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("record_id").agg(F.min("arrival_time").alias("alerted_at"))
        known = batch.sparkSession.read.schema(ALERT_SCHEMA).parquet(path).where(F.col("batch_id") < batch_id)
        _overwrite_batch(first.join(known.select("record_id"), "record_id", "left_anti"), path, batch_id)

    breaching = readings.where(is_anomalous(thresholds)).select("record_id", "arrival_time")
    return _batch_sink("first_alerts", checkpoint, trigger, breaching, write)


def undelivered(alerts: DataFrame, attempts: DataFrame, limit: str = DELIVERY_LIMIT, delay: str = "1 minute") -> DataFrame:
    """(record_id, alerted_at) of the streamed ``alerts`` without a successful attempt within ``limit``, both ends included.

    An alert is reported once both streams are ``delay`` past its limit, whatever
    the order in which they are read.  A micro-batch of alerts that was written
    again after a failure counts once.
    """
    waiting = alerts.withWatermark("alerted_at", delay).dropDuplicatesWithinWatermark(["record_id"])
    delivered = attempts.where("outcome = 'delivered'").select(F.col("record_id").alias("attempted_id"), "attempted_at").withWatermark("attempted_at", delay)
    in_time = F.expr(f"record_id = attempted_id AND attempted_at >= alerted_at AND attempted_at <= alerted_at + INTERVAL {limit}")
    return waiting.join(delivered, in_time, "left_outer").where("attempted_id IS NULL").select("record_id", "alerted_at")


def start_undelivered(alerts: DataFrame, attempts: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN, limit: str = DELIVERY_LIMIT) -> StreamingQuery:
    """Append every undelivered alert to the table at ``path``, exactly once."""
    return _file_sink(undelivered(alerts, attempts, limit), "undelivered_alerts", path, checkpoint, trigger)
