"""Event-time site health that late readings correct instead of being dropped.

A minute is published once its delay has passed.  Each micro-batch appends what
its readings add to every minute, filed under the minute's day, so no state is
held however late a reading comes.  Whoever reads the minutes gets their newest
version, and reads only the days that are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import EVENT_TIME_SQL, utc_date
from ..operators.health import SITE_HEALTH_WINDOW, with_event_time
from ..operators.health_parts import PART_FIELDS, means, merged_parts, parts_of_readings
from ..plans.storage import ensure_folder
from .outputs import DRAIN, Trigger, _batch_sink

PUBLISH_DELAY = "120 seconds"
_KEYS = ("window_day", "site_id", "city", "window_start", "due_at")
_PARTS = f"site_id string, city string, window_start timestamp, due_at timestamp, {PART_FIELDS}, late_readings long, last_arrival timestamp, window_day string, batch_id long"


def minute_parts(readings: DataFrame, delay: str = PUBLISH_DELAY) -> DataFrame:
    """What ``readings`` add to each site, city and minute; those that arrive when the minute is due or later are late."""
    timed = with_event_time(readings).withColumn("window", F.window("event_time", SITE_HEALTH_WINDOW))
    timed = timed.withColumns({"window_start": F.col("window.start"), "due_at": F.col("window.end") + F.expr(f"INTERVAL {delay}")})
    late = F.count_if(F.col("arrival_time") >= F.col("due_at")).alias("late_readings")
    parts = timed.withColumn("window_day", utc_date("window_start").cast("string")).groupBy(*_KEYS)
    return parts.agg(*parts_of_readings(), late, F.max("arrival_time").alias("last_arrival"))


def start_corrected_health(readings: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN, delay: str = PUBLISH_DELAY) -> StreamingQuery:
    """Append every micro-batch's parts to the table at ``path``; a repeated micro-batch replaces its own."""
    ensure_folder(readings.sparkSession, path)

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = minute_parts(batch, delay).withColumn("batch_id", F.lit(batch_id))
        parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window_day", "batch_id").parquet(path)

    return _batch_sink("corrected_health", checkpoint, trigger, readings, write)


def published_health(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of every published minute; ``late_readings`` is 0 for a first version.

    A minute is published when a reading has arrived at or after the end of its
    delay.  A filter on ``window_day`` reads only the folders of those days.
    """
    parts = spark.read.schema(_PARTS).parquet(path)
    newest = parts.select(F.max("last_arrival")).scalar()
    minutes = parts.groupBy(*_KEYS).agg(*merged_parts(), F.sum("late_readings").alias("late_readings"))
    return minutes.where(F.col("due_at") <= newest).withColumns(means()).select(
        "window_day", "site_id", "city", F.col("window_start").alias("window_end"), "late_readings",
        "avg_latency_ms", "avg_throughput", "max_packet_loss", F.col("drop_count").cast("int").alias("drop_count"),
    )


def corrections(published: DataFrame) -> DataFrame:
    """The published minutes that late readings have changed."""
    return published.where("late_readings > 0").drop("window_day")


# DuckDB statement of the corrected minutes, used in tests.
CORRECTIONS_SQL = f"""
WITH timed AS (SELECT *, floor(epoch_us({EVENT_TIME_SQL}) / 60000000) * 60 AS start_s FROM signal_readings)
SELECT site_id, city, to_timestamp(start_s) AS window_end,
       count(*) FILTER (WHERE epoch_us(arrival_time) >= (start_s + 180) * 1000000) AS late_readings,
       avg(latency_ms) FILTER (WHERE NOT isnan(latency_ms)) AS avg_latency_ms,
       avg(throughput_mbps) FILTER (WHERE NOT isnan(throughput_mbps)) AS avg_throughput,
       max(packet_loss_pct) FILTER (WHERE NOT isnan(packet_loss_pct)) AS max_packet_loss,
       CAST(count(*) FILTER (WHERE network_drop) AS INTEGER) AS drop_count
FROM timed WHERE start_s IS NOT NULL
GROUP BY site_id, city, start_s
HAVING late_readings > 0
"""
