"""A live board of all registered sites, with the latest minute of health of each.

After every micro-batch the table holds one row per site that has reported: the
parts of its latest minute.  Older minutes can no longer matter, so the table
doesn't grow with the stream, and readings may come in any order.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.health_parts import PART_FIELDS, means, merged_parts, parts_of_readings
from ..operators.rules import Thresholds, limits_of
from ..plans.storage import ensure_folder, remove_own
from .outputs import DRAIN, Trigger, _batch_sink, _overwrite_batch

_STATE = f"site_id string, minute_start timestamp, last_arrival timestamp, {PART_FIELDS}, batch_id long"
#: Earlier boards left in place for those who are still reading them.
KEPT_BOARDS = 10


def latest_minutes(parts: DataFrame) -> DataFrame:
    """The merged parts of each site's latest minute, from parts of any minutes."""
    minutes = parts.groupBy("site_id", "minute_start").agg(F.max("last_arrival").alias("last_arrival"), *merged_parts())
    values = F.struct(*(name for name in minutes.columns if name != "site_id"))
    return minutes.groupBy("site_id").agg(F.max_by(values, "minute_start").alias("latest")).select("site_id", "latest.*")


def start_site_board(readings: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Keep the board's state at ``path``; a repeated micro-batch starts from the same state and replaces its own.

    Boards that this query wrote and that are no longer needed are removed.
    """
    ensure_folder(readings.sparkSession, path)
    written = []

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = session.read.schema(_STATE).parquet(path).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        minute = F.window("arrival_time", "1 minute").start.alias("minute_start")
        fresh = batch.groupBy("site_id", minute).agg(F.max("arrival_time").alias("last_arrival"), *parts_of_readings())
        _overwrite_batch(latest_minutes(before.unionByName(fresh)), path, batch_id)
        written.append(batch_id)
        if len(written) > KEPT_BOARDS:
            remove_own(session, f"{path}/batch_id={written.pop(0)}")

    return _batch_sink("site_board", checkpoint, trigger, readings.where("site_id IS NOT NULL"), write)


def site_board(spark: SparkSession, path: str, sites: DataFrame, thresholds: Thresholds | None = None) -> DataFrame:
    """Every registered site with its place, last arrival and the health of that minute; values are null for a site that never reported."""
    boards = spark.read.schema(_STATE).parquet(path)
    latest = boards.where(F.col("batch_id") == boards.select(F.max("batch_id")).scalar()).withColumns(means())
    latency, loss, throughput = limits_of(thresholds)
    broken = (F.col("avg_latency_ms") > latency, F.col("max_packet_loss") > loss, F.col("avg_throughput") < throughput, F.col("drop_count") > 0)
    degraded = reduce(or_, (F.coalesce(rule, F.lit(False)) for rule in broken))
    health = latest.select("site_id", "last_arrival", "readings", "avg_latency_ms", "avg_throughput", "max_packet_loss", "drop_count", degraded.alias("degraded"))
    return sites.select("site_id", "city", "lat", "lon", "sla_tier").join(health, "site_id", "left")


# DuckDB statement of the board after all readings, used in tests.
SITE_BOARD_SQL = """
WITH latest AS (SELECT site_id, max(arrival_time) AS last_arrival FROM signal_readings GROUP BY site_id),
minute AS (
  SELECT site_id, last_arrival, count(*) AS readings,
         avg(latency_ms) FILTER (WHERE NOT isnan(latency_ms)) AS avg_latency_ms,
         avg(throughput_mbps) FILTER (WHERE NOT isnan(throughput_mbps)) AS avg_throughput,
         max(packet_loss_pct) FILTER (WHERE NOT isnan(packet_loss_pct)) AS max_packet_loss,
         count(*) FILTER (WHERE network_drop) AS drop_count
  FROM signal_readings JOIN latest USING (site_id)
  WHERE floor(epoch_us(arrival_time) / 60000000) = floor(epoch_us(last_arrival) / 60000000)
  GROUP BY site_id, last_arrival)
SELECT s.site_id, city, lat, lon, sla_tier, last_arrival, readings, avg_latency_ms, avg_throughput, max_packet_loss, drop_count,
       CASE WHEN readings > 0 THEN coalesce(avg_latency_ms > 150, false) OR coalesce(max_packet_loss > 3, false)
                                OR coalesce(avg_throughput < 5, false) OR drop_count > 0 END AS degraded
FROM cell_sites s LEFT JOIN minute USING (site_id)
"""
