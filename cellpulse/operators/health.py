"""Windowed health products: site health, geo density and the signal heat map.

Windows are tumbling and aligned to the epoch.  ``window_end`` holds the window
START, the name the reading pipeline has always used for it.  By default
windows follow ``arrival_time`` (when a reading entered the stream), so no
reading is ever late; pass ``time_col="event_time"`` to follow the device clock.
Each aggregate is a single hash aggregation with map-side partial aggregation,
so a hot site is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import EVENT_TIME_SQL, parse_event_time
from .rules import Thresholds, is_anomalous, nan_to_null

SITE_HEALTH_WINDOW = "60 seconds"
SLIDING_HEALTH_WINDOW = "5 minutes"
SLIDING_HEALTH_SLIDE = "1 minute"
GEO_DENSITY_WINDOW = "5 minutes"
HEATMAP_WINDOW = "5 minutes"


def with_event_time(readings: DataFrame) -> DataFrame:
    if "event_time" in readings.columns:
        return readings
    return readings.withColumn("event_time", parse_event_time("timestamp"))


def _timed(readings: DataFrame, time_col: str) -> DataFrame:
    return with_event_time(readings) if time_col == "event_time" else readings


def site_health(readings: DataFrame, time_col: str = "arrival_time", window: str = SITE_HEALTH_WINDOW, keep_window: bool = False) -> DataFrame:
    """Per site, city and window: mean latency, mean throughput, worst loss, drop count.

    Rows with a null time fall in no window and are left out.
    """
    df = _timed(readings, time_col)
    agg = df.groupBy("site_id", "city", F.window(time_col, window).alias("window")).agg(
        F.avg(nan_to_null("latency_ms")).alias("avg_latency_ms"),
        F.avg(nan_to_null("throughput_mbps")).alias("avg_throughput"),
        F.max(nan_to_null("packet_loss_pct")).alias("max_packet_loss"),
        F.count_if(F.coalesce(F.col("network_drop"), F.lit(False))).cast("int").alias("drop_count"),
    )
    cols = ["site_id", "city", "avg_latency_ms", "avg_throughput", "max_packet_loss", "drop_count", F.col("window.start").alias("window_end")]
    if keep_window:
        cols.append("window")
    return agg.select(*cols)


def site_health_sliding(readings: DataFrame, window: str = SLIDING_HEALTH_WINDOW, slide: str = SLIDING_HEALTH_SLIDE, time_col: str = "arrival_time") -> DataFrame:
    """Site health over sliding windows (five minutes every minute by default).

    Each reading falls in window/slide overlapping windows; the expansion runs
    inside the scan stage, before the partial aggregation, so the shuffle
    carries one partial row per site, city and window per task.  Unlike
    ``site_health`` the window columns are its true start and end.
    """
    df = _timed(readings, time_col)
    agg = df.groupBy("site_id", "city", F.window(time_col, window, slide).alias("window")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(nan_to_null("latency_ms")).alias("avg_latency_ms"),
        F.avg(nan_to_null("throughput_mbps")).alias("avg_throughput"),
        F.max(nan_to_null("packet_loss_pct")).alias("max_packet_loss"),
        F.count_if(F.coalesce(F.col("network_drop"), F.lit(False))).alias("drop_count"),
    )
    return agg.select(
        "site_id", "city", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "readings", "avg_latency_ms", "avg_throughput", "max_packet_loss", "drop_count",
    )


def geo_density(readings: DataFrame, time_col: str = "arrival_time", window: str = GEO_DENSITY_WINDOW) -> DataFrame:
    """Readings per exact (site_id, lat, lon) per window; repeats and null metrics count."""
    df = _timed(readings, time_col)
    agg = df.groupBy("site_id", "lat", "lon", F.window(time_col, window).alias("window")).agg(
        F.count(F.lit(1)).cast("int").alias("reading_count")
    )
    return agg.select("site_id", "lat", "lon", "reading_count", F.col("window.start").alias("window_end"))


def grid_cell(coord: str, cell_deg: float):
    """Grid index of a coordinate with at most four decimals, computed exactly; null for values no grid can hold."""
    units = int(round(cell_deg * 10_000))
    e = F.round(F.col(coord) * F.lit(10_000)).try_cast("long")
    return F.floor(e / F.lit(units)).cast("long")


def signal_heatmap(readings: DataFrame, cell_deg: float = 0.1, window: str = HEATMAP_WINDOW, time_col: str = "arrival_time", thresholds: Thresholds | None = None) -> DataFrame:
    """Count, mean latency, mean throughput and anomaly share per grid cell and window.

    Readings without coordinates, or with absurd ones like 1e300, are left out.
    """
    df = _timed(readings, time_col).where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    df = df.where(grid_cell("lat", cell_deg).isNotNull() & grid_cell("lon", cell_deg).isNotNull())
    agg = df.groupBy(
        grid_cell("lat", cell_deg).alias("cell_row"),
        grid_cell("lon", cell_deg).alias("cell_col"),
        F.window(time_col, window).alias("window"),
    ).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.avg(nan_to_null("latency_ms")).alias("avg_latency_ms"),
        F.avg(nan_to_null("throughput_mbps")).alias("avg_throughput"),
        F.avg(is_anomalous(thresholds).cast("double")).alias("anomaly_share"),
    )
    return agg.select("cell_row", "cell_col", F.col("window.start").alias("window_start"), "reading_count", "avg_latency_ms", "avg_throughput", "anomaly_share")


# DuckDB statement of site health over the stored readings, used in tests.
SITE_HEALTH_SQL = """
SELECT site_id, city,
       avg(CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END) AS avg_latency_ms,
       avg(CASE WHEN isnan(throughput_mbps) THEN NULL ELSE throughput_mbps END) AS avg_throughput,
       max(CASE WHEN isnan(packet_loss_pct) THEN NULL ELSE packet_loss_pct END) AS max_packet_loss,
       CAST(count(*) FILTER (WHERE network_drop) AS INTEGER) AS drop_count,
       to_timestamp(floor(epoch_us(arrival_time) / 60000000) * 60) AS window_end
FROM signal_readings
GROUP BY ALL
"""

# DuckDB statement of site health over five-minute windows starting every
# minute: each reading lies in the windows starting 0 to 4 minutes before the
# start of its own minute.
SITE_HEALTH_SLIDING_SQL = """
SELECT site_id, city, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS readings,
       avg(CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END) AS avg_latency_ms,
       avg(CASE WHEN isnan(throughput_mbps) THEN NULL ELSE throughput_mbps END) AS avg_throughput,
       max(CASE WHEN isnan(packet_loss_pct) THEN NULL ELSE packet_loss_pct END) AS max_packet_loss,
       CAST(count(*) FILTER (WHERE network_drop) AS BIGINT) AS drop_count
FROM (SELECT *, to_timestamp((floor(epoch_us(arrival_time) / 60000000) - minutes_back) * 60) AS window_start
      FROM signal_readings, (SELECT unnest(range(5)) AS minutes_back)
      WHERE arrival_time IS NOT NULL)
GROUP BY site_id, city, window_start
"""

# DuckDB statement of geo density over the stored readings, used in tests.
GEO_DENSITY_SQL = """
SELECT site_id, lat, lon, CAST(count(*) AS INTEGER) AS reading_count,
       to_timestamp(floor(epoch_us(arrival_time) / 300000000) * 300) AS window_end
FROM signal_readings
GROUP BY ALL
"""

# DuckDB statements of the event-time forms, used in tests.
SITE_HEALTH_EVENT_TIME_SQL = f"""
SELECT site_id, city,
       avg(CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END) AS avg_latency_ms,
       avg(CASE WHEN isnan(throughput_mbps) THEN NULL ELSE throughput_mbps END) AS avg_throughput,
       max(CASE WHEN isnan(packet_loss_pct) THEN NULL ELSE packet_loss_pct END) AS max_packet_loss,
       CAST(count(*) FILTER (WHERE network_drop) AS INTEGER) AS drop_count,
       to_timestamp(floor(epoch_us(event_time) / 60000000) * 60) AS window_end
FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM signal_readings)
WHERE event_time IS NOT NULL
GROUP BY ALL
"""

GEO_DENSITY_EVENT_TIME_SQL = f"""
SELECT site_id, lat, lon, CAST(count(*) AS INTEGER) AS reading_count,
       to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS window_end
FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM signal_readings)
WHERE event_time IS NOT NULL
GROUP BY ALL
"""

SIGNAL_HEATMAP_SQL = """
SELECT CAST(floor(round(lat * 10000) / 1000) AS BIGINT) AS cell_row,
       CAST(floor(round(lon * 10000) / 1000) AS BIGINT) AS cell_col,
       to_timestamp(floor(epoch_us(arrival_time) / 300000000) * 300) AS window_start,
       CAST(count(*) AS BIGINT) AS reading_count,
       avg(CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END) AS avg_latency_ms,
       avg(CASE WHEN isnan(throughput_mbps) THEN NULL ELSE throughput_mbps END) AS avg_throughput,
       avg(CASE WHEN coalesce(NOT isnan(latency_ms) AND latency_ms > 150, false)
                  OR coalesce(NOT isnan(packet_loss_pct) AND packet_loss_pct > 3, false)
                  OR coalesce(NOT isnan(throughput_mbps) AND throughput_mbps < 5, false)
                  OR coalesce(network_drop, false) THEN 1.0 ELSE 0.0 END) AS anomaly_share
FROM signal_readings
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
GROUP BY ALL
"""
