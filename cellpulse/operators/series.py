"""An unbroken minute series per site, with short gaps filled and marked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rules import nan_to_null

#: Missing minutes are made in runs of this length, so a gap of years is never one array.
RUN = 1440


def minute_series(readings: DataFrame, limit: int = 5) -> DataFrame:
    """One row per site and UTC minute from its first to its last reading.

    Returns site_id, minute_start, readings, avg_latency_ms, avg_throughput,
    latency_filled and throughput_filled.  A mean without a value is copied from
    the latest minute that has its own, at most ``limit`` minutes back, and
    marked.  Readings are averaged before anything is ordered, so a busy
    site has no more rows to order than it has minutes.
    """
    minute = F.floor(F.unix_micros("arrival_time") / 60_000_000)
    means = {"latency": "latency_ms", "throughput": "throughput_mbps"}
    present = readings.groupBy("site_id", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("readings"), *(F.avg(nan_to_null(column)).alias(name) for name, column in means.items())
    )
    in_order = Window.partitionBy("site_id").orderBy("minute")
    latest = {f"last_{name}": F.last(F.when(F.col(name).isNotNull(), F.struct("minute", name)), ignorenulls=True).over(in_order) for name in means}
    known = present.withColumns(latest | {"until": F.coalesce(F.lead("minute").over(in_order), F.col("minute") + 1)})

    runs = known.withColumn("run", F.explode(F.expr(f"sequence(minute, until - 1, {RUN})")))
    rows = runs.withColumn("at", F.explode(F.expr(f"sequence(run, least(run + {RUN}, until) - 1)")))
    own = F.col("at") == F.col("minute")
    values, marks = [], []
    for name, title in (("latency", "avg_latency_ms"), ("throughput", "avg_throughput")):
        last = F.col(f"last_{name}")
        value = F.when(F.col("at") - last["minute"] <= limit, last[name])
        values.append(value.alias(title))
        marks.append((value.isNotNull() & (F.col("at") > last["minute"])).alias(f"{name}_filled"))
    return rows.select("site_id", F.timestamp_seconds(F.col("at") * 60).alias("minute_start"), F.when(own, F.col("readings")).otherwise(0).alias("readings"), *values, *marks)


# DuckDB statement of the series with a limit of five minutes, used in tests.
MINUTE_SERIES_SQL = """
WITH present AS (
  SELECT site_id, CAST(floor(epoch_us(arrival_time) / 60000000) AS BIGINT) AS minute, count(*) AS readings,
         avg(latency_ms) FILTER (NOT isnan(latency_ms)) AS latency, avg(throughput_mbps) FILTER (NOT isnan(throughput_mbps)) AS throughput
  FROM signal_readings GROUP BY ALL
), every AS (
  SELECT site_id, unnest(range(min(minute), max(minute) + 1)) AS minute FROM present GROUP BY site_id
), series AS (
  SELECT e.site_id, e.minute, coalesce(readings, 0) AS readings, latency, throughput,
         last_value(CASE WHEN latency IS NOT NULL THEN {'m': e.minute, 'v': latency} END IGNORE NULLS) OVER w AS l,
         last_value(CASE WHEN throughput IS NOT NULL THEN {'m': e.minute, 'v': throughput} END IGNORE NULLS) OVER w AS t
  FROM every e LEFT JOIN present p ON p.site_id IS NOT DISTINCT FROM e.site_id AND p.minute = e.minute
  WINDOW w AS (PARTITION BY e.site_id ORDER BY e.minute)
)
SELECT site_id, to_timestamp(minute * 60) AS minute_start, CAST(readings AS BIGINT) AS readings,
       CASE WHEN minute - l.m <= 5 THEN l.v END AS avg_latency_ms, CASE WHEN minute - t.m <= 5 THEN t.v END AS avg_throughput,
       coalesce(minute > l.m AND minute - l.m <= 5, false) AS latency_filled, coalesce(minute > t.m AND minute - t.m <= 5, false) AS throughput_filled
FROM series
"""
