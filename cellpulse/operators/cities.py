"""City names cleaned so spelling variants of one city fall in one group."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc_hour_start
from ..functions.workers import clean_city_names
from .rules import Thresholds, is_anomalous, nan_to_null


@lru_cache(maxsize=None)
def _city_key_udf():
    return F.pandas_udf(clean_city_names, "string")


def city_key(city) -> F.Column:
    """Cleaned city name.  Spark has no Unicode normalisation function, so this
    small helper runs on Arrow batches."""
    return _city_key_udf()(F.col(city) if isinstance(city, str) else city)


def city_health_normalized(readings: DataFrame, thresholds: Thresholds | None = None) -> DataFrame:
    """Readings, anomalous readings and mean latency per cleaned city and UTC arrival hour.

    The readings are first aggregated per raw city text and hour inside the
    JVM (with partial aggregation before the shuffle); only those few rows go
    through the Python name cleaner, and are then merged per cleaned name.
    """
    lat = nan_to_null("latency_ms")
    per_raw = readings.groupBy("city", utc_hour_start("arrival_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_anomalous(thresholds)).alias("anomalous"),
        F.sum(lat).alias("_lat_sum"),
        F.count(lat).alias("_lat_n"),
    )
    keyed = per_raw.withColumn("city_key", city_key("city"))
    merged = keyed.groupBy("city_key", "hour_start").agg(
        F.sum("readings").alias("readings"),
        F.sum("anomalous").alias("anomalous"),
        F.sum("_lat_sum").alias("_lat_sum"),
        F.sum("_lat_n").alias("_lat_n"),
    )
    return merged.select(
        "city_key",
        "hour_start",
        F.col("readings").cast("long"),
        F.col("anomalous").cast("long"),
        F.when(F.col("_lat_n") > 0, F.col("_lat_sum") / F.col("_lat_n")).alias("avg_latency_ms"),
    )


# DuckDB statement of the cleaned-city report over the stored readings, used in tests.
CITY_HEALTH_NORMALIZED_SQL = r"""
SELECT lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS city_key,
       to_timestamp(floor(epoch_us(arrival_time) / 3600000000) * 3600) AS hour_start,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE coalesce(NOT isnan(latency_ms) AND latency_ms > 150, false)
                              OR coalesce(NOT isnan(packet_loss_pct) AND packet_loss_pct > 3, false)
                              OR coalesce(NOT isnan(throughput_mbps) AND throughput_mbps < 5, false)
                              OR coalesce(network_drop, false)) AS BIGINT) AS anomalous,
       avg(CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END) AS avg_latency_ms
FROM signal_readings
GROUP BY ALL
"""
