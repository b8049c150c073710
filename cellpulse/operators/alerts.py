"""Alert rendering and counters.

One alert per reading that breaks at least one rule: the breach list, a
subject cut to 100 characters and a multi-line message.  Missing site and city
print defaults; a missing timestamp or network type prints ``None``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import utc_iso_text
from .rules import ANOMALIES_SQL, Thresholds, breach_list, is_anomalous, limits_of

SUBJECT_LIMIT = 100


def _timestamp_text(df: DataFrame) -> Column:
    if "timestamp" in df.columns:
        return F.col("timestamp")
    # Anomaly-stream rows carry only the parsed instant.
    return utc_iso_text("event_time")


def _network_text(df: DataFrame) -> Column:
    return F.col("network_type") if "network_type" in df.columns else F.lit(None).cast("string")


def render_alerts(with_breach_list: DataFrame, breaches_col: str = "breaches", keys=()) -> DataFrame:
    """Subject and message for rows whose breach list is non-empty; ``keys`` columns lead."""
    df = with_breach_list.where(F.size(breaches_col) > 0)
    site = F.coalesce(F.col("site_id"), F.lit("unknown-site"))
    subject = F.substring(
        F.concat(F.lit("[Signal Alert] "), site, F.lit(" - "), F.size(breaches_col).cast("string"), F.lit(" issue(s) detected")),
        1,
        SUBJECT_LIMIT,
    )
    header = F.array(
        F.concat(F.lit("Site: "), site, F.lit(" ("), F.coalesce(F.col("city"), F.lit("unknown city")), F.lit(")")),
        F.concat(F.lit("Timestamp: "), F.coalesce(_timestamp_text(df), F.lit("None"))),
        F.concat(F.lit("Network type: "), F.coalesce(_network_text(df), F.lit("None"))),
        F.lit(""),
        F.lit("Issues:"),
    )
    lines = F.concat(header, F.transform(F.col(breaches_col), lambda b: F.concat(F.lit("  - "), b)))
    return df.select(*keys, "record_id", "site_id", F.col(breaches_col).alias("breaches"), subject.alias("subject"), F.array_join(lines, "\n").alias("message"))


def alerts(readings: DataFrame, thresholds: Thresholds | None = None, keys=()) -> DataFrame:
    """One alert per breaching reading; repeats give repeated alerts.

    The anomaly filter runs first so healthy readings build no text.
    """
    breaching = readings.where(is_anomalous(thresholds))
    return render_alerts(breaching.withColumn("breaches", breach_list(*limits_of(thresholds))), keys=keys)


def envelope_products(elements: DataFrame, keys=("request_id",)) -> dict[str, DataFrame]:
    """Alerts, rejected elements with their raw data, and counters of parsed envelope elements.

    ``keys`` name the invocation.  One without elements has counters of 0.
    """
    present = F.col("element_index").isNotNull()
    accepted = elements.where(present & F.col("accepted"))
    counters = elements.groupBy(*keys).agg(
        F.count_if(present).alias("processed"),
        F.count_if(present & F.col("accepted") & is_anomalous()).alias("alerted"),
        F.count_if(present & ~F.col("accepted")).alias("rejected"),
    )
    return {
        "alerts": alerts(accepted, keys=(*keys, "element_index")),
        "rejects": elements.where(present & ~F.col("accepted")).select(*keys, "element_index", "data"),
        "counters": counters,
    }


def alert_delivery_log(readings: DataFrame, deliveries: DataFrame, thresholds: Thresholds | None = None) -> DataFrame:
    """Each alerted record_id with every attempt to deliver it, numbered by time.

    ``delivered`` is true on all rows of an alert with a successful attempt.  An
    alert that was never tried has one row without an attempt.
    """
    alerted = readings.where(is_anomalous(thresholds)).groupBy("record_id").agg(F.min("arrival_time").alias("alerted_at"))
    of_alert = Window.partitionBy("record_id")
    attempts = deliveries.select(
        "record_id",
        F.row_number().over(of_alert.orderBy("attempted_at", "attempt_id")).alias("attempt_no"),
        "attempt_id",
        "attempted_at",
        "outcome",
        F.max(F.coalesce(F.col("outcome") == "delivered", F.lit(False))).over(of_alert).alias("delivered"),
    )
    return alerted.join(attempts, "record_id", "left").select(
        "record_id", "alerted_at", "attempt_no", "attempt_id", "attempted_at", "outcome", F.coalesce("delivered", F.lit(False)).alias("delivered")
    )


# DuckDB statement of the delivery log, used in tests.
ALERT_DELIVERY_LOG_SQL = f"""
WITH alerted AS (
  SELECT record_id, min(arrival_time) AS alerted_at FROM signal_readings
  WHERE record_id IN (SELECT record_id FROM ({ANOMALIES_SQL}))
    AND (coalesce(NOT isnan(latency_ms) AND latency_ms > 150, false)
         OR coalesce(NOT isnan(packet_loss_pct) AND packet_loss_pct > 3, false)
         OR coalesce(NOT isnan(throughput_mbps) AND throughput_mbps < 5, false)
         OR coalesce(network_drop, false))
  GROUP BY record_id)
SELECT a.record_id, a.alerted_at,
       CASE WHEN attempt_id IS NOT NULL
            THEN CAST(row_number() OVER (PARTITION BY a.record_id ORDER BY attempted_at, attempt_id) AS INTEGER) END AS attempt_no,
       attempt_id, attempted_at, outcome,
       coalesce(bool_or(outcome = 'delivered') OVER (PARTITION BY a.record_id), false) AS delivered
FROM alerted a LEFT JOIN alert_deliveries d ON d.record_id = a.record_id
"""


def alert_counters(thresholds: Thresholds | None = None) -> list[Column]:
    """processed and alerted aggregate expressions, for agg() or observe()."""
    return [
        F.count(F.lit(1)).alias("processed"),
        F.count_if(is_anomalous(thresholds)).alias("alerted"),
    ]


def alert_counts(readings: DataFrame, thresholds: Thresholds | None = None) -> DataFrame:
    """One row: readings processed and readings that raised an alert (0, 0 when empty)."""
    return readings.agg(*alert_counters(thresholds))


def alert_counts_per_interval(readings: DataFrame, interval: str = "5 seconds", thresholds: Thresholds | None = None) -> DataFrame:
    """Counters per tumbling arrival interval, the alert job's micro-batch cadence."""
    agg = readings.groupBy(F.window("arrival_time", interval).alias("w")).agg(*alert_counters(thresholds))
    return agg.select(F.col("w.start").alias("interval_start"), "processed", "alerted")


def alerts_from(readings: DataFrame, start_at, thresholds: Thresholds | None = None) -> DataFrame:
    """Alerts for readings arriving at or after ``start_at``, skipping the backlog."""
    start = F.lit(start_at).cast("timestamp") if isinstance(start_at, str) else F.lit(start_at)
    return alerts(readings.where(F.col("arrival_time") >= start), thresholds)


# DuckDB statement of the batch counters over the stored readings, used in tests.
ALERT_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS processed,
       CAST(count(*) FILTER (WHERE
            coalesce(NOT isnan(latency_ms) AND latency_ms > 150, false)
         OR coalesce(NOT isnan(packet_loss_pct) AND packet_loss_pct > 3, false)
         OR coalesce(NOT isnan(throughput_mbps) AND throughput_mbps < 5, false)
         OR coalesce(network_drop, false)) AS BIGINT) AS alerted
FROM signal_readings
"""

ALERT_COUNTS_PER_INTERVAL_SQL = """
SELECT to_timestamp(floor(epoch_us(arrival_time) / 5000000) * 5) AS interval_start,
       CAST(count(*) AS BIGINT) AS processed,
       CAST(count(*) FILTER (WHERE
            coalesce(NOT isnan(latency_ms) AND latency_ms > 150, false)
         OR coalesce(NOT isnan(packet_loss_pct) AND packet_loss_pct > 3, false)
         OR coalesce(NOT isnan(throughput_mbps) AND throughput_mbps < 5, false)
         OR coalesce(network_drop, false)) AS BIGINT) AS alerted
FROM signal_readings
GROUP BY ALL
"""

# DuckDB statements of the breach list and the alert text over the stored
# readings, used in tests.  DuckDB prints a double as its shortest round-trip
# decimal, which is the text the alerts use.
_BREACH_LIST_SQL = """list_filter([
         CASE WHEN NOT isnan(latency_ms) AND latency_ms > 150
              THEN 'High latency: ' || CAST(latency_ms AS VARCHAR) || ' ms (threshold 150.0 ms)' END,
         CASE WHEN NOT isnan(packet_loss_pct) AND packet_loss_pct > 3
              THEN 'High packet loss: ' || CAST(packet_loss_pct AS VARCHAR) || '% (threshold 3.0%)' END,
         CASE WHEN NOT isnan(throughput_mbps) AND throughput_mbps < 5
              THEN 'Low throughput: ' || CAST(throughput_mbps AS VARCHAR) || ' Mbps (min 5.0 Mbps)' END,
         CASE WHEN network_drop THEN 'Network drop detected' END], lambda x: x IS NOT NULL)"""

BREACHES_SQL = f"""
SELECT record_id, arrival_time, {_BREACH_LIST_SQL} AS breaches
FROM signal_readings
"""

ALERT_MESSAGES_SQL = f"""
SELECT record_id, site_id, breaches,
       substring('[Signal Alert] ' || coalesce(site_id, 'unknown-site') || ' - '
                 || CAST(len(breaches) AS VARCHAR) || ' issue(s) detected', 1, 100) AS subject,
       array_to_string(list_concat(
         ['Site: ' || coalesce(site_id, 'unknown-site') || ' (' || coalesce(city, 'unknown city') || ')',
          'Timestamp: ' || coalesce(timestamp, 'None'),
          'Network type: ' || coalesce(network_type, 'None'),
          '',
          'Issues:'],
         list_transform(breaches, lambda b: '  - ' || b)), chr(10)) AS message
FROM (SELECT *, {_BREACH_LIST_SQL} AS breaches FROM signal_readings)
WHERE len(breaches) > 0
"""

ALERTS_FROM_LATEST_SQL = ALERT_MESSAGES_SQL.replace(
    "WHERE len(breaches) > 0", "WHERE len(breaches) > 0 AND arrival_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00'"
)

# Alerts over anomaly rows: the Timestamp line prints event_time in UTC with six
# fraction digits, and the Network type line prints None.
ALERTS_FROM_ANOMALIES_SQL = (
    ALERT_MESSAGES_SQL.replace(
        "'Timestamp: ' || coalesce(timestamp, 'None')",
        "'Timestamp: ' || coalesce(strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S.%f+00:00'), 'None')",
    )
    .replace("'Network type: ' || coalesce(network_type, 'None')", "'Network type: None'")
    .replace("FROM signal_readings)", "FROM (" + ANOMALIES_SQL + "))")
)
