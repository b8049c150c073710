"""Removing resent and redelivered readings: one row per record_id, earliest arrival.

Keeping the minimum by arrival time is an aggregate (``min_by``) with map-side
partial aggregation, so it is idempotent, order-free and safe to merge in
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import EVENT_TIME_SQL, parse_event_time
from ..schema import NUMBER_FIELDS, READING_FIELDS
from .alerts import ALERT_MESSAGES_SQL
from .health import SITE_HEALTH_SQL
from .rules import nan_to_null

DEDUP_COLUMNS = READING_FIELDS + ("event_time", "arrival_time")


def typed_readings(readings: DataFrame) -> DataFrame:
    """Stored readings in the typed shape: NaN as null and the parsed event time."""
    cols = [nan_to_null(f).alias(f) if f in NUMBER_FIELDS else F.col(f) for f in READING_FIELDS]
    event = F.col("event_time") if "event_time" in readings.columns else parse_event_time("timestamp")
    return readings.select(*cols, event.alias("event_time"), "arrival_time")


def first_arrivals(readings: DataFrame) -> DataFrame:
    """One row per record_id: the row with the least arrival_time (copies are interchangeable)."""
    cols = [c for c in readings.columns if c != "record_id"]
    kept = readings.groupBy("record_id").agg(F.min_by(F.struct(*cols), F.col("arrival_time")).alias("_r"))
    return kept.select("record_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def dedup_readings(readings: DataFrame) -> DataFrame:
    return first_arrivals(typed_readings(readings)).select(*DEDUP_COLUMNS)


def redelivered_readings(readings: DataFrame) -> DataFrame:
    """Record ids on two or more rows, with copies, distinct arrivals and their span."""
    agg = readings.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("arrival_time").alias("distinct_arrivals"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    )
    return agg.where(F.col("copies") >= 2)


# DuckDB statement of the redelivery report over the stored readings, used in tests.
REDELIVERED_READINGS_SQL = """
SELECT record_id,
       CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT arrival_time) AS BIGINT) AS distinct_arrivals,
       min(arrival_time) AS first_arrival,
       max(arrival_time) AS last_arrival
FROM signal_readings
GROUP BY record_id
HAVING count(*) >= 2
"""


# DuckDB statements of first arrivals and of the products computed on them,
# used in tests.  Rows sharing a record_id's least arrival_time are copies, so
# any one of them may be kept.
_FIRST_ARRIVALS_CTE = """
WITH first_arrivals AS (
  SELECT * EXCLUDE (_rank)
  FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY arrival_time) AS _rank FROM signal_readings)
  WHERE _rank = 1)
"""


def _over_first_arrivals(sql: str) -> str:
    """The statement ``sql`` read over first arrivals instead of every stored reading."""
    if sql.count("FROM signal_readings") != 1:
        raise ValueError("the statement must read signal_readings exactly once")
    return _FIRST_ARRIVALS_CTE + sql.replace("FROM signal_readings", "FROM first_arrivals")


DEDUP_READINGS_SQL = _over_first_arrivals(
    "SELECT "
    + ", ".join(f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS {f}" if f in NUMBER_FIELDS else f for f in READING_FIELDS)
    + f", {EVENT_TIME_SQL} AS event_time, arrival_time FROM signal_readings"
)

SITE_HEALTH_DEDUP_SQL = _over_first_arrivals(SITE_HEALTH_SQL)

ALERTS_DEDUP_SQL = _over_first_arrivals(ALERT_MESSAGES_SQL)
