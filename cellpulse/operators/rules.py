"""The four quality rules, the anomaly filter and the readable breach list.

R1 latency_ms > latency limit, R2 packet_loss_pct > loss limit, R3
throughput_mbps < throughput floor, R4 network_drop is true.  Comparisons are
strict, and a null or NaN value never breaks its rule.  Limits are Columns, so
the same rules serve fixed defaults and per-reading limits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import decimal_text
from ..functions.times import EVENT_TIME_SQL, parse_event_time
from ..schema import ANOMALY_COLUMNS


@dataclass(frozen=True)
class Thresholds:
    """Alert limits; the defaults are the producer's documented quality limits."""

    latency_ms: float = 150.0
    packet_loss_pct: float = 3.0
    throughput_mbps: float = 5.0

    def columns(self) -> tuple[Column, Column, Column]:
        return (
            F.lit(float(self.latency_ms)),
            F.lit(float(self.packet_loss_pct)),
            F.lit(float(self.throughput_mbps)),
        )


DEFAULT_THRESHOLDS = Thresholds()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def rule_columns(latency_limit=None, loss_limit=None, throughput_limit=None) -> list[Column]:
    """The four rule predicates, each true or false (never null)."""
    d_lat, d_loss, d_tp = DEFAULT_THRESHOLDS.columns()
    lat = _col(latency_limit) if latency_limit is not None else d_lat
    loss = _col(loss_limit) if loss_limit is not None else d_loss
    tp = _col(throughput_limit) if throughput_limit is not None else d_tp
    latency = F.col("latency_ms")
    packet_loss = F.col("packet_loss_pct")
    throughput = F.col("throughput_mbps")
    return [
        F.coalesce(~F.isnan(latency) & (latency > lat), F.lit(False)),
        F.coalesce(~F.isnan(packet_loss) & (packet_loss > loss), F.lit(False)),
        F.coalesce(~F.isnan(throughput) & (throughput < tp), F.lit(False)),
        F.coalesce(F.col("network_drop"), F.lit(False)),
    ]


def limits_of(thresholds: Thresholds | None) -> tuple[Column, Column, Column]:
    return (thresholds or DEFAULT_THRESHOLDS).columns()


def is_anomalous(thresholds: Thresholds | None = None) -> Column:
    """True when a reading breaks at least one rule."""
    return reduce(or_, rule_columns(*limits_of(thresholds)))


def anomalies(readings: DataFrame, thresholds: Thresholds | None = None) -> DataFrame:
    """Readings breaking any rule, in the ten-column anomaly shape.

    Works on stored readings (with ``timestamp`` text) and on typed readings
    that already carry ``event_time``.  NaN metrics are written as null.
    """
    event_time = F.col("event_time") if "event_time" in readings.columns else parse_event_time("timestamp")
    out = []
    for name in ANOMALY_COLUMNS:
        if name == "event_time":
            out.append(event_time.alias(name))
        elif name in ("lat", "lon", "latency_ms", "packet_loss_pct", "throughput_mbps"):
            out.append(nan_to_null(name).alias(name))
        else:
            out.append(F.col(name))
    return readings.where(is_anomalous(thresholds)).select(*out)


def breach_list(latency_limit=None, loss_limit=None, throughput_limit=None) -> Column:
    """Readable text of each broken rule, in rule order; empty for a healthy reading."""
    d_lat, d_loss, d_tp = DEFAULT_THRESHOLDS.columns()
    lat = _col(latency_limit) if latency_limit is not None else d_lat
    loss = _col(loss_limit) if loss_limit is not None else d_loss
    tp = _col(throughput_limit) if throughput_limit is not None else d_tp
    r1, r2, r3, r4 = rule_columns(lat, loss, tp)
    texts = [
        F.when(r1, F.concat(F.lit("High latency: "), decimal_text("latency_ms"), F.lit(" ms (threshold "), decimal_text(lat), F.lit(" ms)"))),
        F.when(r2, F.concat(F.lit("High packet loss: "), decimal_text("packet_loss_pct"), F.lit("% (threshold "), decimal_text(loss), F.lit("%)"))),
        F.when(r3, F.concat(F.lit("Low throughput: "), decimal_text("throughput_mbps"), F.lit(" Mbps (min "), decimal_text(tp), F.lit(" Mbps)"))),
        F.when(r4, F.lit("Network drop detected")),
    ]
    return F.array_compact(F.array(*texts))


def with_breaches(readings: DataFrame, thresholds: Thresholds | None = None, name: str = "breaches") -> DataFrame:
    return readings.withColumn(name, breach_list(*limits_of(thresholds)))


# DuckDB statement of the anomaly filter over the stored readings, used in tests.
# The limits are filled in by ``str.format``: latency, packet loss, throughput.
_ANOMALY_FILTER_WITH_LIMITS_SQL = """(
       coalesce(NOT isnan(latency_ms) AND latency_ms > {latency}, false)
    OR coalesce(NOT isnan(packet_loss_pct) AND packet_loss_pct > {loss}, false)
    OR coalesce(NOT isnan(throughput_mbps) AND throughput_mbps < {throughput}, false)
    OR coalesce(network_drop, false))"""

# The filter under the default limits: latency above 150 ms, loss above 3% or throughput below 5 Mbps.
ANOMALY_FILTER_SQL = _ANOMALY_FILTER_WITH_LIMITS_SQL.format(latency=150, loss=3, throughput=5)

_ANOMALIES_SQL = """
SELECT record_id, site_id, city,
       CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
       CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
       CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END AS latency_ms,
       CASE WHEN isnan(packet_loss_pct) THEN NULL ELSE packet_loss_pct END AS packet_loss_pct,
       CASE WHEN isnan(throughput_mbps) THEN NULL ELSE throughput_mbps END AS throughput_mbps,
       network_drop,
       {event_time} AS event_time
FROM signal_readings
WHERE {condition}
"""

ANOMALIES_SQL = _ANOMALIES_SQL.format(event_time=EVENT_TIME_SQL, condition=ANOMALY_FILTER_SQL)

# The same filter with latency above 100 ms, loss above 2% or throughput below 10 Mbps.
ANOMALIES_CUSTOM_THRESHOLDS_SQL = _ANOMALIES_SQL.format(
    event_time=EVENT_TIME_SQL,
    condition=_ANOMALY_FILTER_WITH_LIMITS_SQL.format(latency=100.0, loss=2.0, throughput=10.0),
)
