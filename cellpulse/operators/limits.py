"""Per-network-type and per-SLA-tier alert limits.

Each reading gets its own latency, loss and throughput limits: the override of
its (network_type, sla_tier), else the network type's tier-less override, else
the default.  A null limit in an override falls through to the next level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.joins import bounded_broadcast
from .rules import DEFAULT_THRESHOLDS, Thresholds, breach_list, nan_to_null, rule_columns
from functools import reduce
from operator import or_


def with_sla_tier(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``sla_tier`` of the registry row with exactly equal site_id (null when unknown)."""
    tiers = bounded_broadcast(sites.select(F.col("site_id").alias("_tier_site"), "sla_tier"))
    return readings.join(tiers, readings["site_id"] == tiers["_tier_site"], "left").drop("_tier_site")


def with_limits(readings: DataFrame, overrides: DataFrame, defaults: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Add ``latency_limit``, ``loss_limit`` and ``throughput_limit`` per reading.

    ``readings`` must carry ``network_type`` and ``sla_tier``.
    """
    metrics = ("latency_ms", "packet_loss_pct", "throughput_mbps")
    exact = overrides.where(F.col("sla_tier").isNotNull()).select(
        F.col("network_type").alias("_x_net"),
        F.col("sla_tier").alias("_x_tier"),
        *[F.col(m).alias(f"_x_{m}") for m in metrics],
    )
    broad = overrides.where(F.col("sla_tier").isNull()).select(
        F.col("network_type").alias("_b_net"),
        *[F.col(m).alias(f"_b_{m}") for m in metrics],
    )
    exact = bounded_broadcast(exact)
    broad = bounded_broadcast(broad)
    joined = readings.join(
        exact,
        (readings["network_type"] == exact["_x_net"]) & (readings["sla_tier"] == exact["_x_tier"]),
        "left",
    ).join(broad, F.col("network_type") == broad["_b_net"], "left")
    d_lat, d_loss, d_tp = defaults.columns()
    out = joined.withColumns(
        {
            "latency_limit": F.coalesce("_x_latency_ms", "_b_latency_ms", d_lat),
            "loss_limit": F.coalesce("_x_packet_loss_pct", "_b_packet_loss_pct", d_loss),
            "throughput_limit": F.coalesce("_x_throughput_mbps", "_b_throughput_mbps", d_tp),
        }
    )
    return out.drop("_x_net", "_x_tier", "_b_net", *[f"_x_{m}" for m in metrics], *[f"_b_{m}" for m in metrics])


def is_anomalous_at_limits():
    return reduce(or_, rule_columns("latency_limit", "loss_limit", "throughput_limit"))


def anomalies_by_network_type(readings: DataFrame, sites: DataFrame, overrides: DataFrame) -> DataFrame:
    """Readings breaking a rule at their own per-network, per-tier limits."""
    limited = with_limits(with_sla_tier(readings, sites), overrides)
    return limited.where(is_anomalous_at_limits()).select(
        "record_id",
        "site_id",
        "network_type",
        "sla_tier",
        "latency_limit",
        "loss_limit",
        "throughput_limit",
        nan_to_null("latency_ms").alias("latency_ms"),
        nan_to_null("packet_loss_pct").alias("packet_loss_pct"),
        nan_to_null("throughput_mbps").alias("throughput_mbps"),
        "network_drop",
    )


def breaches_at_limits():
    return breach_list("latency_limit", "loss_limit", "throughput_limit")


# DuckDB statements of the per-network, per-tier limits over the stored tables, used in tests.
_LIMITED_SQL = """
(SELECT r.*, s.sla_tier,
        coalesce(x.latency_ms, b.latency_ms, 150e0) AS latency_limit,
        coalesce(x.packet_loss_pct, b.packet_loss_pct, 3e0) AS loss_limit,
        coalesce(x.throughput_mbps, b.throughput_mbps, 5e0) AS throughput_limit
 FROM signal_readings r
 LEFT JOIN cell_sites s ON r.site_id = s.site_id
 LEFT JOIN threshold_overrides x ON x.sla_tier IS NOT NULL AND r.network_type = x.network_type AND s.sla_tier = x.sla_tier
 LEFT JOIN threshold_overrides b ON b.sla_tier IS NULL AND r.network_type = b.network_type)
"""

_BREAKS_LIMITS_SQL = """(
       coalesce(NOT isnan(latency_ms) AND latency_ms > latency_limit, false)
    OR coalesce(NOT isnan(packet_loss_pct) AND packet_loss_pct > loss_limit, false)
    OR coalesce(NOT isnan(throughput_mbps) AND throughput_mbps < throughput_limit, false)
    OR coalesce(network_drop, false))"""

ANOMALIES_BY_NETWORK_TYPE_SQL = f"""
SELECT record_id, site_id, network_type, sla_tier, latency_limit, loss_limit, throughput_limit,
       CASE WHEN isnan(latency_ms) THEN NULL ELSE latency_ms END AS latency_ms,
       CASE WHEN isnan(packet_loss_pct) THEN NULL ELSE packet_loss_pct END AS packet_loss_pct,
       CASE WHEN isnan(throughput_mbps) THEN NULL ELSE throughput_mbps END AS throughput_mbps,
       network_drop
FROM {_LIMITED_SQL}
WHERE {_BREAKS_LIMITS_SQL}
"""

SITE_TIER_HEALTH_SQL = f"""
SELECT sla_tier,
       DATE '1970-01-01' + CAST(floor(epoch_us(arrival_time) / 86400000000) AS INTEGER) AS arrival_date,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE coalesce(NOT isnan(latency_ms) AND latency_ms > 150, false)
                              OR coalesce(NOT isnan(packet_loss_pct) AND packet_loss_pct > 3, false)
                              OR coalesce(NOT isnan(throughput_mbps) AND throughput_mbps < 5, false)
                              OR coalesce(network_drop, false)) AS BIGINT) AS anomalous_default,
       CAST(count(*) FILTER (WHERE {_BREAKS_LIMITS_SQL}) AS BIGINT) AS anomalous_tuned
FROM {_LIMITED_SQL}
GROUP BY ALL
"""

_LIMIT_BREACHES_SQL = """list_filter([
         CASE WHEN NOT isnan(latency_ms) AND latency_ms > latency_limit
              THEN 'High latency: ' || CAST(latency_ms AS VARCHAR) || ' ms (threshold ' || CAST(latency_limit AS VARCHAR) || ' ms)' END,
         CASE WHEN NOT isnan(packet_loss_pct) AND packet_loss_pct > loss_limit
              THEN 'High packet loss: ' || CAST(packet_loss_pct AS VARCHAR) || '% (threshold ' || CAST(loss_limit AS VARCHAR) || '%)' END,
         CASE WHEN NOT isnan(throughput_mbps) AND throughput_mbps < throughput_limit
              THEN 'Low throughput: ' || CAST(throughput_mbps AS VARCHAR) || ' Mbps (min ' || CAST(throughput_limit AS VARCHAR) || ' Mbps)' END,
         CASE WHEN network_drop THEN 'Network drop detected' END], lambda x: x IS NOT NULL)"""

ALERTS_BY_NETWORK_TYPE_SQL = f"""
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
FROM (SELECT *, {_LIMIT_BREACHES_SQL} AS breaches FROM {_LIMITED_SQL})
WHERE len(breaches) > 0
"""
