"""Batch jobs over the input tables in one folder.

Each job reads the tables it needs from ``folder`` (``<folder>/<name>.parquet``)
and returns the product as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..operators import alerts as alert_ops
from ..operators import changes, cities, co_failures, coverage, episodes, health, limits, neighbours, regions, registry, reports, rules, schema_drift, series
from ..operators.dedup import dedup_readings, first_arrivals, redelivered_readings
from ..plans.views import register_views, view_row_counts
from ..sources import archive, envelopes, payloads, producer
from ..sources.archive_source import ArchiveSource
from ..sources.tables import load


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "signal_readings")


# --- health and density -------------------------------------------------------

def site_health(spark, folder):
    """Per site, city and one-minute arrival window: means, worst loss, drops."""
    return health.site_health(_readings(spark, folder))


def site_health_event_time(spark, folder):
    """Site health windowed by the reading's own event time; untimed rows left out."""
    return health.site_health(_readings(spark, folder), time_col="event_time")


def site_health_sliding(spark, folder, window: str = "5 minutes", slide: str = "1 minute"):
    """Site health over five-minute arrival windows starting every minute, for smoother dashboards."""
    return health.site_health_sliding(_readings(spark, folder), window=window, slide=slide)


def geo_density(spark, folder):
    """Readings per site location per five-minute arrival window."""
    return health.geo_density(_readings(spark, folder))


def geo_density_event_time(spark, folder):
    return health.geo_density(_readings(spark, folder), time_col="event_time")


def signal_heatmap(spark, folder, cell_deg: float = 0.1, window: str = "5 minutes"):
    """Count, mean latency and throughput and anomaly share per 0.1-degree cell and window."""
    return health.signal_heatmap(_readings(spark, folder), cell_deg=cell_deg, window=window)


HEALTH_INPUT = ("record_id", "site_id", "city", "latency_ms", "throughput_mbps", "packet_loss_pct", "network_drop", "arrival_time")


def site_health_dedup(spark, folder):
    """Site health counting each record id once (earliest arrival).

    Only the columns health needs are carried through the shuffle on record_id.
    """
    return health.site_health(first_arrivals(_readings(spark, folder).select(*HEALTH_INPUT)))


def site_degraded_minutes(spark, folder):
    return reports.site_degraded_minutes(health.site_health(_readings(spark, folder)))


# --- rules, anomalies and alerts ---------------------------------------------

def anomalies(spark, folder):
    return rules.anomalies(_readings(spark, folder))


def anomalies_custom_thresholds(spark, folder, latency_ms: float = 100.0, packet_loss_pct: float = 2.0, throughput_mbps: float = 10.0):
    return rules.anomalies(_readings(spark, folder), rules.Thresholds(latency_ms, packet_loss_pct, throughput_mbps))


def breaches(spark, folder):
    r = _readings(spark, folder)
    return rules.with_breaches(r).select("record_id", "arrival_time", "breaches")


def alert_messages(spark, folder):
    return alert_ops.alerts(_readings(spark, folder))


def alerts_from_anomalies(spark, folder):
    """Alerts rendered from anomaly rows, which carry event_time but no timestamp text."""
    anomaly_rows = rules.anomalies(_readings(spark, folder))
    return alert_ops.alerts(anomaly_rows)


def alert_counts(spark, folder):
    return alert_ops.alert_counts(_readings(spark, folder))


def alert_counts_per_interval(spark, folder):
    return alert_ops.alert_counts_per_interval(_readings(spark, folder))


def alerts_from_latest(spark, folder, start_at: str = "2024-03-01T00:00:00Z"):
    return alert_ops.alerts_from(_readings(spark, folder), start_at)


def alerts_dedup(spark, folder):
    return alert_ops.alerts(dedup_readings(_readings(spark, folder)))


def rule_breach_counts(spark, folder):
    return reports.rule_breach_counts(_readings(spark, folder))


def anomalies_by_network_type(spark, folder):
    return limits.anomalies_by_network_type(_readings(spark, folder), load(spark, folder, "cell_sites"), load(spark, folder, "threshold_overrides"))


def alerts_by_network_type(spark, folder):
    r = limits.with_limits(limits.with_sla_tier(_readings(spark, folder), load(spark, folder, "cell_sites")), load(spark, folder, "threshold_overrides"))
    breaching = r.where(limits.is_anomalous_at_limits()).withColumn("breaches", limits.breaches_at_limits())
    return alert_ops.render_alerts(breaching)


def site_tier_health(spark, folder):
    r = limits.with_limits(limits.with_sla_tier(_readings(spark, folder), load(spark, folder, "cell_sites")), load(spark, folder, "threshold_overrides"))
    return r.groupBy("sla_tier", utc_date("arrival_time").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(rules.is_anomalous()).alias("anomalous_default"),
        F.count_if(limits.is_anomalous_at_limits()).alias("anomalous_tuned"),
    )


def tuned_thresholds(spark, folder):
    r = limits.with_sla_tier(_readings(spark, folder), load(spark, folder, "cell_sites"))
    return reports.tuned_thresholds(r)


# --- reports -----------------------------------------------------------------

def daily_site_summary(spark, folder):
    return reports.daily_site_summary(_readings(spark, folder))


def worst_sites_daily_top10(spark, folder):
    return reports.worst_sites_daily(_readings(spark, folder), k=10)


def network_type_health(spark, folder):
    return reports.network_type_health(_readings(spark, folder))


def site_latency_percentiles(spark, folder):
    return reports.latency_percentiles(_readings(spark, folder))


def distinct_readings_per_site_approx(spark, folder):
    return reports.distinct_readings_per_site(_readings(spark, folder))


def distinct_sites_per_window_approx(spark, folder):
    return reports.distinct_sites_per_window(_readings(spark, folder))


def event_time_daily_counts(spark, folder):
    return reports.event_time_daily_counts(_readings(spark, folder))


def history_daily_speed_range(spark, folder):
    return reports.history_daily_speed_range(_readings(spark, folder))


def late_readings(spark, folder, delay_seconds: float = 120.0):
    return reports.late_readings(_readings(spark, folder), delay_seconds)


def arrival_lag_stats(spark, folder):
    return reports.arrival_lag_stats(_readings(spark, folder))


def city_health_normalized(spark, folder):
    return cities.city_health_normalized(_readings(spark, folder))


def degradation_episodes(spark, folder, gap_seconds: int = 300):
    return episodes.degradation_episodes(_readings(spark, folder), gap_seconds)


def dense_region_clusters(spark, folder):
    return regions.dense_region_clusters(_readings(spark, folder))


# --- resends -----------------------------------------------------------------

def dedup_readings_job(spark, folder):
    return dedup_readings(_readings(spark, folder))


def redelivered_readings_job(spark, folder):
    return redelivered_readings(_readings(spark, folder))


# --- registry ------------------------------------------------------------------

def enrich_sites(spark, folder):
    return registry.enrich_sites(_readings(spark, folder), load(spark, folder, "cell_sites"))


def unknown_sites(spark, folder):
    return registry.unknown_sites(_readings(spark, folder), load(spark, folder, "cell_sites"))


def site_attribute_drift(spark, folder):
    return registry.site_attribute_drift(_readings(spark, folder))


def unsupported_network_readings(spark, folder):
    return registry.unsupported_network_readings(_readings(spark, folder), load(spark, folder, "cell_sites"))


def silent_sites(spark, folder):
    return registry.silent_sites(_readings(spark, folder), load(spark, folder, "cell_sites"))


# --- raw payloads ----------------------------------------------------------------

def parse_readings(spark, folder):
    return payloads.parse_readings(load(spark, folder, "signal_raw"))


def rejected_payloads(spark, folder):
    return payloads.rejected_payloads(load(spark, folder, "signal_raw"))


def ingest_counts(spark, folder):
    raw = load(spark, folder, "signal_raw")
    checked = payloads.with_acceptance(raw)
    return checked.groupBy(utc_date("arrival_time").alias("arrival_date"), "shard_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("_accepted")).alias("accepted"),
        F.count_if(~F.col("_accepted")).alias("rejected"),
    )


def encode_readings(spark, folder):
    return producer.encode_readings(_readings(spark, folder))


# --- envelopes ---------------------------------------------------------------------

def unwrap_envelopes(spark, folder):
    return envelopes.unwrap_envelopes(load(spark, folder, "delivery_batches"))


def envelope_rejects(spark, folder):
    return envelopes.envelope_rejects(load(spark, folder, "delivery_batches"))


def envelope_counts(spark, folder):
    el = envelopes.parsed_elements(load(spark, folder, "delivery_batches"), outer=True)
    present = F.col("element_index").isNotNull()
    return el.groupBy("request_id").agg(
        F.count_if(present).alias("processed"),
        F.count_if(present & F.col("accepted") & rules.is_anomalous()).alias("alerted"),
        F.count_if(present & ~F.col("accepted")).alias("rejected"),
    )


def envelope_alert_job(spark, folder):
    """Unwrap each invocation's records, parse them and render one alert per breaching reading."""
    el = envelopes.parsed_elements(load(spark, folder, "delivery_batches")).where("accepted")
    return alert_ops.alerts(el, keys=("request_id", "element_index"))


# --- archive objects -------------------------------------------------------------

def split_archive_records(spark, folder):
    return archive.split_records(load(spark, folder, "archive_objects").select("object_key", "body")).select("object_key", "ordinal", "record")


def read_archive(spark, folder, start_day: str = "2024-02-29", end_day: str = "2024-03-01"):
    return archive.read_archive(load(spark, folder, "archive_objects"), start_day, end_day)


def archive_rejects(spark, folder):
    return archive.archive_rejects(load(spark, folder, "archive_objects"))


def archive_daily_counts(spark, folder):
    return archive.archive_daily_counts(load(spark, folder, "archive_objects"))


def archive_site_health_event_time(spark, folder):
    recs = archive.read_archive(load(spark, folder, "archive_objects"))
    return health.site_health(recs, time_col="event_time")


def archive_source(spark, path, start_day: str = "2024-02-29", end_day: str = "2024-03-01"):
    """Payloads of the archive's gzip files at ``path`` in folders of a range of days."""
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("signal_archive").options(path=path, start_day=start_day, end_day=end_day).load()


# --- SQL views ---------------------------------------------------------------------

def adhoc_sql_views(spark, folder):
    """Register every product as a SQL view and report each view's row count through SQL."""
    names = register_views({name: job(spark, folder) for name, job in VIEWS.items()})
    return view_row_counts(spark, names)


def match_registry_history(spark, folder):
    """Each reading with the registry entry in force when it was taken, to tell site moves from drift."""
    return registry.match_registry_history(_readings(spark, folder), load(spark, folder, "site_versions"))


def alert_delivery_log(spark, folder):
    """Each alert with its delivery attempts and their outcomes, to audit the sender."""
    return alert_ops.alert_delivery_log(_readings(spark, folder), load(spark, folder, "alert_deliveries"))


def problem_areas(spark, folder, min_share: float = 0.25):
    """Where and when neighbouring cells had many anomalies, one row per area."""
    return regions.problem_areas(_readings(spark, folder), min_share)


def nearest_healthy_sites(spark, folder, k: int = 3):
    """For each site and minute with a drop, the nearest sites that were healthy and could take over."""
    return neighbours.nearest_healthy_sites(_readings(spark, folder), load(spark, folder, "cell_sites"), k)


def coverage_map(spark, folder, cells_per_degree: int = 100):
    """Where the signal reaches hour by hour, and how many sites each place hangs on."""
    return coverage.coverage_map(_readings(spark, folder), load(spark, folder, "cell_sites"), cells_per_degree)


def minute_series(spark, folder, limit: int = 5):
    """An unbroken minute series per site for charts and forecasts."""
    return series.minute_series(_readings(spark, folder), limit)


def latency_change_points(spark, folder, slack_ms: float = 50, limit_ms: float = 1000):
    """When each site's latency rose lastingly, and when it came back."""
    return changes.latency_change_points(_readings(spark, folder), slack_ms, limit_ms)


def co_failing_sites(spark, folder, min_minutes: int = 20):
    """Pairs of sites that fail in the same minutes more often than chance allows."""
    return co_failures.co_failing_sites(_readings(spark, folder), min_minutes)


def payload_schema_drift(spark, folder):
    """Unknown keys and changed types in payloads, per shard and arrival day."""
    return schema_drift.payload_schema_drift(load(spark, folder, "signal_raw"))


#: Products of readings whose views have the names of their jobs.
VIEWED = (
    site_health, site_health_event_time, site_health_sliding, geo_density, geo_density_event_time, signal_heatmap, site_health_dedup, site_degraded_minutes,
    anomalies, anomalies_custom_thresholds, breaches, alerts_from_anomalies, alert_counts, alert_counts_per_interval, alerts_from_latest, alerts_dedup,
    rule_breach_counts, anomalies_by_network_type, alerts_by_network_type, site_tier_health, tuned_thresholds,
    daily_site_summary, worst_sites_daily_top10, network_type_health, site_latency_percentiles, distinct_readings_per_site_approx, distinct_sites_per_window_approx,
    event_time_daily_counts, history_daily_speed_range, late_readings, arrival_lag_stats, city_health_normalized, degradation_episodes, dense_region_clusters, problem_areas,
    enrich_sites, match_registry_history, unknown_sites, site_attribute_drift, unsupported_network_readings, silent_sites, alert_delivery_log,
)
VIEWS = {
    "readings": _readings,
    "readings_dedup": dedup_readings_job,
    "redelivered_readings": redelivered_readings_job,
    "alerts": alert_messages,
    **{job.__name__: job for job in VIEWED},
}
