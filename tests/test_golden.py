"""Ten hand-made readings: each rule alone, exact thresholds, nulls, window edges, late arrival."""

import datetime as dt

import pytest

from cellpulse.operators import alerts, health, rules
from cellpulse.schema import STORED_READING_SCHEMA

SITES = {
    "IE-DUB-01": ("Dublin", 53.3498, -6.2603),
    "IE-COR-01": ("Cork", 51.8985, -8.4756),
    "IE-GAL-01": ("Galway", 53.2707, -9.0568),
}

# record_id, event, arrival, site, network, latency, throughput, loss, drop
GOLDEN = [
    ("r01", "00:00:00", "00:00:00", "IE-DUB-01", "5G", 20.0, 100.0, 0.5, False),
    ("r02", "00:00:10", "00:00:10", "IE-DUB-01", "4G", 150.0, 5.0, 3.0, False),
    ("r03", "00:00:59.999999", "00:00:59.999999", "IE-DUB-01", "4G", 151.0, 45.0, 1.0, False),
    ("r04", "00:01:00", "00:01:00", "IE-DUB-01", "5G", 30.0, 200.0, 3.01, False),
    ("r05", "00:00:20", "00:00:20", "IE-COR-01", "5G", 40.0, 4.5, 0.0, False),
    ("r06", "00:00:30", "00:00:30", "IE-COR-01", "5G-mmWave", 10.0, 300.0, 0.25, True),
    ("r07", "00:04:59", "00:04:59", "IE-GAL-01", "4G", 320.5, 1.25, 12.0, True),
    ("r08", "00:05:00", "00:05:00", "IE-GAL-01", "4G", None, None, None, None),
    ("r09", "00:00:40", "00:00:40", "IE-COR-01", "5G", None, 1.5, None, None),
    ("r10", "00:00:50", "00:06:10", "IE-DUB-01", "5G", 59.0, 50.0, 1.5, False),
]


def _at(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-01T{clock}")


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for rid, event, arrival, site, net, lat_ms, tp, loss, drop in GOLDEN:
        city, lat, lon = SITES[site]
        rows.append((rid, f"2024-01-01T{event}+00:00", site, city, lat, lon, net, lat_ms, tp, loss, 100.0, 2.5, drop, _at(arrival)))
    return spark.createDataFrame(rows, STORED_READING_SCHEMA)


def _clock(ts) -> str:
    return ts.strftime("%H:%M:%S")


def test_anomalies_and_counters(golden):
    got = sorted(r.record_id for r in rules.anomalies(golden).collect())
    assert got == ["r03", "r04", "r05", "r06", "r07", "r09"]
    counts = alerts.alert_counts(golden).first()
    assert (counts.processed, counts.alerted) == (10, 6)


def test_breaches_follow_rule_order(golden):
    got = {r.record_id: r.breaches for r in rules.with_breaches(golden).collect()}
    assert got["r01"] == [] and got["r02"] == [] and got["r10"] == []
    assert got["r03"] == ["High latency: 151.0 ms (threshold 150.0 ms)"]
    assert got["r04"] == ["High packet loss: 3.01% (threshold 3.0%)"]
    assert got["r05"] == ["Low throughput: 4.5 Mbps (min 5.0 Mbps)"]
    assert got["r06"] == ["Network drop detected"]
    assert got["r09"] == ["Low throughput: 1.5 Mbps (min 5.0 Mbps)"]
    assert len(got["r07"]) == 4


def test_site_health_by_arrival(golden):
    got = {(r.site_id, _clock(r.window_end)): r for r in health.site_health(golden).collect()}
    assert sorted(got) == sorted(
        [("IE-COR-01", "00:00:00"), ("IE-DUB-01", "00:00:00"), ("IE-DUB-01", "00:01:00"), ("IE-DUB-01", "00:06:00"), ("IE-GAL-01", "00:04:00"), ("IE-GAL-01", "00:05:00")]
    )
    cork = got[("IE-COR-01", "00:00:00")]
    assert (cork.avg_latency_ms, cork.avg_throughput, cork.max_packet_loss, cork.drop_count) == (25.0, 102.0, 0.25, 1)
    dub = got[("IE-DUB-01", "00:00:00")]
    assert (dub.avg_latency_ms, dub.avg_throughput, dub.max_packet_loss, dub.drop_count) == (107.0, 50.0, 3.0, 0)
    empty = got[("IE-GAL-01", "00:05:00")]
    assert (empty.avg_latency_ms, empty.avg_throughput, empty.max_packet_loss, empty.drop_count) == (None, None, None, 0)


def test_site_health_by_event_time(golden):
    got = {(r.site_id, _clock(r.window_end)): r for r in health.site_health(golden, time_col="event_time").collect()}
    assert ("IE-DUB-01", "00:06:00") not in got
    assert got[("IE-DUB-01", "00:00:00")].avg_latency_ms == 95.0


def test_geo_density_by_arrival(golden):
    got = sorted((r.site_id, r.reading_count, _clock(r.window_end)) for r in health.geo_density(golden).collect())
    assert got == [
        ("IE-COR-01", 3, "00:00:00"),
        ("IE-DUB-01", 1, "00:05:00"),
        ("IE-DUB-01", 4, "00:00:00"),
        ("IE-GAL-01", 1, "00:00:00"),
        ("IE-GAL-01", 1, "00:05:00"),
    ]


def test_alert_text_of_every_rule(golden):
    r07 = alerts.alerts(golden).where("record_id = 'r07'").first()
    assert r07.subject == "[Signal Alert] IE-GAL-01 - 4 issue(s) detected"
    assert r07.message == "\n".join(
        [
            "Site: IE-GAL-01 (Galway)",
            "Timestamp: 2024-01-01T00:04:59+00:00",
            "Network type: 4G",
            "",
            "Issues:",
            "  - High latency: 320.5 ms (threshold 150.0 ms)",
            "  - High packet loss: 12.0% (threshold 3.0%)",
            "  - Low throughput: 1.25 Mbps (min 5.0 Mbps)",
            "  - Network drop detected",
        ]
    )


def test_alerts_from_anomaly_rows_print_utc_event_time_and_no_network(golden):
    r03 = alerts.alerts(rules.anomalies(golden)).where("record_id = 'r03'").first()
    lines = r03.message.split("\n")
    assert lines[1] == "Timestamp: 2024-01-01T00:00:59.999999+00:00"
    assert lines[2] == "Network type: None"


def test_custom_thresholds_only_narrow_or_widen(golden):
    default = rules.anomalies(golden).count()
    same = rules.anomalies(golden, rules.Thresholds(150.0, 3.0, 5.0)).count()
    wider = rules.anomalies(golden, rules.Thresholds(400.0, 20.0, 1.0)).count()
    assert same == default and wider <= default
