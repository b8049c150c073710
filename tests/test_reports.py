"""Reports without a SQL statement, checked against brute-force versions in pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from cellpulse.functions.times import utc_date
from cellpulse.jobs import batch
from cellpulse.operators import  rules
from cellpulse.sources.tables import load


def _anomalous_pdf(spark, folder):
    r = load(spark, folder, "signal_readings")
    return r.where(rules.is_anomalous()).select("site_id", "arrival_time", rules.nan_to_null("latency_ms").alias("lat"), "network_drop").toPandas()


def brute_episodes(pdf, gap_s=300):
    out = []
    pdf = pdf.assign(site=pdf["site_id"].fillna("␀null␀"))
    for site, g in pdf.groupby("site", sort=False):
        g = g.sort_values("arrival_time")
        current = None
        prev = None
        for row in g.itertuples():
            t = row.arrival_time
            if prev is None or (t - prev).total_seconds() > gap_s:
                if current:
                    out.append(current)
                current = [None if site == "␀null␀" else site, t, t, 0, None, 0]
            current[2] = t
            current[3] += 1
            if row.lat is not None and not (isinstance(row.lat, float) and math.isnan(row.lat)):
                current[4] = row.lat if current[4] is None else max(current[4], row.lat)
            current[5] += 1 if row.network_drop is True else 0
            prev = t
        if current:
            out.append(current)
    return sorted((s or "", str(a), str(b), n, m, d) for s, a, b, n, m, d in out)


def _episode_rows(df):
    return sorted(
        (r.site_id or "", str(pd.Timestamp(r.episode_start)), str(pd.Timestamp(r.episode_end)), r.readings, r.max_latency_ms, r.drop_count)
        for r in df.collect()
    )


def _exact_quantile(values, q):
    v = np.sort(values)
    n = len(v)
    k = max(1, math.ceil(q * n))
    return v[min(k, n) - 1]


def _assert_rank_bound(value, values, q):
    lo = _exact_quantile(values, max(q - 0.01, 0.0))
    hi = _exact_quantile(values, min(q + 0.01, 1.0))
    assert lo <= value <= hi
    assert value in set(values)


def test_latency_percentiles_within_rank_bound(spark, odd):
    got = batch.site_latency_percentiles(spark, odd).toPandas()
    r = load(spark, odd, "signal_readings").select("site_id", utc_date("arrival_time").alias("d"), rules.nan_to_null("latency_ms").alias("v")).toPandas()
    r["site_id"] = r["site_id"].fillna("␀null␀")
    groups = {k: g["v"].dropna().to_numpy() for k, g in r.groupby(["site_id", "d"])}
    assert len(got) == len(groups)
    for row in got.itertuples():
        vals = groups[(row.site_id if row.site_id is not None else "␀null␀", row.arrival_date)]
        assert row.n == len(vals)
        if len(vals) == 0:
            assert row.p50 is None or math.isnan(row.p50)
            continue
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            _assert_rank_bound(v, vals, q)


def test_tuned_thresholds_within_rank_bound(spark, odd):
    got = batch.tuned_thresholds(spark, odd).toPandas()
    sites = load(spark, odd, "cell_sites")
    r = rules  # keep the name for the NaN helper
    joined = load(spark, odd, "signal_readings").join(sites.select("site_id", "sla_tier"), "site_id", "left")
    pdf = joined.select(
        "network_type", "sla_tier",
        r.nan_to_null("latency_ms").alias("lat"), r.nan_to_null("packet_loss_pct").alias("loss"), r.nan_to_null("throughput_mbps").alias("tp"),
    ).toPandas()
    pdf = pdf.fillna({"network_type": "␀null␀", "sla_tier": "␀null␀"})
    groups = {k: g for k, g in pdf.groupby(["network_type", "sla_tier"])}
    assert len(got) == len(groups)
    for row in got.itertuples():
        g = groups[(row.network_type or "␀null␀", row.sla_tier or "␀null␀")]
        assert row.n == len(g)
        for col, q, v in (("lat", 0.99, row.latency_limit), ("loss", 0.99, row.loss_limit), ("tp", 0.01, row.throughput_limit)):
            vals = g[col].dropna().to_numpy()
            if len(vals):
                _assert_rank_bound(v, vals, q)


def test_approximate_distinct_counts_within_five_percent(spark, odd):
    got = batch.distinct_readings_per_site_approx(spark, odd).toPandas()
    r = load(spark, odd, "signal_readings").select("site_id", "record_id", utc_date("arrival_time").alias("d")).toPandas()
    r["site_id"] = r["site_id"].fillna("␀null␀")
    exact = r.groupby(["site_id", "d"]).agg(rows=("record_id", "size"), distinct=("record_id", "nunique"))
    assert len(got) == len(exact)
    for row in got.itertuples():
        e = exact.loc[(row.site_id if row.site_id is not None else "␀null␀", row.arrival_date)]
        assert row.rows == e["rows"]
        assert abs(row.approx_distinct - e["distinct"]) <= 0.05 * e["distinct"]

    windows = batch.distinct_sites_per_window_approx(spark, odd).toPandas()
    r2 = load(spark, odd, "signal_readings").select("site_id", "arrival_time").toPandas()
    r2["w"] = r2["arrival_time"].dt.floor("5min")
    exact2 = r2.groupby("w").agg(readings=("site_id", "size"), sites=("site_id", "nunique"))
    assert len(windows) == len(exact2)
    for row in windows.itertuples():
        e = exact2.loc[pd.Timestamp(row.window_start)]
        assert row.readings == e["readings"]
        assert abs(row.sites - e["sites"]) <= 0.05 * e["sites"] and row.sites <= row.readings


def _brute_regions(cells):
    """Connected components of cells touching in any of the eight directions."""
    cells = set(cells)
    label = {}
    for c in sorted(cells):
        if c in label:
            continue
        stack, members = [c], []
        label[c] = c
        while stack:
            r, k = stack.pop()
            members.append((r, k))
            for dr in (-1, 0, 1):
                for dc in (-1, 0, 1):
                    n = (r + dr, k + dc)
                    if n in cells and n not in label:
                        label[n] = c
                        stack.append(n)
    return label


def test_custom_threshold_law(spark, odd):
    default = batch.anomalies(spark, odd).count()
    same = batch.anomalies_custom_thresholds(spark, odd, 150.0, 3.0, 5.0).count()
    stricter = batch.anomalies_custom_thresholds(spark, odd).count()
    looser = batch.anomalies_custom_thresholds(spark, odd, 200.0, 5.0, 2.0).count()
    assert same == default
    assert looser <= default <= stricter


def test_envelope_counter_laws(spark, odd):
    counts = batch.envelope_counts(spark, odd).toPandas()
    batches = load(spark, odd, "delivery_batches")
    assert sorted(counts["request_id"]) == sorted(r.request_id for r in batches.select("request_id").collect())
    assert (counts["alerted"] + counts["rejected"] <= counts["processed"]).all()
    assert counts["alerted"].sum() == batch.envelope_alert_job(spark, odd).count()
    assert counts["processed"].sum() == batch.unwrap_envelopes(spark, odd).count()
    assert counts["rejected"].sum() == batch.envelope_rejects(spark, odd).count()


def test_ingest_counts_add_up(spark, odd):
    c = batch.ingest_counts(spark, odd).toPandas()
    assert (c["received"] == c["accepted"] + c["rejected"]).all()
    assert c["accepted"].sum() == batch.parse_readings(spark, odd).count()
    assert c["rejected"].sum() == batch.rejected_payloads(spark, odd).count()


def test_views_answer_sql(spark, odd):
    counts = {r.view_name: r.row_count for r in batch.adhoc_sql_views(spark, odd).collect()}
    assert counts["readings"] == load(spark, odd, "signal_readings").count()
    assert counts["anomalies"] == counts["alerts"]
    assert spark.sql("SELECT count(*) FROM site_health").first()[0] == counts["site_health"]
    for job in (batch.degradation_episodes, batch.network_type_health, batch.site_degraded_minutes, batch.rule_breach_counts, batch.late_readings):
        assert counts[job.__name__] == job(spark, odd).count()


def test_site_health_dedup_is_site_health_of_dedup(spark, odd):
    from cellpulse.operators import health
    from cellpulse.operators.dedup import dedup_readings

    got = batch.site_health_dedup(spark, odd)
    want = health.site_health(dedup_readings(load(spark, odd, "signal_readings")))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    alerts_once = batch.alerts_dedup(spark, odd)
    assert alerts_once.count() == alerts_once.select("record_id").distinct().count()
