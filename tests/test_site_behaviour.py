"""Neighbours, minute series and change points of sites, against plain loops over the same rows."""

import datetime as dt
import math
from collections import defaultdict

import duckdb
import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F
from cellpulse.operators.changes import latency_change_points
from cellpulse.operators.rules import is_anomalous
from cellpulse.operators.series import MINUTE_SERIES_SQL, minute_series
from cellpulse.sources.tables import load

START = dt.datetime(2024, 2, 29, 12)


def distance(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (tuple(map(math.radians, place)) for place in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def nearest_by_hand(readings, sites, k):
    places = {s.site_id: (s.lat, s.lon) for s in sites.collect() if s.lat is not None and s.lon is not None and not math.isnan(s.lat + s.lon)}
    broken, dropped = defaultdict(lambda: defaultdict(bool)), set()
    for site_id, at, drop, anomalous in readings.select("site_id", "arrival_time", "network_drop", is_anomalous()).collect():
        if site_id in places:
            minute = at.replace(second=0, microsecond=0)
            broken[minute][site_id] |= anomalous
            if drop:
                dropped.add((site_id, minute))
    rows = []
    for site_id, minute in dropped:
        healthy = sorted((round(distance(places[site_id], places[other]), 6), other) for other, bad in broken[minute].items() if not bad)
        rows += [(site_id, minute, rank, other, far) for rank, (far, other) in enumerate(healthy[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_minute_series_match_their_statement(spark, data_root, folder):
    path = f"{data_root}/{folder}/signal_readings.parquet"
    con = duckdb.connect()
    con.execute(f"SET TimeZone = 'UTC'; CREATE VIEW signal_readings AS SELECT * FROM read_parquet('{path}')")
    got = minute_series(spark.read.parquet(path))
    assert_same_rows(got.toPandas(), con.execute(MINUTE_SERIES_SQL).df(), got.columns, ("avg_latency_ms", "avg_throughput"))


def test_a_gap_of_years_in_a_series(spark):
    rows = [("a", START, 5.0, None), ("a", START + dt.timedelta(days=800), None, 2.0)]
    readings = spark.createDataFrame(rows, "site_id string, arrival_time timestamp, latency_ms double, throughput_mbps double")
    got = minute_series(readings)
    assert got.count() == 800 * 1440 + 1
    assert got.where("latency_filled").count() == 5 and got.agg(F.sum("readings")).first()[0] == 2


def changes_by_hand(readings, slack, limit):
    values = defaultdict(list)
    for site_id, at, latency in readings.select("site_id", "arrival_time", "latency_ms").collect():
        if latency is not None and not math.isnan(latency):
            values[site_id].append((at, round(100 * latency)))
    rows = []
    for site_id, steps in values.items():
        usual, score, raised = sorted(v for _, v in steps)[(len(steps) - 1) // 2], 0, False
        for at, value in sorted(steps):
            score = min(max(score + value - usual - 100 * slack, 0), 100 * limit)
            if score == (0 if raised else 100 * limit):
                raised = not raised
                rows.append((site_id, at, "up" if raised else "down", usual / 100))
    return sorted(rows, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("chunk", ["7 minutes", "1 hour", "30 days"])
def test_change_points_do_not_depend_on_chunks(spark, data_root, folder, chunk):
    readings = load(spark, f"{data_root}/{folder}", "signal_readings")
    want = changes_by_hand(readings, 50, 1000)
    assert want
    assert sorted(map(tuple, latency_change_points(readings, chunk=chunk).collect()), key=str) == want


def test_change_points_move_the_values_of_a_chunk_once(spark):
    """Readings without a site are one site, and the grouped values serve both passes over them."""
    rows = [(site, START + dt.timedelta(minutes=i), 900.0 if 200 <= i < 230 else 20.0) for site in (None, "", "a") for i in range(600)]
    readings = spark.createDataFrame([*rows, ("a", START, None), (None, START, math.nan)], "site_id string, arrival_time timestamp, latency_ms double")
    got = latency_change_points(readings)
    found = sorted(map(tuple, got.collect()), key=str)
    assert found == changes_by_hand(readings, 50, 1000) and {site for site, *_ in found} == {None, "", "a"}
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("partial_collect_list") == 1 and "ReusedExchange" in plan
