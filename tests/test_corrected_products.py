"""Corrected minutes, the live board, coverage, registry history and replayed payloads, against plain versions over the same rows."""

import datetime as dt
import json
import math
from collections import Counter

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F
from test_payloads import _nan_only, python_reading

from cellpulse.jobs import batch, durable
from cellpulse.operators.coverage import coverage_map
from cellpulse.plans import storage
from cellpulse.schema import NUMBER_FIELDS, READING_FIELDS
from cellpulse.sources import history, payloads
from cellpulse.sources.quarantine import mended_readings, read_quarantine, replay_quarantine
from cellpulse.sources.tables import load
from cellpulse.streaming import site_board as board
from cellpulse.streaming.corrections import CORRECTIONS_SQL
from cellpulse.streaming.site_board import SITE_BOARD_SQL

MEANS = ("avg_latency_ms", "avg_throughput")


def replayed_in_slices(spark, readings, scratch_dir, start, order):
    """Starts a query on each slice of ``readings`` in turn, as if it had been stopped in between."""
    landing = f"{scratch_dir}/in"
    for number, part in enumerate(order):
        readings.where(F.pmod(F.hour("arrival_time"), F.lit(len(order))) == part).coalesce(1).write.parquet(f"{landing}/batch={number}")
        stream = spark.readStream.schema(readings.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)
        query = start(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck")
        query.awaitTermination()
        assert query.exception() is None
        yield part


def covered_by_hand(readings, sites, per_degree):
    """Tries every cell in the rows that a site may reach, all around the earth where there are few."""
    places = {s.site_id: (s.lat, s.lon) for s in sites.collect() if s.lat is not None and s.lon is not None and not math.isnan(s.lat + s.lon)}
    reach = {}
    for r in readings.select("site_id", "arrival_time", "range_km").collect():
        if r.site_id in places and r.range_km is not None and not math.isnan(r.range_km):
            key = r.site_id, r.arrival_time.replace(minute=0, second=0, microsecond=0)
            reach[key] = max(r.range_km, reach.get(key, -1))
    cells = Counter()
    for (site_id, hour), km in reach.items():
        lat, lon = places[site_id]
        rows = math.ceil(km / 111 * per_degree) + 2
        columns = range(-180 * per_degree, 180 * per_degree) if per_degree == 1 else range(math.floor(lon * per_degree) - 4 * rows, math.floor(lon * per_degree) + 4 * rows)
        for row in range(max(math.floor(lat * per_degree) - rows, -90 * per_degree), min(math.floor(lat * per_degree) + rows + 1, 90 * per_degree)):
            for column in columns:
                a, b, across = math.radians(lat), math.radians((row + 0.5) / per_degree), math.radians((column + 0.5) / per_degree - lon)
                h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(across / 2) ** 2
                if 2 * 6371 * math.asin(min(1, math.sqrt(h))) <= km:
                    cells[hour, row, column] += 1
    return cells


def as_counter(covered):
    rows = covered.collect()
    cells = Counter({(r.hour_start, r.cell_row, r.cell_col): r.sites for r in rows})
    assert len(cells) == len(rows)
    return cells


def test_coverage_equals_trying_every_cell(spark, odd):
    readings, sites = load(spark, odd, "signal_readings"), load(spark, odd, "cell_sites")
    got = as_counter(coverage_map(readings, sites))
    assert got and got == covered_by_hand(readings, sites, 100)


def test_coverage_across_the_date_line_and_the_poles(spark):
    """Made-up sites with ranges up to the whole earth."""
    at = dt.datetime(2024, 3, 1, 5, 30)
    places = [("line", 10.0, 179.9, 500.0), ("pole", 89.7, 20.0, 400.0), ("south", -90.0, 0.0, 300.0), ("all", 5.0, 5.0, 30000.0), ("none", 1.0, 1.0, -1.0), ("near", 40.5, -179.5, 0.0), ("lost", None, 3.0, 50.0), ("silent", 2.0, 2.0, math.nan)]
    sites = spark.createDataFrame([p[:3] for p in places], "site_id string, lat double, lon double")
    readings = spark.createDataFrame([(p[0], at, p[3]) for p in places] * 2, "site_id string, arrival_time timestamp, range_km double")
    assert as_counter(coverage_map(readings, sites, 1)) == covered_by_hand(readings, sites, 1)


def mended_by_hand(value):
    """The readings of a payload once its known faults are mended, or None."""
    decoder, text, objects = json.JSONDecoder(parse_constant=_nan_only), value.strip(" \t\r\n"), []
    try:
        while text:
            item, end = decoder.raw_decode(text)
            objects.append(item)
            text = text[end:].lstrip(" \t\r\n")
    except ValueError:
        return None
    if len(objects) == 1 and isinstance(objects[0], list):
        objects = objects[0]
    if not objects or not all(isinstance(item, dict) for item in objects):
        return None
    for item in objects:
        for name in NUMBER_FIELDS:
            if isinstance(item.get(name), str):
                try:
                    item[name] = None if item[name] in ("None", "nan") else json.loads(item[name], parse_constant=str) if item[name] == item[name].strip() else item[name]
                except ValueError:
                    pass
        drop = item.get("network_drop")
        if drop in (1, "true") or drop in (0, "false"):
            item["network_drop"] = drop in (1, "true")
    readings = [python_reading(json.dumps(item)) for item in objects]
    return None if None in readings else readings


# Payloads made up for the test, some with faults that can't be mended.
PLANTED = [
    '{"latency_ms": "1.5e1", "network_drop": 1}', '{"latency_ms": "01"}', '{"latency_ms": " 1"}', '{"latency_ms": "NaN"}', '{"latency_ms": "nan", "lat": "None", "lon": NaN, "city": 1}',
    '{"city": "} {"}{"city": "a\\"}{"} \n {"lat": "2"}', '[{"city": "x"}, {"network_drop": "false"}]', '[{"city": "x"} {"city": "y"}]', '{"a": [{} {}]}', '{"a": [{} {}]} {}', '{},{}', '[]', '[[{}]]',
    '[{}] [{}]', '{} [{}]', '[{}, 1]', '{}] [{}', '{"network_drop": "True"}', '{"network_drop": 2} {}', '{"network_drop": 0.0}', '{"lat": true}', '{"lat": "true"}', '{} {"a"', '', ' ', 'null', '7', '{"a": {"b": {}}}{"lat": "-0.5"}',
]


def test_known_faults_are_mended_whole(spark, odd):
    raw = load(spark, odd, "signal_raw")
    first = raw.limit(1).drop("value", "sequence_number")
    planted = first.crossJoin(spark.createDataFrame([(f"planted-{n:02}", value) for n, value in enumerate(PLANTED)], "sequence_number string, value string")).select(*raw.columns)
    rejected = payloads.rejected_payloads(raw.unionByName(planted))
    got = {(r.sequence_number, r.object_index): {name: r[name] for name in READING_FIELDS} for r in mended_readings(rejected).collect()}
    want = {(r.sequence_number, n): reading for r in rejected.collect() for n, reading in enumerate(mended_by_hand(r.value) or ())}
    assert got == want and len(got) > 20


def test_replay_moves_payloads_once_even_after_a_failure(spark, small, scratch_dir, monkeypatch):
    out, raw = f"{scratch_dir}/history", load(spark, small, "signal_raw")
    typed = durable.history_table(spark, small, out)
    accepted, rejected = typed.count(), payloads.rejected_payloads(raw)
    want = mended_readings(rejected)
    monkeypatch.setattr(storage, "_put_in_place", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        replay_quarantine(spark, out, f"{out}-rejected", raw.schema)
    monkeypatch.undo()
    for _ in range(2):
        replayed = durable.replay_quarantine(spark, small, out)
        assert_same_rows(replayed.toPandas(), want.toPandas(), want.columns)
        assert history.read_history(spark, out, want.schema).count() == accepted + want.count()
        held = read_quarantine(spark, f"{out}-rejected", raw.schema)
        assert held.count() == rejected.count() - want.select("sequence_number").distinct().count()
