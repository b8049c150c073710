"""Payload drift, sites that fail together and the most failing sites, against plain counts."""

import json
from collections import Counter

import duckdb
import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from cellpulse.operators import co_failures
from cellpulse.operators.co_failures import CO_FAILING_SITES_SQL, co_failing_sites, failing_masks, failing_pairs
from cellpulse.operators.rules import is_anomalous
from cellpulse.operators.schema_drift import payload_schema_drift
from cellpulse.schema import NUMBER_FIELDS, READING_FIELDS, STRING_FIELDS
from cellpulse.sources.tables import load
from cellpulse.streaming.top_sites import SUMMARY, start_top_sites, top_sites


def type_of(value):
    kinds = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    return kinds.get(type(value), "number")


def drift_by_hand(raw):
    seen = {}
    for shard_id, at, value in raw.select("shard_id", "arrival_time", "value").collect():
        try:
            payload = json.loads(value.strip(" \t\r\n")) if value else None
        except ValueError:
            continue
        for key, item in payload.items() if isinstance(payload, dict) else ():
            wanted = "string" if key in STRING_FIELDS else "number" if key in NUMBER_FIELDS else "boolean"
            if key not in READING_FIELDS or type_of(item) not in ("null", wanted):
                count, first = seen.get((at.date(), shard_id, key, type_of(item)), (0, at))
                seen[at.date(), shard_id, key, type_of(item)] = count + 1, min(first, at)
    return sorted(((*key, *value) for key, value in seen.items()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_drift(spark, data_root, folder):
    raw = load(spark, f"{data_root}/{folder}", "signal_raw")
    # Payloads made up to drift: case, types, a bare NaN, escapes and a repeated key.
    planted = ['{"Latency_ms": 5, "latency_ms": "5", "city": 7, "x": NaN}', ' {"site_id": NaN, "lat": NaN, "a b": [], "o": {"lat": "t"}} ', '{"\\u006cat": "1", "n": null}', '[{"y": 1}]', '{"z": 1} {"z": 1}', '{"k": 1, "k": "t"}']
    extra = raw.limit(1).drop("value").join(spark.createDataFrame([(v,) for v in planted], "value string")).select(*raw.columns)
    got = payload_schema_drift(raw.unionByName(extra))
    assert got.columns == ["arrival_date", "shard_id", "field", "json_type", "payloads", "first_arrival"]
    assert sorted(map(tuple, got.collect()), key=str) == drift_by_hand(raw.unionByName(extra))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sites_that_fail_together(spark, data_root, folder):
    path = f"{data_root}/{folder}/signal_readings.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW signal_readings AS SELECT * FROM read_parquet('{path}')")
    readings = spark.read.parquet(path)
    for minimum in (20, 3):
        want = con.execute(CO_FAILING_SITES_SQL.replace(">= 20", f">= {minimum}")).df()
        assert_same_rows(co_failing_sites(readings, minimum).toPandas(), want, list(want.columns), ("lift",))
    assert len(want) > 0


def test_rare_failures_form_no_pairs(spark, small):
    readings = load(spark, small, "signal_readings")
    formed = [failing_pairs(failing_masks(readings, minimum)).count() for minimum in (1, 5, 10_000)]
    assert formed[0] > formed[1] >= formed[2] == 0


def test_only_masks_are_moved_to_find_pairs(spark, monkeypatch):
    """60 made-up sites fail together in 5 of 300 minutes; their 1770 pairs must not be formed for each minute."""
    monkeypatch.setattr(co_failures, "TILE_SITES", 20)
    failed = spark.range(60 * 300).where("id % 300 % 60 = 0 OR id % 300 = id div 300").selectExpr("concat('s', id div 300) AS site_id", "timestamp_seconds(60 * (id % 300)) AS arrival_time")
    readings = failed.selectExpr("*", "200D AS latency_ms", "0D AS packet_loss_pct", "50D AS throughput_mbps", "false AS network_drop")
    pairs = co_failing_sites(readings, 5)
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()
    got = pairs.collect()
    assert len({(r.site_a, r.site_b) for r in got}) == len(got) == 60 * 59 // 2
    assert all(r.site_a < r.site_b and r.minutes_both == 5 for r in got)
    assert {(r.minutes_a, r.minutes_b) for r in got if r.site_a == "s0"} == {(5, 6)}


@pytest.mark.parametrize("error", [0.001, 0.05])
def test_top_sites_keep_their_bounds_over_restarts(spark, data_root, scratch_dir, error):
    readings = load(spark, f"{data_root}/sf0.01", "signal_readings")
    landing, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("in", "out", "ck"))
    for number in range(4):
        readings.where(F.pmod(F.xxhash64("record_id"), F.lit(4)) == number).coalesce(1).write.parquet(f"{landing}/batch={number}")
        if number % 2:
            stream = spark.readStream.schema(readings.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)
            start_top_sites(stream, out, checkpoint, error=error).awaitTermination()
    true = Counter(r.site_id for r in readings.where(is_anomalous()).select("site_id").collect() if r.site_id is not None)
    listed = {r.site_id: (r.lower_count, r.upper_count) for r in top_sites(spark, out, error).collect()}
    assert all(low <= true[site] <= high and high - low <= error * true.total() < high for site, (low, high) in listed.items())
    assert {site for site, n in true.items() if n > error * true.total()} <= set(listed)
    summary = spark.read.schema(SUMMARY).parquet(out).groupBy("batch_id").count().collect()
    assert len(summary) == 4 and all(r["count"] <= 1 / error for r in summary)
