"""Alert cool-downs and undelivered alerts, against plain replays of the same rows, also over a restart."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellpulse.operators.rules import is_anomalous
from cellpulse.sources.tables import load
from cellpulse.streaming.cooldown import alerts_with_held_back, broken_rules, start_cooldown
from cellpulse.streaming.undelivered import ALERT_SCHEMA, start_first_alerts, start_undelivered

AFTER_ALL = dt.datetime(2024, 3, 20)


def add_slice(df, landing, number):
    """One file that a stream reads as a micro-batch of its own."""
    df.coalesce(1).write.parquet(f"{landing}/batch={number:03}")


def stream_of(spark, schema, landing):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def by_half_day(df, time):
    """``df`` in slices by ``time``."""
    for start in (dt.datetime(2000, 1, 1), dt.datetime(2024, 2, 29), dt.datetime(2024, 2, 29, 12), dt.datetime(2024, 3, 1)):
        end = {dt.datetime(2000, 1, 1): dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 1): AFTER_ALL}.get(start, start + dt.timedelta(hours=12))
        yield df.where((F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end)))


def cooldowns_by_hand(rows, seconds):
    alerts = []
    latest = {}
    for site_id, at, rule in sorted(rows, key=lambda r: r[1]):
        alert = latest.get((site_id, rule))
        if alert is None or (at - alert[2]).total_seconds() >= seconds:
            alert = latest[site_id, rule] = [site_id, rule, at, 0, at]
            alerts.append(alert)
        else:
            alert[3:] = alert[3] + 1, at
    return sorted(map(tuple, alerts), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cooldowns_equal_a_plain_replay_over_a_restart(spark, data_root, scratch_dir, folder):
    readings = load(spark, f"{data_root}/{folder}", "signal_readings")
    slices = list(by_half_day(readings, "arrival_time"))
    landing, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("in", "out", "ck"))
    for number, part in enumerate(slices):
        add_slice(part, landing, number)
        if number in (1, len(slices) - 1):
            drain(start_cooldown(stream_of(spark, readings.schema, landing), out, checkpoint))
        if number == 1:
            running = spark.read.parquet(out).where("not summary").count()
            assert running > 0  # alerts are out before their cool-downs are over
    # A made-up reading that moves the clock past every cool-down.
    late = readings.limit(1).withColumns({"site_id": F.lit("clock"), "network_drop": F.lit(True), "arrival_time": F.lit(AFTER_ALL)})
    add_slice(late, landing, 99)
    drain(start_cooldown(stream_of(spark, readings.schema, landing), out, checkpoint))
    messages = spark.read.parquet(out).where("coalesce(site_id, '') != 'clock'")
    got = sorted(map(tuple, alerts_with_held_back(messages).select("site_id", "rule", "alerted_at", "held_back", "last_breach_at").collect()), key=str)
    assert got == cooldowns_by_hand(broken_rules(readings).collect(), 600)
    assert messages.where("summary and held_back = 0").count() == 0
    assert messages.groupBy("site_id", "rule", "alerted_at", "summary").count().where("count > 1").count() == 0


def test_running_cooldowns_share_timers(spark, small, scratch_dir):
    # Made-up sites that each drop their connection twice within a cool-down.
    readings, sites = load(spark, small, "signal_readings"), 4000
    at = dt.datetime(2024, 3, 1)
    drops = readings.limit(1).withColumns({"latency_ms": F.lit(1.0), "packet_loss_pct": F.lit(0.0), "throughput_mbps": F.lit(99.0), "network_drop": F.lit(True)})
    drops = drops.crossJoin(spark.range(2 * sites)).withColumn("site_id", F.concat(F.lit("made-up-"), (F.col("id") % sites).cast("string")))
    drops = drops.withColumn("arrival_time", F.lit(at) + F.make_interval(mins=F.floor(F.col("id") / sites).cast("int")))
    add_slice(drops.select(*readings.columns), f"{scratch_dir}/in", 0)
    clock = readings.limit(1).withColumns({"site_id": F.lit("clock"), "network_drop": F.lit(True), "arrival_time": F.lit(AFTER_ALL)})
    add_slice(clock, f"{scratch_dir}/in", 1)
    query = start_cooldown(stream_of(spark, readings.schema, f"{scratch_dir}/in"), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    drain(query)
    timers = [progress.stateOperators[0].customMetrics["numRegisteredTimers"] for progress in query.recentProgress if progress.stateOperators]
    assert 0 < sum(timers) < sites / 2, timers
    got = alerts_with_held_back(spark.read.parquet(f"{scratch_dir}/out")).where("site_id != 'clock'")
    assert got.groupBy("rule", "alerted_at", "held_back", "last_breach_at").count().collect() == [("R4", at, 1, at + dt.timedelta(minutes=1), sites)]


def undelivered_by_hand(readings, attempts, seconds=300):
    first, delivered = {}, defaultdict(list)
    for record_id, at in readings.where(is_anomalous()).select("record_id", "arrival_time").collect():
        first[record_id] = min(at, first.get(record_id, at))
    for record_id, at in attempts.where("outcome = 'delivered'").select("record_id", "attempted_at").collect():
        delivered[record_id].append(at)
    return sorted((r, at) for r, at in first.items() if not any(0 <= (d - at).total_seconds() <= seconds for d in delivered[r]))


@pytest.mark.parametrize("folder, attempts_first", [("sf0.001", False), ("odd", True)])
def test_undelivered_alerts_are_reported_once_over_a_restart(spark, data_root, scratch_dir, folder, attempts_first):
    readings, attempts = (load(spark, f"{data_root}/{folder}", name) for name in ("signal_readings", "alert_deliveries"))
    ways = {name: f"{scratch_dir}/{name}" for name in ("readings", "attempts", "alerts", "out", "ck1", "ck2")}

    def run():
        drain(start_first_alerts(stream_of(spark, readings.schema, ways["readings"]), ways["alerts"], ways["ck1"]))
        alerts = spark.readStream.schema(ALERT_SCHEMA).option("maxFilesPerTrigger", 2).parquet(ways["alerts"]).select("record_id", "alerted_at")
        drain(start_undelivered(alerts, stream_of(spark, attempts.schema, ways["attempts"]), ways["out"], ways["ck2"]))
        return spark.read.parquet(ways["out"])

    reading_slices, attempt_slices = list(by_half_day(readings, "arrival_time")), list(by_half_day(attempts, "attempted_at"))
    for number, part in enumerate(attempt_slices if attempts_first else attempt_slices[:2]):
        add_slice(part, ways["attempts"], number)
    for number in (0, 1):
        add_slice(reading_slices[number], ways["readings"], number)
    assert 0 < run().count() < len(undelivered_by_hand(readings, attempts))  # reported as their limits pass, not at the end
    for number in (2, 3):
        add_slice(reading_slices[number], ways["readings"], number)
        if not attempts_first:
            add_slice(attempt_slices[number], ways["attempts"], number)
    # Made-up rows that move both clocks past every limit.
    add_slice(readings.limit(1).withColumns({"record_id": F.lit("clock"), "network_drop": F.lit(True), "arrival_time": F.lit(AFTER_ALL)}), ways["readings"], 99)
    add_slice(attempts.limit(1).withColumns({"record_id": F.lit("clock"), "outcome": F.lit("delivered"), "attempted_at": F.lit(AFTER_ALL)}), ways["attempts"], 99)
    assert sorted(map(tuple, run().select("record_id", "alerted_at").collect())) == undelivered_by_hand(readings, attempts)
