"""Streams give the batch results, also when stopped and restarted on one checkpoint."""

import os
from collections.abc import Iterator

import pyarrow as pa
from compare import assert_same_rows, rows_of
from pyspark.sql import functions as F

from cellpulse.operators import dedup, rules
from cellpulse.operators.dedup import DEDUP_COLUMNS
from cellpulse.schema import ANOMALY_COLUMNS, STORED_READING_SCHEMA
from cellpulse.sources import payloads
from cellpulse.sources.tables import load
from cellpulse.streaming import outputs


def assert_earliest_copies(got, readings):
    """One row per record_id, each a copy of one of that id's earliest rows."""
    typed = dedup.typed_readings(readings).toPandas()
    first = typed.groupby("record_id")["arrival_time"].transform("min")
    allowed = set(rows_of(typed[typed["arrival_time"] == first], DEDUP_COLUMNS))
    got_rows = rows_of(got.toPandas(), DEDUP_COLUMNS)
    assert len(got_rows) == typed["record_id"].nunique()
    assert len({r[0] for r in got_rows}) == len(got_rows)
    missing = [r for r in got_rows if r not in allowed]
    assert not missing, missing[:3]


def _split_by_arrival(spark, folder, parts, landing):
    """Write the readings as ``parts`` files in arrival order, one per micro-batch."""
    readings = load(spark, folder, "signal_readings")
    readings.repartitionByRange(parts, "arrival_time").write.parquet(landing)
    # A file stream reads by modification time, and files written in parallel end in any order.
    for at, name in enumerate(sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))):
        os.utime(f"{landing}/{name}", (1_700_000_000 + at, 1_700_000_000 + at))
    return readings


def _stream_of(spark, path, schema, files_per_batch=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def test_stream_dedup_equals_batch_dedup_across_restart(spark, odd, scratch_dir):
    landing = f"{scratch_dir}/landing"
    readings = _split_by_arrival(spark, odd, 4, landing)
    files = sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))
    assert len(files) >= 2
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    # First run sees only the first half of the files; the second run resumes.
    first = f"{scratch_dir}/first"
    os.makedirs(first)
    for f in files[: len(files) // 2]:
        os.link(f"{landing}/{f}", f"{first}/{f}")
    q = outputs.start_dedup(_stream_of(spark, first, readings.schema), out, ck)
    q.awaitTermination()
    for f in files[len(files) // 2 :]:
        os.link(f"{landing}/{f}", f"{first}/{f}")
    q = outputs.start_dedup(_stream_of(spark, first, readings.schema), out, ck)
    q.awaitTermination()
    got = spark.read.parquet(out).select(*DEDUP_COLUMNS)
    assert_earliest_copies(got, readings)


def test_stream_dedup_compares_many_ids_in_one_call(spark, scratch_dir, monkeypatch):
    """A call of Python for each record_id would take longer than all other work."""
    calls, ids, copies_in_groups = spark.sparkContext.accumulator(0), 20_000, outputs.earliest_copies

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        calls.add(1)
        return copies_in_groups(batches)

    monkeypatch.setattr(outputs, "earliest_copies", counted)
    made_up = {"record_id": F.concat(F.lit("r"), F.col("id") % ids), "arrival_time": F.timestamp_seconds(F.lit(1_700_000_000) - F.col("id"))}
    readings = spark.range(3 * ids).select(*(made_up.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in STORED_READING_SCHEMA))
    readings.repartition(3).write.parquet(f"{scratch_dir}/in")
    outputs.start_dedup(_stream_of(spark, f"{scratch_dir}/in", readings.schema, 3), f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    assert_earliest_copies(spark.read.parquet(f"{scratch_dir}/out"), readings)
    assert 0 < calls.value <= outputs.COPY_GROUPS


def test_stream_anomalies_equal_batch(spark, odd, scratch_dir):
    readings = load(spark, odd, "signal_readings")
    landing = f"{scratch_dir}/landing"
    readings.repartition(3).write.parquet(landing)
    q = outputs.start_anomalies(_stream_of(spark, landing, readings.schema), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/out")
    assert_same_rows(got.toPandas(), rules.anomalies(readings).toPandas(), ANOMALY_COLUMNS)


def test_stream_parse_splits_every_payload_once(spark, odd, scratch_dir):
    raw = load(spark, odd, "signal_raw")
    landing = f"{scratch_dir}/landing"
    raw.repartition(3).write.parquet(landing)
    typed_path, bad_path = f"{scratch_dir}/typed", f"{scratch_dir}/bad"
    q = outputs.start_parse(_stream_of(spark, landing, raw.schema), typed_path, bad_path, f"{scratch_dir}/ck")
    q.awaitTermination()
    typed = spark.read.parquet(typed_path).drop("batch_id")
    bad = spark.read.parquet(bad_path).drop("batch_id")
    want_typed = payloads.parse_readings(raw)
    want_bad = payloads.rejected_payloads(raw)
    assert typed.count() + bad.count() == raw.count()
    assert_same_rows(typed.toPandas(), want_typed.toPandas(), want_typed.columns)
    assert_same_rows(bad.toPandas(), want_bad.toPandas(), want_bad.columns)


def test_windowed_stream_emits_closed_windows_once_after_restart(spark, scratch_dir):
    """One key, 60-second windows, 2-minute watermark, append mode, four runs on one checkpoint."""
    import datetime as dt

    from cellpulse.schema import STORED_READING_SCHEMA

    landing, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    base = dt.datetime(2024, 1, 1)

    def reading(i, at):
        return (f"r{i}", None, "S1", "C", 1.0, 2.0, "4G", 10.0, 100.0, 0.1, 50.0, 2.0, False, base + at)

    steps = [
        [dt.timedelta(seconds=10), dt.timedelta(seconds=70)],
        [dt.timedelta(seconds=50), dt.timedelta(seconds=210)],
        [dt.timedelta(seconds=20)],
        [dt.timedelta(hours=1)],
    ]
    seen = []
    n = 0
    for k, times in enumerate(steps):
        rows = []
        for t in times:
            rows.append(reading(n, t))
            n += 1
        spark.createDataFrame(rows, STORED_READING_SCHEMA).coalesce(1).write.parquet(f"{landing}/step={k}")
        stream = spark.readStream.schema(STORED_READING_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        q = outputs.start_windowed(outputs.site_health_stream(stream), "health", out, ck)
        q.awaitTermination()
        got = spark.read.parquet(out).select("window_end", "drop_count").toPandas()
        seen.append(sorted(str(t)[11:19] for t in got["window_end"]))
    assert seen[0] == []
    assert seen[1] == ["00:00:00"]
    assert seen[2] == ["00:00:00"]
    assert seen[3] == ["00:00:00", "00:01:00", "00:03:00"]


def test_stream_alerts_send_every_alert_once_and_skip_batches_without_alerts(spark, odd, scratch_dir):
    from cellpulse.operators import alerts as alert_ops

    readings = load(spark, odd, "signal_readings")
    landing = f"{scratch_dir}/landing"
    # One file with only quiet readings, so one micro-batch raises no alert.
    quiet = readings.where(~rules.is_anomalous()).limit(3)
    quiet.coalesce(1).write.parquet(f"{landing}/a")
    readings.coalesce(1).write.parquet(f"{landing}/b")
    src = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)
    acc = spark.sparkContext.accumulator(0)

    def sender(rows):
        for _ in rows:
            acc.add(1)

    q = outputs.start_alerts(src, f"{scratch_dir}/alerts", f"{scratch_dir}/counters", f"{scratch_dir}/ck", outputs.DRAIN, sender=sender)
    q.awaitTermination()
    want = alert_ops.alerts(readings).count()
    assert want > 0
    assert acc.value == want
    counters = spark.read.parquet(f"{scratch_dir}/counters").agg({"processed": "sum"}).first()[0]
    assert counters == readings.count() + 3


def test_event_time_health_drops_what_arrives_behind_the_watermark(spark, scratch_dir):
    """Made-up readings in micro-batches.

    The first moves the clock to 12:05.  The second then closes minutes before
    12:03, so the third can't add to them.
    """
    rows = [
        [("in time", "12:00:10"), ("in time", "12:05:00")],
        [("in time", "12:05:01")],
        [("late", "12:00:20"), ("late", "12:02:59"), ("behind, not late", "12:03:30"), ("in time", "12:30:00")],
        [("clock", "23:00:00")],
    ]
    schema = load(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "signal_readings").schema
    for number, batch in enumerate(rows):
        made = spark.createDataFrame([(site, f"2024-03-01T{at}+00:00") for site, at in batch], "site_id string, timestamp string")
        columns = [F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        made.select(*columns).coalesce(1).write.parquet(f"{scratch_dir}/in/batch={number}")
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
    product = outputs.site_health_stream(stream, time_col="event_time")
    outputs.start_windowed(product, "late_readings", f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/out").selectExpr("site_id", "date_format(window_end, 'HH:mm')").collect()
    assert sorted(map(tuple, got)) == [("behind, not late", "12:03"), ("in time", "12:00"), ("in time", "12:05"), ("in time", "12:30")]
