"""Payload parsing, envelopes and the producer format, against plain-Python readings of the same text."""

import base64
import binascii
import datetime as dt
import json
import math

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from cellpulse.operators.dedup import typed_readings
from cellpulse.schema import NUMBER_FIELDS, READING_FIELDS, STRING_FIELDS
from cellpulse.sources import envelopes, payloads, producer
from cellpulse.sources.raw import from_broker, after_positions
from cellpulse.sources.tables import load


def _nan_only(name):
    if name == "NaN":
        return float("nan")
    raise ValueError(name)


def python_reading(value):
    """The 13 fields of an accepted payload, or None when the payload is rejected."""
    if value is None:
        return None
    text = value.strip(" \t\r\n")
    try:
        obj, end = json.JSONDecoder(parse_constant=_nan_only).raw_decode(text)
    except (ValueError, RecursionError):
        return None
    if end != len(text) or not isinstance(obj, dict):
        return None
    out = {}
    for k in READING_FIELDS:
        x = obj.get(k)
        if x is None:
            out[k] = None
        elif k in STRING_FIELDS:
            if not isinstance(x, str):
                return None
            out[k] = x
        elif k in NUMBER_FIELDS:
            if isinstance(x, bool) or not isinstance(x, (int, float)):
                return None
            out[k] = None if math.isnan(float(x)) else float(x)
        else:
            if not isinstance(x, bool):
                return None
            out[k] = x
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_parse_accepts_exactly_what_a_json_decoder_accepts(spark, request, which):
    raw = load(spark, request.getfixturevalue(which), "signal_raw")
    rows = raw.select("sequence_number", "value").collect()
    want = {}
    for r in rows:
        reading = python_reading(r.value)
        if reading is not None:
            want[r.sequence_number] = reading
    got = payloads.parse_readings(raw).collect()
    assert {r.sequence_number for r in got} == set(want)
    for r in got:
        w = want[r.sequence_number]
        for k in READING_FIELDS:
            assert getattr(r, k) == w[k], (r.sequence_number, k, getattr(r, k), w[k])
    rejected = payloads.rejected_payloads(raw)
    assert rejected.count() + len(got) == len(rows)


# Made-up payloads for the test, one per wire-format case.
CASES = [
    ("{}", True),
    ('{"firmware": "x"}', True),
    ('{"network_drop": true}', True),
    ('{"site_id": null, "network_drop": true}', True),
    ('{"latency_ms": 200}', True),
    ('{"latency_ms": NaN}', True),
    ('{"city": "NaN", "latency_ms": NaN}', True),
    ('  {"latency_ms": 1.5}\n', True),
    ('{"latency_ms": 1, "city": "Cork", "latency_ms": 2.5}', True),
    ('{"latency_ms": "1", "latency_ms": 2.5, "city": "Cork"}', True),
    ('{"latency_ms": 2.5, "latency_ms": "1"}', False),
    ('{"latency_ms": "200"}', False),
    ('{"latency_ms": "None"}', False),
    ('{"network_drop": 1}', False),
    ('{"network_drop": "false"}', False),
    ('{"timestamp": 5}', False),
    ('{"latency_ms": 1.5', False),
    ('[{"latency_ms": 1.5}]', False),
    ("null", False),
    ("", False),
    ("   ", False),
    ('{"a": 1}{"b": 2}', False),
]


def test_wire_format_cases(spark):
    raw = spark.createDataFrame([(str(i), v) for i, (v, _) in enumerate(CASES)], "sequence_number string, value string")
    accepted = {r.sequence_number for r in payloads.parse_readings(raw).collect()}
    for i, (value, ok) in enumerate(CASES):
        assert (str(i) in accepted) == ok, value
    typed = {r.sequence_number: r for r in payloads.parse_readings(raw).collect()}
    assert typed["4"].latency_ms == 200.0
    assert typed["5"].latency_ms is None
    assert typed["6"].city == "NaN" and typed["6"].latency_ms is None
    assert all((typed[i].latency_ms, typed[i].city) == (2.5, "Cork") for i in ("8", "9"))


def test_fail_mode_raises_on_first_rejected_payload(spark):
    raw = spark.createDataFrame([("1", "{}"), ("2", "{")], "sequence_number string, value string")
    with pytest.raises(payloads.RejectedPayloadError):
        payloads.parse_readings(raw, on_error="fail")


def test_encode_then_parse_returns_every_reading(spark, odd):
    readings = load(spark, odd, "signal_readings")
    encoded = producer.encode_readings(readings)
    assert encoded.count() == readings.count()
    assert encoded.where("key IS NULL").count() == 0
    parsed = payloads.parse_readings(encoded.withColumn("sequence_number", encoded["key"]), keep=())
    assert parsed.count() == readings.count()
    want = typed_readings(readings).select(*READING_FIELDS)
    assert_same_rows(parsed.select(*READING_FIELDS).toPandas(), want.toPandas(), READING_FIELDS)


def _python_text(data):
    if data is None:
        return None
    compact = data.replace("\r", "").replace("\n", "")
    try:
        raw = base64.b64decode(compact, validate=True)
    except (binascii.Error, ValueError):
        return None
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_envelopes_against_python_decoding(spark, request, which):
    batches = load(spark, request.getfixturevalue(which), "delivery_batches")
    want = {}
    per_request = {}
    for b in batches.collect():
        try:
            env = json.loads(b.payload)
        except ValueError:
            env = None
        records = env.get("Records") if isinstance(env, dict) else None
        per_request[b.request_id] = [0, 0, 0]
        for i, el in enumerate(records or []):
            data = ((el or {}).get("kinesis") or {}).get("data")
            text = _python_text(data)
            want[(b.request_id, i)] = text
            reading = python_reading(text)
            per_request[b.request_id][0] += 1
            if reading is None:
                per_request[b.request_id][2] += 1
    got = {(r.request_id, r.element_index): r.value for r in envelopes.unwrap_envelopes(batches).collect()}
    assert got == want
    rejects = {(r.request_id, r.element_index) for r in envelopes.envelope_rejects(batches).collect()}
    assert rejects == {k for k, v in want.items() if python_reading(v) is None}


def test_raw_reader_forms(spark, odd, scratch_dir):
    from cellpulse.sources.raw import RAW_COLUMNS, read_raw

    table = read_raw(spark, "parquet", f"{odd}/signal_raw.parquet")
    assert tuple(table.columns) == RAW_COLUMNS
    assert table.count() == load(spark, odd, "signal_raw").count()
    # Made-up payload lines for the test.
    lines = spark.createDataFrame([('{"site_id": "A", "network_drop": true}',), ("{",)], "value string")
    lines.coalesce(1).write.text(f"{scratch_dir}/lines")
    text = read_raw(spark, "text", f"{scratch_dir}/lines")
    assert tuple(text.columns) == RAW_COLUMNS
    assert text.where("arrival_time IS NULL").count() == 0
    parsed = payloads.parse_readings(text)
    assert parsed.count() == 1
    stream = read_raw(spark, "text", f"{scratch_dir}/lines", streaming=True)
    assert stream.isStreaming and tuple(stream.columns) == RAW_COLUMNS
    q = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/ck").trigger(availableNow=True).start(f"{scratch_dir}/out")
    q.awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 2


def test_publish_writes_keyed_rows_or_prints_them(spark, small, scratch_dir, capsys):
    encoded = producer.encode_readings(load(spark, small, "signal_readings"))
    producer.publish(encoded, f"{scratch_dir}/out")
    back = spark.read.json(f"{scratch_dir}/out")
    assert sorted(back.columns) == ["key", "value"]
    assert back.count() == encoded.count()
    producer.publish(encoded, dry_run=True)


def test_repeated_keys_cost_no_envelope_element_in_a_fresh_session(spark):
    session = spark.newSession()
    payload = '{"Records": [{"kinesis": {"data": "e30="}, "eventID": "a", "eventID": "b"}, {"kinesis": {"data": "e30="}}, 5]}'  # made up, with a repeated key
    batches = session.createDataFrame([("r1", payload)], "request_id string, payload string")
    rows = envelopes.unwrap_envelopes(batches).orderBy("element_index").collect()
    assert [(r.element_index, r.value) for r in rows] == [(0, "{}"), (1, "{}"), (2, None)]


def test_a_start_behind_a_broker_offset_reads_all_later_ones(spark):
    rows = [(0, offset, "k", "{}", dt.datetime(2024, 1, 1)) for offset in range(101)]
    broker = spark.createDataFrame(rows, "partition int, offset long, key string, value string, timestamp timestamp")
    raw = from_broker(broker)
    saved = raw.where(F.col("sequence_number").endswith("09")).groupBy("shard_id").agg(F.max("sequence_number").alias("sequence_number"))
    assert after_positions(raw, saved).count() == 91
    assert raw.agg(F.max("sequence_number")).first()[0].endswith("100")
