"""Inputs in every form they arrive in are read whole.  All payloads here are made up."""

import json

import pytest
from pyspark.sql import functions as F

from cellpulse.functions.payloads import payload_accepted, variant_of_payload
from cellpulse.functions.times import parse_event_time
from cellpulse.jobs import batch, durable, streams
from cellpulse.operators.health import signal_heatmap
from cellpulse.operators.rules import is_anomalous
from cellpulse.sources.envelopes import envelope_elements
from cellpulse.streaming import outputs


@pytest.mark.parametrize(
    "text, accepted",
    [('{"latency_ms":1}', True), (' {"latency_ms":1} ', True), ('{"latency_ms":1}]', False), ('{"latency_ms":1}] junk', False), ('{"latency_ms":1}],[{"latency_ms":1}', False), ('{"a":1},{"a":1}', False), ('{"a":1},5', False), ("[]", False), ("", False)],
)
def test_only_one_whole_object_is_a_payload(spark, text, accepted):
    row = spark.createDataFrame([(text,)], "value string").select(variant_of_payload("value").alias("v")).select(payload_accepted("v"))
    assert row.first()[0] is accepted


def test_an_odd_element_costs_no_other(spark):
    payload = json.dumps({"Records": [5, None, {"kinesis": {"partitionKey": "a", "data": "e30="}}]})
    rows = envelope_elements(spark.createDataFrame([(payload,)], "payload string")).collect()
    assert [(r.element_index, r.data) for r in rows] == [(0, None), (1, None), (2, "e30=")]


def test_a_timestamp_ends_with_its_zone(spark):
    rows = spark.createDataFrame([("2024-02-29T10:00:00Z\n",), ("2024-02-29T10:00:00Z",)], "t string")
    assert [r[0] is None for r in rows.select(parse_event_time("t")).collect()] == [True, False]


def test_a_table_of_several_files_is_streamed_whole(spark, small, scratch_dir):
    readings = spark.read.parquet(f"{small}/signal_readings.parquet")
    readings.repartition(3).write.parquet(f"{scratch_dir}/signal_readings.parquet")
    assert streams.stream_anomalies(spark, scratch_dir).count() == readings.where(is_anomalous()).count()


def test_no_alerts_give_an_empty_table(spark, small, scratch_dir):
    readings = spark.read.parquet(f"{small}/signal_readings.parquet")
    readings.where(~F.coalesce(is_anomalous(), F.lit(False))).write.parquet(f"{scratch_dir}/signal_readings.parquet")
    assert durable.alert_sink(spark, scratch_dir).count() == 0


def test_later_rows_of_a_merged_day_are_merged_too(spark, small, scratch_dir):
    readings = spark.read.parquet(f"{small}/signal_readings.parquet")
    readings.where("hour(arrival_time) < 12").write.parquet(f"{scratch_dir}/morning/signal_readings.parquet")
    durable.merge_readings_by_record_id(spark, f"{scratch_dir}/morning", f"{scratch_dir}/table")
    merged = durable.merge_readings_by_record_id(spark, small, f"{scratch_dir}/table")
    assert merged.count() == readings.select("record_id").distinct().count()


def test_an_absurd_coordinate_stops_no_heat_map(spark, small):
    readings = spark.read.parquet(f"{small}/signal_readings.parquet")
    absurd = readings.limit(1).withColumn("lat", F.lit(1e300))
    assert signal_heatmap(readings.union(absurd)).count() == signal_heatmap(readings).count()


def test_an_archive_gives_back_its_readings(spark, odd, scratch_dir):
    restored = durable.restore_from_archive(spark, odd, "2024-02-28", "2024-03-02", out=scratch_dir)
    parsed = batch.parse_readings(spark, odd)
    assert restored.drop("folder_date").exceptAll(parsed.select(*restored.columns[:-1])).count() == 0
    assert restored.count() == parsed.count()
    assert restored.count() + spark.read.parquet(f"{scratch_dir}/unreadable").count() == spark.read.parquet(f"{odd}/signal_raw.parquet").count()


def test_an_alert_is_sent_once_over_all_runs(spark, small, scratch_dir):
    sent = spark.sparkContext.accumulator(0)
    runs = [durable.alerts_dedup(spark, small, scratch_dir, lambda rows: sent.add(sum(1 for _ in rows))).count() for _ in range(2)]
    assert runs[0] == runs[1] == sent.value == batch.alerts_dedup(spark, small).count()


def test_history_and_quarantine_hold_every_payload(spark, odd, scratch_dir):
    rows = durable.history_table(spark, odd, f"{scratch_dir}/history").count()
    assert rows + spark.read.parquet(f"{scratch_dir}/history-rejected").count() == spark.read.parquet(f"{odd}/signal_raw.parquet").count()


def test_arriving_invocations_give_the_same_products(spark, odd, scratch_dir):
    table = spark.read.parquet(f"{odd}/delivery_batches.parquet")
    for part in (0, 1):
        # The second run goes on from the first one's checkpoint.
        table.where(F.pmod(F.xxhash64("request_id"), F.lit(2)) == part).write.parquet(f"{scratch_dir}/in/part={part}")
        arriving = spark.readStream.schema(table.schema).option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/in")
        outputs.start_envelope_alerts(arriving, scratch_dir, f"{scratch_dir}/ck", outputs.DRAIN).awaitTermination()
    for name, job in {"alerts": batch.envelope_alert_job, "rejects": batch.envelope_rejects, "counters": batch.envelope_counts}.items():
        want, got = job(spark, odd), spark.read.parquet(f"{scratch_dir}/{name}")
        assert got.select(*want.columns).exceptAll(want).count() == 0 and got.count() == want.count(), name
