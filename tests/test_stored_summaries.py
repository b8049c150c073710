"""Latency from stored summaries, and the archive as a source, against plain readings of the same rows."""

import datetime as dt
import gzip
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellpulse.jobs.durable import SPANS
from cellpulse.sources.archive import split_records
from cellpulse.sources.archive_source import Archive, ArchiveSource
from cellpulse.sources.latency_sketches import add_hours, latency_quantiles
from cellpulse.sources.tables import load


def assert_ranks(rows, readings, error=0.01):
    """Every quantile lies within ``error`` of its rank, and every site with a value has its row."""
    values = defaultdict(list)
    for site_id, at, latency in readings.select("site_id", "arrival_time", "latency_ms").collect():
        if latency is not None and latency == latency:
            for start, end in SPANS:
                if start <= at < end:
                    values[start, end, site_id].append(latency)
    assert len(rows) == len(values)
    for r in rows:
        own = sorted(values[r.span_start, r.span_end, r.site_id])
        at_rank = lambda q: own[min(len(own), max(1, -int(-q * len(own) // 1))) - 1]
        assert r.n == len(own)
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert at_rank(q - error) <= value <= at_rank(q + error)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_of_spans_keep_their_ranks(spark, data_root, scratch_dir, folder):
    readings = load(spark, f"{data_root}/{folder}", "signal_readings")
    add_hours(readings, scratch_dir)
    assert_ranks(latency_quantiles(spark, scratch_dir, SPANS).collect(), readings)


def test_a_hot_site_keeps_its_ranks_when_many_hours_merge(spark, scratch_dir):
    """A made-up site with 400,000 readings whose latencies rise from hour to hour."""
    start = F.lit(dt.datetime(2024, 2, 28, 20))
    readings = spark.range(400_000).select(
        F.lit("hot").alias("site_id"), F.timestamp_seconds(F.unix_seconds(start) + (F.col("id") / 2).cast("long")).alias("arrival_time"), (F.col("id") * 7919 % 100_003 + F.col("id") / 4).alias("latency_ms")
    )
    add_hours(readings, scratch_dir)
    assert_ranks(latency_quantiles(spark, scratch_dir, SPANS).collect(), readings)


def test_new_hours_leave_the_others_alone(spark, small, scratch_dir):
    readings = load(spark, small, "signal_readings")
    noon = F.lit(dt.datetime(2024, 2, 29, 12))
    add_hours(readings.where(F.col("arrival_time") < noon), scratch_dir)
    before = {f: os.stat(f"{scratch_dir}/{f}").st_mtime_ns for f in os.listdir(scratch_dir) if f.startswith("hour=")}
    add_hours(readings.where(F.col("arrival_time") >= noon), scratch_dir)
    assert all(os.stat(f"{scratch_dir}/{f}").st_mtime_ns == at for f, at in before.items())
    assert_ranks(latency_quantiles(spark, scratch_dir, SPANS).collect(), readings)


def write_objects(rows, folder):
    for row in rows:
        path = f"{folder}/{row.object_key}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(gzip.compress((row.body or "").encode()))


def records_of(objects):
    return sorted((r.object_key, r.ordinal, r.record) for r in split_records(objects.select("object_key", "body")).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_as_a_table(spark, data_root, scratch_dir, folder):
    spark.dataSource.register(ArchiveSource)
    objects = load(spark, f"{data_root}/{folder}", "archive_objects")
    write_objects(objects.collect(), scratch_dir)
    whole = spark.read.format("signal_archive").load(scratch_dir)
    assert sorted((r.object_key, r.ordinal, r.value) for r in whole.collect()) == records_of(objects)
    days = spark.read.format("signal_archive").options(start_day="2024-02-29", end_day="2024-02-29").load(scratch_dir)
    assert {r.folder_date for r in days.collect()} == {dt.date(2024, 2, 29)}
    assert sorted((r.object_key, r.ordinal, r.value) for r in days.collect()) == records_of(objects.where("year = '2024' and month = '02' and day = '29'"))


def test_only_folders_in_the_range_are_listed(spark, small, scratch_dir):
    write_objects(load(spark, small, "archive_objects").collect(), scratch_dir)
    archive, listed = Archive({"path": scratch_dir, "start_day": "2024-02-29", "end_day": "2024-02-29"}), []
    plain = archive._listed
    archive._listed = lambda folder: listed.append(folder.removeprefix(f"{scratch_dir}/raw")) or plain(folder)
    assert archive.objects()
    assert listed == ["", "/year=2024", "/year=2024/month=02", "/year=2024/month=02/day=29"]


def test_archive_as_a_stream_over_a_restart(spark, small, scratch_dir):
    spark.dataSource.register(ArchiveSource)
    objects = load(spark, small, "archive_objects")
    rows = objects.collect()
    source, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("in", "out", "ck"))
    for part in (rows[::2], rows[1::2], []):
        write_objects(part, source)
        stream = spark.readStream.format("signal_archive").option("settle_seconds", 0).load(source)
        query = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).start(out)
        query.processAllAvailable()
        query.stop()
    assert sorted((r.object_key, r.ordinal, r.value) for r in spark.read.parquet(out).collect()) == records_of(objects)
