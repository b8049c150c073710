"""Streaming outputs of the reading products.

Every output is an append-only query with a checkpoint of its own, so it can
be stopped and restarted alone.  File sinks commit each micro-batch through
their metadata log (exactly once); outputs written from ``foreachBatch``
replace the micro-batch's own partition (``batch_id=N``), so a replayed batch
overwrites rather than repeats.

Windowed outputs carry a watermark on their clock column; a window is emitted
once, when the watermark passes its end.  On an arrival-time clock no reading
is late.  A finite replay closes its last windows only when a later reading
(or a heartbeat reading) moves the clock past them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.workers import earliest_copies
from ..operators import alerts as alert_ops
from ..operators import episodes, health, rules
from ..operators.dedup import DEDUP_COLUMNS, typed_readings
from ..operators.registry import enrich_sites
from ..sources import archive, envelopes, history, payloads
from ..sources.alert_sink import Sender, deliver

DEFAULT_DELAY = "2 minutes"


@dataclass(frozen=True)
class Trigger:
    """How often micro-batches run: ``available_now`` drains the input and stops."""

    processing_time: str | None = None
    available_now: bool = False

    def kwargs(self) -> dict:
        if self.available_now:
            return {"availableNow": True}
        if self.processing_time:
            return {"processingTime": self.processing_time}
        return {}


DRAIN = Trigger(available_now=True)

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started here keep their state in RocksDB, which timers need and which holds more keys than memory; the session's own setting comes back afterwards."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def _file_sink(df: DataFrame, name: str, path: str, checkpoint: str, trigger: Trigger, fmt: str = "parquet", partition_by=(), options: dict | None = None) -> StreamingQuery:
    w = df.writeStream.queryName(name).format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(**trigger.kwargs()).start(path)


def _batch_sink(name: str, checkpoint: str, trigger: Trigger, df: DataFrame, fn) -> StreamingQuery:
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(fn)
    return w.trigger(**trigger.kwargs()).start()


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


# --- windowed products -------------------------------------------------------------

def site_health_stream(readings: DataFrame, time_col: str = "arrival_time", delay: str = DEFAULT_DELAY) -> DataFrame:
    df = health.with_event_time(readings) if time_col == "event_time" else readings
    return health.site_health(df.withWatermark(time_col, delay), time_col=time_col)


def geo_density_stream(readings: DataFrame, time_col: str = "arrival_time", delay: str = DEFAULT_DELAY) -> DataFrame:
    df = health.with_event_time(readings) if time_col == "event_time" else readings
    return health.geo_density(df.withWatermark(time_col, delay), time_col=time_col)


def heatmap_stream(readings: DataFrame, cell_deg: float = 0.1, window: str = health.HEATMAP_WINDOW, delay: str = DEFAULT_DELAY) -> DataFrame:
    return health.signal_heatmap(readings.withWatermark("arrival_time", delay), cell_deg=cell_deg, window=window)


def episodes_stream(readings: DataFrame, gap_seconds: int = episodes.EPISODE_GAP_SECONDS, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Degradation episodes as session windows; each is emitted once it has been quiet for the gap."""
    return episodes.degradation_episodes_by_session(readings.withWatermark("arrival_time", delay), gap_seconds)


def start_windowed(product: DataFrame, name: str, path: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    return _file_sink(product, name, path, checkpoint, trigger)


# --- row-by-row products -----------------------------------------------------------

def start_anomalies(readings: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN, thresholds=None) -> StreamingQuery:
    return _file_sink(rules.anomalies(readings, thresholds), "anomalies", path, checkpoint, trigger)


def start_enrich_sites(readings: DataFrame, sites: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    return _file_sink(enrich_sites(readings, sites), "enrich_sites", path, checkpoint, trigger)


def start_archive(raw: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger(processing_time="60 seconds"), max_records_per_file: int = 500_000) -> StreamingQuery:
    """Every payload as gzip text under ``path/raw/year=/month=/day=``, flushed each trigger."""
    return _file_sink(
        archive.archive_lines(raw),
        "archive",
        f"{path.rstrip('/')}/raw",
        checkpoint,
        trigger,
        fmt="text",
        partition_by=("year", "month", "day"),
        options={"compression": "gzip", "maxRecordsPerFile": max_records_per_file},
    )


def start_history(raw: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    typed = payloads.parse_readings(raw)
    return _file_sink(history.with_arrival_partitions(typed), "history", path, checkpoint, trigger, partition_by=history.PARTITION_COLUMNS)


def start_quarantine(raw: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """The raw rows whose payload is not accepted, unchanged."""
    return _file_sink(payloads.rejected_payloads(raw), "quarantine", path, checkpoint, trigger)


def start_positions(raw: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Per micro-batch, the greatest sequence number read of each shard."""

    def write(batch: DataFrame, batch_id: int) -> None:
        read = batch.groupBy("shard_id").agg(F.max("sequence_number").alias("sequence_number"))
        _overwrite_batch(read.withColumn("saved_at", F.current_timestamp()), path, batch_id)

    return _batch_sink("positions", checkpoint, trigger, raw.select("shard_id", "sequence_number"), write)


def start_envelope_alerts(batches: DataFrame, root: str, checkpoint: str, trigger: Trigger = Trigger(processing_time="5 seconds"), start_at=None, sender: Sender | None = None) -> StreamingQuery:
    """The alert function over arriving invocations: ``alerts``, ``rejects`` and ``counters`` under ``root``.

    Each micro-batch replaces its own part of the three tables, so a restart
    loses nothing and writes nothing twice.  ``start_at`` skips invocations
    before it.
    """
    src = batches if start_at is None else batches.where(F.col("invoked_at") >= F.lit(start_at).cast("timestamp"))

    def write(batch: DataFrame, batch_id: int) -> None:
        elements = envelopes.parsed_elements(batch, outer=True).persist()
        try:
            products = alert_ops.envelope_products(elements)
            for name, product in products.items():
                _overwrite_batch(product, f"{root}/{name}", batch_id)
            deliver(products["alerts"], sender, f"{root}/deliveries")
        finally:
            elements.unpersist()

    return _batch_sink("envelope_alerts", checkpoint, trigger, src, write)


def start_parse(raw: DataFrame, typed_path: str, rejected_path: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Typed readings and the quarantine of bad payloads from one parse per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = payloads.with_parsed_payload(batch).persist()
        try:
            good = parsed.where(F.col("_reading.accepted")).select("sequence_number", *payloads.typed_reading_columns(), "arrival_time")
            bad = parsed.where(~F.col("_reading.accepted")).select(*batch.columns)
            _overwrite_batch(good, typed_path, batch_id)
            _overwrite_batch(bad, rejected_path, batch_id)
        finally:
            parsed.unpersist()

    return _batch_sink("parse_readings", checkpoint, trigger, raw, write)


def start_alerts(readings: DataFrame, alerts_path: str, counters_path: str, checkpoint: str, trigger: Trigger = Trigger(processing_time="5 seconds"), start_at=None, sender: Sender | None = None, thresholds=None) -> StreamingQuery:
    """Render, store and send one alert per breaching reading, with per-batch counters.

    ``start_at`` skips readings that arrived before it (start at the latest
    position instead of the earliest).  Counters are taken before the alert
    filter, so a batch without alerts still reports what it processed.  The
    sender's attempts are logged at ``<alerts_path>-deliveries``.
    """
    src = readings if start_at is None else readings.where(F.col("arrival_time") >= F.lit(start_at).cast("timestamp"))
    spark = readings.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        # The counters are observed on the way into the alert filter, so the
        # micro-batch is read once for both the counters and the alerts.
        seen = Observation(f"alert-counters-{batch_id}")
        rendered = alert_ops.alerts(batch.observe(seen, *alert_ops.alert_counters(thresholds)), thresholds)
        _overwrite_batch(rendered, alerts_path, batch_id)
        counts = seen.get
        counters = spark.createDataFrame([(int(counts.get("processed", 0)), int(counts.get("alerted", 0)))], "processed bigint, alerted bigint")
        _overwrite_batch(counters, counters_path, batch_id)
        if sender is None:
            deliver(None, None)
        elif int(counts.get("alerted", 0)) > 0:
            # Only this batch's folder is listed, so the cost stays flat as the table grows.
            # A batch without alerts writes no folder, so there is nothing to send.
            stored = spark.read.option("basePath", alerts_path).parquet(f"{alerts_path}/batch_id={batch_id}")
            deliver(stored, sender, f"{alerts_path}-deliveries")

    return _batch_sink("alerts", checkpoint, trigger, src, write)


#: Groups in which a micro-batch's copies are compared; each holds many record ids, so that none costs a call of its own.
COPY_GROUPS = 4096


def dedup_stream(readings: DataFrame) -> DataFrame:
    """Each record_id once, at its first arrival, remembered for the whole run.

    Within a micro-batch the copy with the least arrival_time is kept.  Ids seen
    before live in the streaming state store, one key per id, partitioned by
    record_id.  So a micro-batch looks up only its own ids, and the memory
    survives restarts through the checkpoint.
    """
    typed = typed_readings(readings).select(*DEDUP_COLUMNS)
    group = F.pmod(F.xxhash64("record_id"), F.lit(COPY_GROUPS)).alias("copy_group")
    return typed.groupBy(group).applyInArrow(earliest_copies, typed.schema).dropDuplicates(["record_id"])


def start_dedup(readings: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN) -> StreamingQuery:
    """Pass each record_id once, at its first arrival, for the whole run (file sink, exactly once)."""
    with rocksdb_state(readings.sparkSession):
        return _file_sink(dedup_stream(readings), "dedup_readings", path, checkpoint, trigger)


def read_batches(spark, path: str, schema) -> DataFrame:
    """Rows written by ``foreachBatch`` outputs, without the batch partition column; none where no batch had any."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
