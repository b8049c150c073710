"""Streaming jobs that read an input table as a stream, drain it and return the output read back.

Outputs and checkpoints go to a fresh folder under the shared checkpoint
storage.  Windowed streams close their last windows only when the clock moves
past them; their jobs take an input folder that already holds such a later
reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.alerts import alerts, envelope_products
from ..operators.dedup import DEDUP_COLUMNS
from ..plans.storage import run_folder
from ..sources import archive, history, payloads
from ..sources.envelopes import parsed_elements
from ..sources.tables import load, load_stream
from ..streaming import outputs
from ..streaming.app import product_row_counts, start_pipeline
from ..streaming.cooldown import alerts_with_held_back, start_cooldown
from ..streaming.corrections import corrections, published_health, start_corrected_health
from ..streaming.site_board import site_board, start_site_board
from ..streaming.top_sites import start_top_sites, top_sites
from ..streaming.undelivered import ALERT_SCHEMA, start_first_alerts, start_undelivered


def _drain(q) -> None:
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def _stream(spark, folder, name, max_files=None):
    return load_stream(spark, folder, name, max_files)


def run_windowed(spark: SparkSession, product: DataFrame, name: str) -> DataFrame:
    root = run_folder(spark, name)
    _drain(outputs.start_windowed(product, name, f"{root}/out", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/out")


def stream_anomalies(spark, folder):
    root = run_folder(spark, "stream-anomalies")
    _drain(outputs.start_anomalies(_stream(spark, folder, "signal_readings"), f"{root}/out", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/out")


def stream_enrich_sites(spark, folder):
    root = run_folder(spark, "stream-enrich")
    q = outputs.start_enrich_sites(_stream(spark, folder, "signal_readings"), load(spark, folder, "cell_sites"), f"{root}/out", f"{root}/_checkpoint")
    _drain(q)
    return spark.read.parquet(f"{root}/out")


def _alerts_run(spark, folder, start_at=None):
    root = run_folder(spark, "stream-alerts")
    q = outputs.start_alerts(_stream(spark, folder, "signal_readings"), f"{root}/alerts", f"{root}/counters", f"{root}/_checkpoint", outputs.DRAIN, start_at=start_at)
    _drain(q)
    return root


def stream_alerts(spark, folder, start_at=None):
    root = _alerts_run(spark, folder, start_at)
    return outputs.read_batches(spark, f"{root}/alerts", alerts(load(spark, folder, "signal_readings")).schema)


def stream_alert_counts(spark, folder):
    root = _alerts_run(spark, folder)
    counters = spark.read.parquet(f"{root}/counters")
    return counters.agg(F.coalesce(F.sum("processed"), F.lit(0)).cast("long").alias("processed"), F.coalesce(F.sum("alerted"), F.lit(0)).cast("long").alias("alerted"))


def stream_parse_readings(spark, folder):
    root = run_folder(spark, "stream-parse")
    raw = _stream(spark, folder, "signal_raw")
    _drain(outputs.start_parse(raw, f"{root}/typed", f"{root}/rejected", f"{root}/_checkpoint"))
    return outputs.read_batches(spark, f"{root}/typed", payloads.parse_readings(raw).schema)


def stream_archive(spark, folder):
    root = run_folder(spark, "stream-archive")
    _drain(outputs.start_archive(_stream(spark, folder, "signal_raw"), f"{root}/out", f"{root}/_checkpoint", outputs.DRAIN))
    return archive.read_archive_text(spark, f"{root}/out")


def stream_history_table(spark, folder):
    """The history of accepted readings; rejected payloads go to a quarantine beside it."""
    root = run_folder(spark, "stream-history")
    raw = _stream(spark, folder, "signal_raw")
    _drain(outputs.start_history(raw, f"{root}/out", f"{root}/_checkpoint"))
    _drain(outputs.start_quarantine(raw, f"{root}/rejected", f"{root}/_checkpoint_rejected"))
    return history.read_history(spark, f"{root}/out", payloads.parse_readings(raw).schema)


def stream_envelope_alert_job(spark, folder, sender=None):
    """Alerts of arriving alert-function invocations, with counters and a quarantine for each."""
    root = run_folder(spark, "stream-envelope-alerts")
    batches = _stream(spark, folder, "delivery_batches")
    _drain(outputs.start_envelope_alerts(batches, root, f"{root}/_checkpoint", outputs.DRAIN, sender=sender))
    products = envelope_products(parsed_elements(batches, outer=True))
    return outputs.read_batches(spark, f"{root}/alerts", products["alerts"].schema)


def stream_dedup_readings(spark, folder):
    root = run_folder(spark, "stream-dedup")
    _drain(outputs.start_dedup(_stream(spark, folder, "signal_readings"), f"{root}/out", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/out").select(*DEDUP_COLUMNS)


def run_streaming_app(spark: SparkSession, raw: DataFrame, heartbeat_key: str | None = None, positions: DataFrame | None = None) -> DataFrame:
    p = start_pipeline(raw, run_folder(spark, "streaming-app"), heartbeat_key=heartbeat_key, positions=positions)
    p.await_all()
    return product_row_counts(spark, p)


def top_failing_sites_stream(spark, folder, error: float = 0.001):
    """The sites with the most anomalies, within bounds, after the whole stream."""
    root = run_folder(spark, "top-failing-sites")
    _drain(start_top_sites(_stream(spark, folder, "signal_readings"), f"{root}/out", f"{root}/_checkpoint", error=error))
    return top_sites(spark, f"{root}/out", error)


def site_health_corrections(spark, folder, delay: str = "120 seconds"):
    """Published minutes of event-time site health that late readings corrected, after the whole stream."""
    root = run_folder(spark, "corrected-health")
    _drain(start_corrected_health(_stream(spark, folder, "signal_readings"), f"{root}/out", f"{root}/_checkpoint", delay=delay))
    return corrections(published_health(spark, f"{root}/out"))


def live_site_board(spark, folder):
    """Every registered site with its place, last sign of life and latest minute of health, after the whole stream."""
    root = run_folder(spark, "site-board")
    _drain(start_site_board(_stream(spark, folder, "signal_readings"), f"{root}/out", f"{root}/_checkpoint"))
    return site_board(spark, f"{root}/out", load(spark, folder, "cell_sites"))


def run_alert_cooldown(spark: SparkSession, readings: DataFrame, seconds: int = 600) -> DataFrame:
    """One alert per site and rule within ``seconds``, with what each alert held back."""
    root = run_folder(spark, "alert-cooldown")
    _drain(start_cooldown(readings, f"{root}/out", f"{root}/_checkpoint", seconds=seconds))
    return alerts_with_held_back(spark.read.parquet(f"{root}/out"))


def run_undelivered_alerts(spark: SparkSession, readings: DataFrame, attempts: DataFrame, limit: str = "300 seconds", alerts_per_batch: int | None = None) -> DataFrame:
    """Alerts of streamed readings that no streamed attempt delivered within ``limit``."""
    root = run_folder(spark, "undelivered-alerts")
    _drain(start_first_alerts(readings, f"{root}/alerts", f"{root}/_checkpoint_alerts"))
    reader = spark.readStream.schema(ALERT_SCHEMA)
    if alerts_per_batch:
        reader = reader.option("maxFilesPerTrigger", alerts_per_batch)
    _drain(start_undelivered(reader.parquet(f"{root}/alerts").select("record_id", "alerted_at"), attempts, f"{root}/out", f"{root}/_checkpoint", limit=limit))
    return spark.read.parquet(f"{root}/out")
