"""Jobs that write durable outputs (archive, history, keyed table, alerts table)
under a folder in the shared checkpoint storage and return them read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..functions.times import date_parts, utc_date
from ..operators import alerts as alert_ops
from ..operators.dedup import DEDUP_COLUMNS, dedup_readings, typed_readings
from ..operators.registry import entries_to_add
from ..plans.storage import ensure_folder, run_folder
from ..sources import alert_sink as alert_table
from ..sources import archive, envelopes, history, payloads
from ..sources.keyed_table import merge_readings, read_table
from ..sources.latency_sketches import add_hours, latency_quantiles
from ..sources.quarantine import mended_readings
from ..sources.quarantine import replay_quarantine as replay
from ..sources.tables import load

STORED_COLUMNS = (
    "record_id", "timestamp", "site_id", "city", "lat", "lon", "network_type", "latency_ms",
    "throughput_mbps", "packet_loss_pct", "speed_mbps", "range_km", "network_drop", "arrival_time",
)


def write_archive(spark: SparkSession, folder: str, out: str | None = None):
    """Archive every raw payload as gzip text by UTC arrival date; return the lines read back."""
    out = out or run_folder(spark, "archive")
    archive.write_archive(load(spark, folder, "signal_raw"), out)
    return archive.read_archive_text(spark, out)


def history_table(spark: SparkSession, folder: str, out: str | None = None):
    """Write accepted readings to the date-partitioned history, and rejected rows beside it at ``<out>-rejected``."""
    out = out or run_folder(spark, "history")
    raw = load(spark, folder, "signal_raw")
    typed = payloads.parse_readings(raw)
    history.write_history(typed, out)
    history.write_history(payloads.rejected_payloads(raw), f"{out}-rejected")
    return history.read_history(spark, out, typed.schema)


def history_date_range_scan(spark: SparkSession, folder: str, start_date: str = "2024-02-29", end_date: str = "2024-02-29", out: str | None = None):
    """Hold readings as a history partitioned by arrival date and scan only the dates in range."""
    out = out or run_folder(spark, "history-readings")
    readings = load(spark, folder, "signal_readings")
    history.write_history(readings, out)
    scanned = history.scan_history(spark, out, readings.schema, start_date, end_date)
    return scanned.select(*STORED_COLUMNS)


def merge_readings_by_record_id(spark: SparkSession, folder: str, out: str | None = None):
    """Merge each UTC arrival day, in date order, into a table keyed by record_id.

    Merging rows again changes nothing, so a rerun repeats every day and adds
    what has arrived since.
    """
    out = out or run_folder(spark, "readings-by-record")
    typed = typed_readings(load(spark, folder, "signal_readings")).select(*DEDUP_COLUMNS)
    days = [r.day for r in typed.select(utc_date("arrival_time").alias("day")).distinct().where("day IS NOT NULL").orderBy("day").collect()]
    ensure_folder(spark, out)
    for day in days:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        within = (F.col("arrival_time") >= F.lit(start)) & (F.col("arrival_time") < F.lit(start + dt.timedelta(days=1)))
        merge_readings(typed.where(within), out, day=str(day))
    return read_table(spark, out, typed.schema).select(*DEDUP_COLUMNS)


def alert_sink(spark: SparkSession, folder: str, out: str | None = None, sender=None):
    """Store one alert per breaching reading in the alerts table, once per run; deliver if a sender is set, and log its attempts at ``<out>-deliveries``."""
    out = out or run_folder(spark, "alerts")
    readings = load(spark, folder, "signal_readings")
    year, month, day = date_parts(utc_date("arrival_time"))
    keyed = readings.withColumn("alert_date", F.concat_ws("-", year, month, day))
    rendered = alert_ops.alerts(keyed, keys=("alert_date",))
    alert_table.write_alerts(rendered, out, "alert_date")
    stored = alert_table.read_alerts(spark, out, rendered.schema)
    alert_table.deliver(stored.join(keyed.select("alert_date").distinct(), "alert_date", "left_semi"), sender, f"{out}-deliveries")
    return stored.select("record_id", "site_id", "breaches", "subject", "message")


ENVELOPE_ALERT_COLUMNS = ("request_id", "element_index", "record_id", "site_id", "breaches", "subject", "message")


def envelope_alert_job(spark: SparkSession, folder: str, out: str | None = None, sender=None):
    """The alert function over invocation batches, with every product it keeps.

    Elements are decoded and parsed once (the parse is persisted for the run).
    Alerts go to an alerts table, rejected elements with their raw data to a
    quarantine, and per-invocation processed / alerted / rejected counters to a
    table of their own, each partitioned by the invocation date so a rerun
    replaces rather than repeats.  Alerts are then handed to ``sender``, keyed
    by record_id.  Returns the alerts table as read back.
    """
    out = out or run_folder(spark, "envelope-alerts")
    batches = load(spark, folder, "delivery_batches").withColumn("invocation_date", F.date_format(utc_date("invoked_at"), "yyyy-MM-dd"))
    elements = envelopes.parsed_elements(batches, outer=True).persist()
    try:
        products = alert_ops.envelope_products(elements, keys=("invocation_date", "request_id"))
        for name, product in products.items():
            alert_table.write_alerts(product, f"{out}/{name}", "invocation_date")
    finally:
        elements.unpersist()
    stored = alert_table.read_alerts(spark, f"{out}/alerts", products["alerts"].schema)
    alert_table.deliver(stored.join(batches.select("invocation_date").distinct(), "invocation_date", "left_semi"), sender, f"{out}/deliveries")
    return stored.select(*ENVELOPE_ALERT_COLUMNS)


def alerts_dedup(spark: SparkSession, folder: str, out: str | None = None, sender=None):
    """One alert per record_id, ever: only alerts that the table at ``out`` lacks are sent and added.

    Alerts are sent before the table remembers them, so a run that fails in
    between sends them again rather than never.
    """
    out = out or run_folder(spark, "alerts-sent")
    rendered = alert_ops.alerts(dedup_readings(load(spark, folder, "signal_readings")))
    ensure_folder(spark, out)
    sent = alert_table.read_alerts(spark, out, rendered.schema).select("record_id")
    pending = run_folder(spark, "alerts-pending")
    rendered.join(sent, "record_id", "left_anti").select(*rendered.columns).write.parquet(pending)
    fresh = alert_table.read_alerts(spark, pending, rendered.schema)
    alert_table.deliver(fresh, sender, f"{out}-deliveries")
    fresh.write.mode("append").parquet(out)
    return alert_table.read_alerts(spark, out, rendered.schema)


def archive_compaction(spark: SparkSession, folder: str, day: str | None = None, out: str | None = None):
    """Rewrite the archive's small objects into few large files, all days or one (yyyy-mm-dd); return the lines read back."""
    out = out or run_folder(spark, "archive-compacted")
    objects = load(spark, folder, "archive_objects")
    archive.compact_archive(objects if day is None else objects.where(archive.in_folder_range(day, day)), out)
    return archive.read_archive_text(spark, out)


def restore_from_archive(spark: SparkSession, folder: str, start_day: str = "2024-02-29", end_day: str = "2024-03-01", out: str | None = None):
    """Archive the raw payloads, then rebuild typed readings of a range of days from the archive alone.

    Only the folders of those days are read.  Lines that hold no accepted
    payload go to ``<out>/unreadable`` with their folder's date.
    """
    out = out or run_folder(spark, "archive-restored")
    archive.write_archive(load(spark, folder, "signal_raw"), out)
    lines = archive.read_archive_text(spark, out).where(archive.in_folder_range(start_day, end_day))
    dated = lines.select(F.col("line").alias("value"), archive.folder_date().alias("folder_date"))
    payloads.rejected_payloads(dated).write.mode("overwrite").parquet(f"{out}/unreadable")
    restored = payloads.parse_readings(dated, keep=("folder_date",))
    return restored.select(*[c for c in restored.columns if c != "folder_date"], "folder_date")


#: A day and a month, each from its first hour up to the hour behind its last.
SPANS = (
    (dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 1)),
    (dt.datetime(2024, 2, 15), dt.datetime(2024, 3, 15)),
)


def latency_quantiles_any_span(spark: SparkSession, folder: str, spans=SPANS, out: str | None = None):
    """Store hourly latency summaries of all readings, then answer ``spans`` from the summaries alone."""
    out = out or run_folder(spark, "latency-sketches")
    add_hours(load(spark, folder, "signal_readings"), out)
    return latency_quantiles(spark, out, spans)


def replay_quarantine(spark: SparkSession, folder: str, out: str | None = None):
    """Mend quarantined payloads and add them to the history; return what the history holds of them.

    Without ``out``, the history and its quarantine (see ``history_table``) are
    first written from the raw payloads.
    """
    if out is None:
        out = run_folder(spark, "history")
        history_table(spark, folder, out)
    raw = load(spark, folder, "signal_raw")
    replay(spark, out, f"{out}-rejected", raw.schema)
    columns = mended_readings(raw).schema
    return history.read_history(spark, out, columns).where("object_index IS NOT NULL").select(*columns.names)


#: When the registry was last read.
REGISTRY_READ_AT = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def update_registry_history(spark: SparkSession, folder: str, as_of: dt.datetime = REGISTRY_READ_AT, out: str | None = None):
    """Add an entry to the registry's history for each new or changed site; return the whole history.

    ``out`` names a history to bring up to date; without it, a new one starts
    with the stored entries.  Entries are only ever appended, so a failed run
    leaves the old ones readable and the next run adds what is missing.
    """
    stored_versions = load(spark, folder, "site_versions")
    if out is None:
        out = run_folder(spark, "registry-history")
        stored_versions.write.parquet(out)
    versions = spark.read.schema(stored_versions.schema).parquet(out)
    entries_to_add(versions, load(spark, folder, "cell_sites"), as_of).write.mode("append").parquet(out)
    return spark.read.schema(stored_versions.schema).parquet(out)
