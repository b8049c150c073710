"""The sites with the most anomalies so far, in a summary of bounded size.

The summary keeps at most 1 / error sites with a count each.  When more sites turn
up, the count of the largest one left out is taken off every other, so what was
ever taken off bounds how far a count can be too low.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.rules import Thresholds, is_anomalous
from ..plans.storage import ensure_folder
from .outputs import DRAIN, Trigger, _batch_sink, _overwrite_batch

#: ``taken_off`` and ``total`` (of all anomalies) are the same on every row.
SUMMARY = "site_id string, lower_count long, taken_off long, total long, batch_id long"


def merged_summary(before: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """The summary after the sites' new ``counts`` (site_id, n); both sides may be summaries of any part of the stream."""
    known = before.agg(F.coalesce(F.max("taken_off"), F.lit(0)).alias("taken_off"), F.coalesce(F.max("total"), F.lit(0)).alias("total")).first()
    sites = before.select("site_id", F.col("lower_count").alias("n")).unionByName(counts).groupBy("site_id").agg(F.sum("n").alias("n")).persist()
    try:
        left_out = sites.orderBy(F.desc("n")).select("n").offset(size).limit(1).first()
        less, new = left_out.n if left_out else 0, counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        kept = sites.where(F.col("n") > less).select("site_id", (F.col("n") - less).alias("lower_count"))
        rows = kept.collect()  # at most ``size``
    finally:
        sites.unpersist()
    values = [(r.site_id, r.lower_count, known.taken_off + less, known.total + new) for r in rows]
    return before.sparkSession.createDataFrame(values, "site_id string, lower_count long, taken_off long, total long")


def start_top_sites(readings: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN, error: float = 0.001, thresholds: Thresholds | None = None) -> StreamingQuery:
    """Keep the summary after each micro-batch at ``path``; a repeated micro-batch starts from the same one and replaces its own."""
    ensure_folder(readings.sparkSession, path)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = batch.sparkSession.read.schema(SUMMARY).parquet(path).where(F.col("batch_id") == batch_id - 1)
        _overwrite_batch(merged_summary(before, batch.groupBy("site_id").agg(F.count(F.lit(1)).alias("n")), math.ceil(1 / error)), path, batch_id)

    return _batch_sink("top_sites", checkpoint, trigger, readings.where(is_anomalous(thresholds) & F.col("site_id").isNotNull()).select("site_id"), write)


def top_sites(spark: SparkSession, path: str, error: float = 0.001) -> DataFrame:
    """(site_id, lower_count, upper_count) of all sites whose anomalies may exceed the share ``error`` of all; every site that does is listed."""
    summaries = spark.read.schema(SUMMARY).parquet(path)
    latest = summaries.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    listed = summaries.where(F.col("batch_id") == latest).withColumn("upper_count", F.col("lower_count") + F.col("taken_off"))
    return listed.where(F.col("upper_count") > error * F.col("total")).select("site_id", "lower_count", "upper_count")
