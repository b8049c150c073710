"""Latency quantiles for any span of hours, from stored summaries of each site's hour.

A summary is a KLL quantile sketch: a few thousand values at most, whatever the
number of readings.  Sketches merge, so a month is answered by combining its
hours, without reading a single reading again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of a sketch.  At 1000, ranks are off by about 0.3 % of the values, hours merged or not.
SKETCH_SIZE = 1000
SKETCHES = "site_id string, n long, sketch binary, hour string"
_HOUR = "yyyy-MM-dd-HH"


def add_hours(readings: DataFrame, path: str) -> None:
    """Store a summary of latency for each site and UTC hour of arrival that ``readings`` hold.

    These hours are written whole, so a rerun replaces them; all others stay as they are.
    """
    valued = readings.where(F.col("latency_ms").isNotNull() & ~F.isnan("latency_ms"))
    hourly = valued.groupBy("site_id", F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("arrival_time").cast("timestamp_ntz")), _HOUR).alias("hour")).agg(
        F.count("latency_ms").alias("n"), F.kll_sketch_agg_double("latency_ms", SKETCH_SIZE).alias("sketch")
    )
    hourly.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(path)


def latency_quantiles(spark: SparkSession, path: str, spans: Iterable[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """(span_start, span_end, site_id, n, p50, p95, p99) per site with a value in the span.

    ``spans`` are UTC hours, from the first up to but not including the second.
    Each span reads the folders of its hours alone.  ``n`` is exact.
    """
    stored = spark.read.schema(SKETCHES).parquet(path)
    answers = []
    for start, end in spans:
        start, end = (at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at.astimezone(dt.timezone.utc) for at in (start, end))
        within = stored.where((F.col("hour") >= f"{start:%Y-%m-%d-%H}") & (F.col("hour") < f"{end:%Y-%m-%d-%H}"))
        merged = within.groupBy("site_id").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
        quantiles = (F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"p{q}") for q in (50, 95, 99))
        answers.append(merged.select(F.lit(start).alias("span_start"), F.lit(end).alias("span_end"), "site_id", "n", *quantiles))
    return reduce(DataFrame.unionByName, answers)
