"""The columnar history: typed readings as Parquet partitioned by UTC arrival date.

This is the warehouse copy of the stream and the place ad-hoc historical SQL
runs.  Partitions are ``year=YYYY/month=MM/day=DD`` with zero-padded text, and a
rerun of a day replaces only that day's partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.times import date_parts, utc_date

PARTITION_COLUMNS = ("year", "month", "day")


def with_arrival_partitions(readings: DataFrame, time_col: str = "arrival_time") -> DataFrame:
    year, month, day = date_parts(utc_date(time_col))
    return readings.withColumns({"year": year, "month": month, "day": day})


def write_history(readings: DataFrame, path: str, max_records_per_file: int = 2_000_000) -> None:
    """Write readings under ``path`` partitioned by arrival date, replacing only the days present."""
    (
        with_arrival_partitions(readings)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def history_schema(readings_schema: StructType) -> StructType:
    fields = [f for f in readings_schema.fields if f.name not in PARTITION_COLUMNS]
    return StructType(fields + [StructField(p, StringType(), True) for p in PARTITION_COLUMNS])


def read_history(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The history with the partition parts kept as zero-padded text."""
    return spark.read.schema(history_schema(schema)).parquet(path)


def date_range_filter(start_date: str, end_date: str):
    """Partition predicate for arrival dates from ``start_date`` to ``end_date`` inclusive.

    It refers to partition columns only, so the scan lists and reads just the
    folders inside the range.
    """
    return F.concat_ws("-", *PARTITION_COLUMNS).between(start_date, end_date)


def scan_history(spark: SparkSession, path: str, schema: StructType, start_date: str, end_date: str) -> DataFrame:
    return read_history(spark, path, schema).where(date_range_filter(start_date, end_date))
