"""The raw archive: every payload as gzip text under raw/year=YYYY/month=MM/day=DD/.

Writing keeps one payload per line (line breaks inside a payload become
spaces) and files rows under their UTC arrival date.  Reading accepts older
objects whose payloads run together with no separator: records are found by a
scan that takes a balanced ``{...}`` (string literals skipped whole) wherever
one starts and otherwise moves on one character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payloads import reading_struct, with_variant
from ..functions.times import date_parts, utc_date
from .payloads import typed_reading_columns

# One JSON record with no nested object: '{', then runs of characters other than
# braces and quotes or complete string literals (backslash escapes one
# character), then '}'.  Possessive quantifiers keep the scan linear.
RECORD_PATTERN = r'(?s)\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}'

ARCHIVE_SCHEMA = "value string, year string, month string, day string"


def archive_lines(raw: DataFrame, value_col: str = "value", time_col: str = "arrival_time") -> DataFrame:
    """(value, year, month, day) rows as written to the archive."""
    year, month, day = date_parts(utc_date(time_col))
    line = F.translate(F.coalesce(F.col(value_col), F.lit("")), "\r\n", "  ")
    return raw.select(line.alias("value"), year.alias("year"), month.alias("month"), day.alias("day"))


def write_archive(raw: DataFrame, path: str, max_records_per_file: int = 500_000) -> None:
    """Write every payload, unparsed, as gzip text under ``path/raw/year=/month=/day=``.

    Folders present in the input are replaced whole, so rerunning a day writes
    no line twice; other days are untouched.  Gzip files cannot be split on
    read, so each file is capped at ``max_records_per_file`` lines.
    """
    (
        archive_lines(raw)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("year", "month", "day")
        .text(f"{path.rstrip('/')}/raw")
    )


def compact_archive(objects: DataFrame, path: str, target_bytes: int = 512 * 1024 * 1024) -> None:
    """Rewrite archive objects as few gzip files of about ``target_bytes`` of text, without changing a line.

    A line ends at a line feed or with its object, so lines of two objects never
    meet.  The folders of a day are replaced only once all of its lines are
    written, and ``objects`` stays as it is, so a failed run can be repeated.  A
    busy day is spread over as many tasks as it gets files.
    """
    folder = ["year", "month", "day"]
    pieces = F.split("body", "\n", -1)
    lines = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    sizes = objects.groupBy(*folder).agg(F.ceil((F.sum(F.octet_length("body")) + 1) / target_bytes).alias("files"))
    placed = objects.join(sizes, folder).withColumn("file", F.pmod(F.xxhash64("object_key"), F.col("files")))
    (
        placed.repartition(*folder, "file")
        .select(*folder, F.explode(lines).alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .option("lineSep", "\n")
        .partitionBy(*folder)
        .text(f"{path.rstrip('/')}/raw")
    )


# DuckDB statement of the lines of all archive objects, used in tests.
ARCHIVE_LINES_SQL = """
SELECT year, month, day, unnest(CASE WHEN pieces[-1] = '' THEN pieces[:-2] ELSE pieces END) AS line
FROM (SELECT year, month, day, string_split(body, chr(10)) AS pieces FROM archive_objects)
"""


def read_archive_text(spark: SparkSession, path: str) -> DataFrame:
    """Archive lines read back, with the folder date parts as zero-padded text."""
    df = spark.read.schema(ARCHIVE_SCHEMA).option("lineSep", "\n").text(f"{path.rstrip('/')}/raw")
    return df.select("year", "month", "day", F.col("value").alias("line"))


def split_records(objects: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per record found in each archive object, with its 0-based ordinal."""
    keep = [c for c in objects.columns if c != body_col]
    found = objects.select(*keep, F.posexplode(F.regexp_extract_all(F.col(body_col), F.lit(RECORD_PATTERN), 0)).alias("ordinal", "record"))
    return found.withColumn("ordinal", F.col("ordinal").cast("int"))


def folder_date(year="year", month="month", day="day"):
    return F.make_date(F.col(year).cast("int"), F.col(month).cast("int"), F.col(day).cast("int"))


def in_folder_range(start_day: str, end_day: str):
    """Predicate on the folder date parts; the year bound alone can be pushed to Parquet."""
    key = F.concat_ws("-", "year", "month", "day")
    return F.col("year").between(start_day[:4], end_day[:4]) & key.between(start_day, end_day)


def parsed_records(objects: DataFrame) -> DataFrame:
    """Archive records with ``accepted`` and their typed fields."""
    rec = split_records(objects.select("object_key", "year", "month", "day", "body"))
    rec = with_variant(rec, "record")
    rec = rec.withColumn("_reading", reading_struct("_wrapped", F.col("record"))).drop("_wrapped")
    keep = [c for c in rec.columns if c != "_reading"]
    rec = rec.select(*keep, F.inline(F.array(F.struct(F.col("_reading").alias("_reading")))))
    return rec.select(*keep, F.col("_reading.accepted").alias("accepted"), *typed_reading_columns())


def read_archive(objects: DataFrame, start_day: str | None = None, end_day: str | None = None) -> DataFrame:
    """Typed readings of the accepted records in folders from ``start_day`` to ``end_day``."""
    if start_day is not None and end_day is not None:
        objects = objects.where(in_folder_range(start_day, end_day))
    rec = parsed_records(objects).where("accepted")
    return rec.select(
        "object_key",
        "ordinal",
        "record_id",
        "timestamp",
        "site_id",
        "city",
        "lat",
        "lon",
        "network_type",
        "latency_ms",
        "throughput_mbps",
        "packet_loss_pct",
        "speed_mbps",
        "range_km",
        "network_drop",
        "event_time",
        folder_date().alias("folder_date"),
    )


def archive_rejects(objects: DataFrame) -> DataFrame:
    """Records the reading rules reject, with their object and position."""
    return parsed_records(objects).where(~F.col("accepted")).select("object_key", "ordinal", "record")


def archive_daily_counts(objects: DataFrame) -> DataFrame:
    """Per folder date: objects, empty objects, records found and accepted, stored bytes."""
    per_object = objects.select(
        "object_key",
        "year",
        "month",
        "day",
        (F.col("body") == "").alias("empty"),
        F.octet_length("body").cast("long").alias("bytes"),
    )
    recs = parsed_records(objects).groupBy("object_key").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("accepted").alias("accepted")
    )
    joined = per_object.join(recs, "object_key", "left")
    return joined.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if("empty").alias("empty_objects"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.sum("accepted"), F.lit(0)).cast("long").alias("accepted"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("body_bytes"),
    )
