"""Reading the raw keyed payload stream from a broker, text files or a table.

Every form yields the columns the parsing, validation and archive paths use:
``sequence_number``, ``shard_id``, ``key``, ``value`` and ``arrival_time``,
the instant the payload entered the stream.  The SQL, alert and archive paths
each read the stream on their own, so one slow output never holds up another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import accept_repeated_keys

RAW_COLUMNS = ("sequence_number", "shard_id", "key", "value", "arrival_time")


def from_broker(df: DataFrame) -> DataFrame:
    """Kafka-style rows: partition and offset name the position, the record timestamp is the arrival.

    Offsets are padded to twenty digits, so positions sort as text in the order they were read.
    """
    return df.select(
        F.concat_ws("-", F.col("partition").cast("string"), F.lpad(F.col("offset").cast("string"), 20, "0")).alias("sequence_number"),
        F.col("partition").cast("string").alias("shard_id"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_time"),
    )


def _from_text(df: DataFrame, streaming: bool) -> DataFrame:
    """One payload per line; the file's modification time stands in for the arrival clock.

    Text files carry no stream position, so a line is numbered within the read
    (batch) or given a random id (stream, where row numbering is not allowed).
    """
    meta = F.col("_metadata")
    position = F.expr("uuid()") if streaming else F.monotonically_increasing_id().cast("string")
    return df.select(
        F.concat_ws("#", meta.getField("file_path"), position).alias("sequence_number"),
        F.lit(None).cast("string").alias("shard_id"),
        F.lit(None).cast("string").alias("key"),
        F.col("value"),
        meta.getField("file_modification_time").alias("arrival_time"),
    )


def read_raw(spark: SparkSession, fmt: str = "parquet", path: str | None = None, options: dict | None = None, streaming: bool = False) -> DataFrame:
    """The raw stream as ``RAW_COLUMNS``.

    ``fmt`` is ``"kafka"`` (or any source with Kafka's columns, options passed
    through), ``"text"`` (a folder of payload lines) or a table format such as
    ``"parquet"`` whose files already hold the five columns.
    """
    accept_repeated_keys(spark)
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(fmt).options(**(options or {}))
    if fmt == "text" and streaming:
        reader = reader.schema("value string")
    if fmt not in ("kafka", "text") and streaming and path is not None:
        reader = reader.schema(spark.read.format(fmt).options(**(options or {})).load(path).schema)
    df = reader.load(path) if path is not None else reader.load()
    if fmt == "kafka":
        return from_broker(df)
    if fmt == "text":
        return _from_text(df, streaming)
    return df.select(*RAW_COLUMNS)


def after_positions(raw: DataFrame, positions: DataFrame) -> DataFrame:
    """The rows behind the greatest sequence number saved for their shard; all rows of a shard without one."""
    starts = positions.where("sequence_number is not null").groupBy(F.col("shard_id").alias("saved_shard")).agg(F.max("sequence_number").alias("start"))
    placed = raw.join(starts, F.col("shard_id") == F.col("saved_shard"), "left")
    return placed.where(F.col("start").isNull() | (F.col("sequence_number") > F.col("start"))).select(*raw.columns)
