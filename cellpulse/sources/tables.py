"""Loading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def accept_repeated_keys(spark: SparkSession) -> None:
    """Have the session read JSON objects that repeat a key, which Spark refuses by default.

    Everything that loads a table or stream here sets it.  Whoever parses
    payloads of DataFrames made in another way calls this once, or sets
    ``spark.sql.variant.allowDuplicateKeys``; without it such payloads are rejected.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan yields fewer tasks than cores.

    A large table is read as many file splits and is returned unchanged; a
    table stored as a few large row groups would otherwise leave most cores
    idle during per-row work such as JSON parsing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Tables of raw text whose rows need heavy per-row parsing.
TEXT_TABLES = ("signal_raw", "delivery_batches", "archive_objects")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a batch DataFrame.

    Raw text tables are spread over the cores (see ``spread``); typed tables
    are aggregated where they are read, with partial aggregation before any
    shuffle, so they are left as scanned.
    """
    accept_repeated_keys(spark)
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if name in TEXT_TABLES else df


def load_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream of files, with the batch table's schema.

    A streaming file source needs a folder.  A table that is a folder of files
    is watched itself; one that is a single file is picked out of its folder by name.
    """
    accept_repeated_keys(spark)
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
