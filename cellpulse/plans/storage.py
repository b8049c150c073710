"""Where jobs keep what they write: folders under the cluster's shared checkpoint dir."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class NoSharedFolderError(RuntimeError):
    pass


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoSharedFolderError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/cellpulse/{name}/{uuid.uuid4().hex}"


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Make ``path`` where it doesn't exist, so that an empty table can be read or watched."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(place)


def exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has just written."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own under the shared root and read back, so that later steps neither repeat it nor lose it with an executor."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _put_in_place(spark: SparkSession, changes: str, path: str, schema: StructType, by: tuple[str, ...]) -> None:
    content = spark.read.schema(schema).parquet(changes)
    content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def replace_folders(content: DataFrame, path: str, *by: str) -> None:
    """Replace the folders of the table at ``path`` that ``content`` has rows for.

    ``content`` may be read from that table: it is first written beside it, at
    ``<path>-changes``, in no folders and so without sorting.  Where the last step
    fails, ``finish_replacing`` repeats it.
    """
    changes = f"{path.rstrip('/')}-changes"
    content.write.mode("overwrite").parquet(changes)
    _put_in_place(content.sparkSession, changes, path, content.schema, by)
    remove_own(content.sparkSession, changes)


def finish_replacing(spark: SparkSession, path: str, schema: StructType, *by: str) -> None:
    """Put folders in place that an earlier, failed ``replace_folders`` left beside the table."""
    changes = f"{path.rstrip('/')}-changes"
    if exists(spark, f"{changes}/_SUCCESS"):
        _put_in_place(spark, changes, path, schema, by)
