"""A readings table keyed by record_id: plain Parquet, one folder per UTC day of arrival.

Each record_id keeps the row with the least arrival_time.  Merging keeps the
earliest of all copies, so it may repeat batches and take them in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.times import utc_date
from ..operators.dedup import first_arrivals
from ..plans.storage import ensure_folder, exists, finish_replacing, replace_folders, run_folder


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table's rows with their ``day``; a day that lost its last row holds an empty one, left out here."""
    return spark.read.schema(StructType([*schema.fields]).add("day", "string")).parquet(path).where("record_id IS NOT NULL")


def merge_readings(batch: DataFrame, path: str, day: str | None = None) -> None:
    """Merge ``batch`` into the table at ``path``.

    The join reads ids, times and days of the table.  Only days that gain or lose
    a row are written: first beside the table, at ``<path>-changes``, then in
    place.  Where that last step failed, the next merge repeats it before its
    own work, so nothing is lost.

    ``day`` is the UTC day (yyyy-mm-dd) of all rows of the batch, where the caller
    knows it.  If the table ends before it, the batch has no earlier copy of a
    known id, so its new ids are written to their folder at once.  A merge that
    fails there has taken nothing from the table and is simply run again.
    """
    spark, schema = batch.sparkSession, batch.schema
    ensure_folder(spark, path)
    finish_replacing(spark, path, StructType([*schema.fields]).add("day", "string"), "day")
    table = read_table(spark, path, schema)
    folder = f"{path.rstrip('/')}/day={day}"
    if day is not None and not exists(spark, folder) and table.where(F.col("day") >= day).isEmpty():
        first_arrivals(batch).join(table.select("record_id"), "record_id", "left_anti").write.parquet(folder)
        return

    fresh = first_arrivals(batch).withColumn("day", utc_date("arrival_time").cast("string"))
    known = table.select("record_id", F.col("arrival_time").alias("known_at"), F.col("day").alias("old_day"))
    earlier = F.col("known_at").isNull() | (F.col("arrival_time") < F.col("known_at"))
    won = run_folder(spark, "merged-readings")
    fresh.join(known, "record_id", "left").where(earlier).drop("known_at").write.parquet(won)
    winners = spark.read.schema(StructType([*schema.fields]).add("day", "string").add("old_day", "string")).parquet(won)

    days = [r.day for r in winners.select("day").union(winners.select("old_day")).distinct().where("day IS NOT NULL").collect()]
    if not days:
        return
    left = table.where(F.col("day").isin(days)).join(winners.where("old_day IS NOT NULL").select("record_id"), "record_id", "left_anti")
    content = left.select(*schema.names, "day").unionByName(winners.drop("old_day"))
    empty_rows = spark.createDataFrame([(day,) for day in days], "day string").select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields), "day")
    replace_folders(content.unionByName(empty_rows), path, "day")
