"""Reading the input tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.storage import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then all see the same rows, a lost executor costs no
    recomputation, and the lineage ends here.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_among(rows: DataFrame, key: str, wanted: DataFrame, most_bits: int = 1 << 28) -> DataFrame:
    """All ``rows`` whose ``key``, a 64-bit hash, is in ``wanted`` (key), and about an eighth of the others.

    Every task gets one bit for each of eight times as many values as there are
    wanted keys, but never more than ``most_bits``; beyond that, more of the
    other rows stay.  It spares a later join the shuffle of rows that match nothing.
    """
    bits = 1 << min(most_bits.bit_length() - 1, max(10, (8 * wanted.count()).bit_length()))
    word, bit = (F.shiftrightunsigned(F.col("key").bitwiseAND(F.lit(bits - 1)), 6), F.expr("cast(key & 63 AS int)"))
    masks = wanted.select("key").groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 AS int))")).alias("mask"))
    placed = rows.withColumn("key", F.col(key)).withColumns({"word": word, "bit": bit})
    return placed.join(F.broadcast(masks), "word").where("shiftrightunsigned(mask, bit) & 1 = 1").select(*rows.columns)
