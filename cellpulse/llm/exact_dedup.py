"""Exact duplicates by naming blocks of text with integers, free of hash collisions.

Texts are cut into blocks of a fixed size.  The blocks that occur more than once
are sorted, and each gets an integer for a name.  Pairs of neighbouring names
are then named in the same way, and pairs of those, until one name stands for
each whole text.  Equal texts have equal names and different texts different
ones.  A text with a block or pair that occurs nowhere else needs no name: it is unique.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

#: What ``exact_duplicates`` returns where ids are distinct.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def named(parts: DataFrame) -> DataFrame:
    """``parts`` (row, at, ..., part) with an integer name for each part that occurs more than once; else null.

    Equal parts meet in one task, which sorts its parts and numbers them; no
    part is ever sampled to the driver, as a sort over all tasks would.  Counting combines equal parts inside each task before they are moved, and
    the join's hot parts are split by adaptive execution, as both sides are read anew.
    """
    repeated = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("part")
    names = stored(repeated.sortWithinPartitions("part").withColumn("name", F.monotonically_increasing_id()), "part_names")
    return parts.join(names, "part", "left").drop("part")


def text_names(docs: DataFrame, block_chars: int) -> DataFrame:
    """(row, doc_id, text_sha256, blocks, name) per row of ``docs``; texts are equal when blocks and name are, never when name is null."""
    text = F.coalesce("text", F.lit(""))
    blocks = F.greatest(F.lit(1), F.ceil(F.length(text) / block_chars)).cast("int")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"), blocks.alias("blocks"), text.alias("text")
    )
    starts = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("at")
    parts = rows.select("row", "doc_id", "text_sha256", "blocks", "text", starts).select(
        "row", "doc_id", "text_sha256", "blocks", "at", F.substring("text", F.col("at") * block_chars + 1, F.lit(block_chars)).alias("part")
    )
    level = stored(named(parts), "named_blocks")
    done = level.where("blocks = 1").drop("at")
    level, longest = level.where("blocks > 1"), level.agg(F.max("blocks")).first()[0] or 1
    while longest > 1:
        pair = F.sort_array(F.collect_list(F.struct("at", F.coalesce("name", F.lit(-1)).alias("name"))))
        keys = ["row", "doc_id", "text_sha256", "blocks"]
        pairs = level.groupBy(*keys, F.floor(F.col("at") / 2).alias("at")).agg(pair.getField("name").alias("part"))
        unnamed = F.array_contains("part", -1)
        unique = pairs.where(unnamed).drop("part").withColumn("name", F.lit(None).cast("long"))
        level = stored(named(pairs.where(~unnamed)).unionByName(unique), "named_pairs")
        longest = -(-longest // 2)
    return done.unionByName(level.drop("at"))


def exact_duplicates(docs: DataFrame, block_chars: int = 65_536) -> DataFrame:
    """Which rows of ``docs`` (doc_id, text) repeat another's text, and which row stays.

    Returns per row: doc_id, keep_id (the group's largest doc_id), group_size,
    kept and text_sha256.  One row of each text is kept, also where whole rows
    repeat.  A null text counts as empty.  A null doc_id sorts before all
    others; a group of such rows keeps one, with a null keep_id.
    """
    rows = text_names(docs, block_chars)
    groups = rows.where("name is not null").groupBy("blocks", "name").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep")
    )
    repeated = rows.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256"
    )
    unique = rows.where("name is null").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return repeated.unionByName(unique)
