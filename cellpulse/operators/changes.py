"""When a site's latency rose lastingly above its usual level, and when it came back.

Each value adds to a score what it lies above the usual level and a slack; the
score never leaves the range from nil to a limit.  What a run of values does to
any score can be written with three numbers, and two such runs combine to one.
So a site is cut into chunks of time that are worked on apart: first each
chunk's three numbers, from them the score at its start, then its changes.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.storage import stored


def usual_latency(valued: DataFrame) -> DataFrame:
    """(site_id, usual): the least value that at least half of a site's values don't exceed, from counts of equal values."""
    counts = valued.groupBy("site_id", "value").agg(F.count(F.lit(1)).alias("n"))
    upwards = Window.partitionBy("site_id").orderBy("value")
    ranked = counts.withColumns({"up_to": F.sum("n").over(upwards), "all": F.sum("n").over(Window.partitionBy("site_id"))})
    return ranked.where("2 * up_to >= all").groupBy("site_id").agg(F.min("value").alias("usual"))


def clamped(score: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(score, low), high)


def chunk_starts(chunks: pa.Table) -> pa.Table:
    """The score with which each chunk of a site starts: a fold over its chunks, not its values."""
    chunks = chunks.sort_by("chunk")
    scores, score = [], 0
    for added, low, high in zip(*(chunks[name].to_pylist() for name in ("added", "low", "high")), strict=True):
        scores.append(score)
        score = min(max(score + added, low), high)
    return chunks.select(["site_id", "chunk", "usual"]).append_column("score", pa.array(scores, pa.int64()))


def latency_change_points(readings: DataFrame, slack_ms: float = 50, limit_ms: float = 1000, chunk: str = "1 hour") -> DataFrame:
    """(site_id, changed_at, direction, usual_ms) for each lasting rise ('up') and return ('down') of a site's latency.

    Values are ordered by arrival_time, then value.  A site is raised from where
    its score reaches ``limit_ms`` until it is back at nil.  Latencies count in
    hundredths of a millisecond, so scores are exact.  The result doesn't depend
    on ``chunk``, the time that one group of values spans.
    """
    limit, slack = (F.lit(round(100 * x)).cast("long") for x in (limit_ms, slack_ms))
    valued = readings.where("latency_ms IS NOT NULL AND NOT isnan(latency_ms)").select("site_id", "arrival_time", F.round(F.col("latency_ms") * 100).cast("long").alias("value"))
    usual = stored(usual_latency(valued), "usual-latency").withColumnRenamed("site_id", "usual_site")
    step = F.struct("arrival_time", "value")
    # As one value, site and time are never null. So Spark filters neither of the two uses of the chunks, and shuffles their values once for both.
    key = F.struct("site_id", F.window("arrival_time", chunk).start.alias("chunk")).alias("key")
    chunks = valued.groupBy(key).agg(F.sort_array(F.collect_list(step)).alias("steps"))

    gain = lambda s: s["value"] - F.col("usual") - slack
    nil = F.lit(0).cast("long")
    whole_range = F.struct(nil.alias("added"), nil.alias("low"), limit.alias("high"))
    effect = F.aggregate("steps", whole_range, lambda f, s: F.struct(
        (f["added"] + gain(s)).alias("added"), clamped(f["low"] + gain(s), nil, limit).alias("low"), clamped(f["high"] + gain(s), nil, limit).alias("high")
    ))
    effects = chunks.join(usual, F.col("key.site_id").eqNullSafe(F.col("usual_site"))).select("key.*", "usual", effect.alias("effect"))
    starts = effects.select("site_id", "chunk", "usual", "effect.*").groupBy("site_id").applyInArrow(chunk_starts, "site_id string, chunk timestamp, usual long, score long")
    scored = chunks.join(starts.select(F.struct("site_id", "chunk").alias("key"), "usual", "score"), "key")

    # Where the score touches an end of its range that it didn't touch last, within the chunk.
    no_touch = F.struct(F.col("score"), F.lit(None).cast("string").alias("end"), F.array().cast("array<struct<changed_at:timestamp,value:long,direction:string>>").alias("touches"))

    def onward(state: Column, s: Column) -> Column:
        score = clamped(state["score"] + gain(s), nil, limit)
        end = F.when(score == limit, "up").when(score == 0, "down")
        touch = F.array(F.struct(s["arrival_time"].alias("changed_at"), s["value"].alias("value"), end.alias("direction")))
        new = end.isNotNull() & ~end.eqNullSafe(state["end"])
        return F.struct(score.alias("score"), F.coalesce(end, state["end"]).alias("end"), F.when(new, F.concat(state["touches"], touch)).otherwise(state["touches"]).alias("touches"))

    touches = scored.select("key.*", "usual", F.posexplode(F.aggregate("steps", no_touch, onward)["touches"]).alias("nth", "touch"))
    before = F.lag("touch.direction", 1, "down").over(Window.partitionBy("site_id").orderBy("chunk", "nth"))
    changes = touches.withColumn("before", before).where("touch.direction != before")
    return changes.select("site_id", "touch.changed_at", "touch.direction", (F.col("usual") / 100).alias("usual_ms"))
