"""Pairs of sites that fail in the same minutes more often than chance allows."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.storage import stored
from .rules import is_anomalous

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Minutes in one mask.
MASK_MINUTES = 64
#: Sites in one tile, about; each two tiles are compared by themselves.
TILE_SITES = 2000
#: Masks of each site, and sites of the first tile, that are compared at once.
_MASKS_AT_ONCE, _SITES_AT_ONCE = 64, 250
_PAIR = "one string, other string, minutes_one long, minutes_other long, both long"


def failing_masks(readings: DataFrame, min_minutes: int) -> DataFrame:
    """(block, site_id, mask, minutes) of sites that fail in at least ``min_minutes`` minutes.

    A bit of ``mask`` is a minute of ``block`` in which the site failed; ``minutes``
    counts them over all blocks.  Sites below the minimum can be in no pair and are
    left out here, before any pair is formed.
    """
    minute = F.floor(F.unix_micros("arrival_time") / 60_000_000)
    failed = readings.where(F.col("site_id").isNotNull() & is_anomalous()).select("site_id", minute.alias("minute"))
    failed = failed.withColumn("block", F.floor(F.col("minute") / MASK_MINUTES))
    masks = failed.groupBy("block", "site_id").agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(minute, {MASK_MINUTES}) AS int))")).alias("mask"))
    masks = stored(masks, "failing-minutes")
    often = masks.groupBy("site_id").agg(F.sum(F.bit_count("mask")).alias("minutes")).where(F.col("minutes") >= min_minutes)
    return masks.join(often, "site_id")


def _minutes(tile: pa.Table, blocks: np.ndarray) -> np.ndarray:
    """A row for each site and a column for each minute of ``blocks``: 1 where the site failed."""
    failed = tile["failed"].combine_chunks()
    site = np.repeat(np.arange(len(failed)), failed.value_lengths().to_numpy())
    block, mask = (failed.flatten().field(name).to_numpy() for name in ("block", "mask"))
    here = np.isin(block, blocks)
    masks = np.zeros((len(failed), len(blocks)), dtype="<i8")
    masks[site[here], np.searchsorted(blocks, block[here])] = mask[here]
    return np.unpackbits(masks.view(np.uint8), axis=1).astype(np.float32)


def _pairs_of_tiles(least: int, total: int | None):
    """Compares the sites of two tiles, or of one with itself; the shared minutes of all pairs are a product of matrices."""

    def pairs(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sites = pa.Table.from_batches(batches)
        low, high = (part.as_py() for part in key)
        one, other = (sites.filter(pa.array(sites["tile"].to_numpy() == tile)) for tile in (low, high))
        if not one.num_rows or not other.num_rows:
            return
        blocks = np.intersect1d(*(tile["failed"].combine_chunks().flatten().field("block").to_numpy() for tile in (one, other)))
        both = np.zeros((one.num_rows, other.num_rows), dtype=np.float32)
        for at in range(0, len(blocks), _MASKS_AT_ONCE):
            some = blocks[at : at + _MASKS_AT_ONCE]
            both += _minutes(one, some) @ _minutes(other, some).T
        alone = [tile["minutes"].to_numpy() for tile in (one, other)]
        for at in range(0, len(both), _SITES_AT_ONCE):
            shared = both[at : at + _SITES_AT_ONCE].astype(np.int64)
            wanted = shared >= least
            if total is not None:
                wanted &= shared * total > alone[0][at : at + _SITES_AT_ONCE, None] * alone[1]
            if low == high:
                wanted = np.triu(wanted, at + 1)
            i, j = np.nonzero(wanted)
            columns = [one["site_id"].take(pa.array(i + at)), other["site_id"].take(pa.array(j)), alone[0][i + at], alone[1][j], shared[i, j]]
            yield from pa.table(columns, names=["one", "other", "minutes_one", "minutes_other", "both"]).to_batches()

    return pairs


def failing_pairs(masks: DataFrame, min_minutes: int = 1, total: int | None = None) -> DataFrame:
    """(site_a, site_b, minutes_a, minutes_b, minutes_both) for each two sites that share ``min_minutes`` minutes or more.

    With ``total``, the number of all minutes, only pairs that share more than
    chance allows.  Sites are dealt into tiles and each two tiles meet in one
    group, so what is moved are the sites' masks, once for each tile, and never
    the pairs that fail together now and then.
    """
    failed = F.collect_list(F.struct("block", "mask")).alias("failed")
    sites = stored(masks.groupBy("site_id", "minutes").agg(failed), "failing-sites")
    tiles = -(-sites.count() // TILE_SITES) or 1
    dealt = sites.withColumn("tile", F.pmod(F.xxhash64("site_id"), F.lit(tiles))).withColumn("met", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    dealt = dealt.select("*", F.least("tile", "met").alias("low"), F.greatest("tile", "met").alias("high"))
    # The number of partitions is given, as these groups are small but take long.
    found = dealt.repartition(tiles * (tiles + 1) // 2, "low", "high").groupBy("low", "high").applyInArrow(_pairs_of_tiles(max(min_minutes, 1), total), _PAIR)
    first = F.col("one") < F.col("other")
    ordered = [F.when(first, F.col(a)).otherwise(F.col(b)) for a, b in (("one", "other"), ("other", "one"), ("minutes_one", "minutes_other"), ("minutes_other", "minutes_one"))]
    names = ("site_a", "site_b", "minutes_a", "minutes_b")
    return found.select(*(c.alias(name) for c, name in zip(ordered, names, strict=True)), F.col("both").alias("minutes_both"))


def co_failing_sites(readings: DataFrame, min_minutes: int = 20) -> DataFrame:
    """(site_a, site_b, minutes_a, minutes_b, minutes_both, lift) of pairs that fail together in ``min_minutes`` minutes or more, with a lift above 1.

    The lift is how many times more minutes they share than if they failed
    independently.  site_a is the id that sorts first.
    """
    total = readings.select(F.floor(F.unix_micros("arrival_time") / 60_000_000).alias("minute")).distinct().count()
    lift = F.col("minutes_both") * F.lit(total) / (F.col("minutes_a") * F.col("minutes_b"))
    return failing_pairs(failing_masks(readings, min_minutes), min_minutes, total).withColumn("lift", lift).where(F.col("lift") > 1)


# DuckDB statement of the pairs with a minimum of 20 minutes, used in tests.
CO_FAILING_SITES_SQL = """
WITH minutes AS (
  SELECT site_id, date_trunc('minute', arrival_time) AS minute,
         bool_or((NOT isnan(latency_ms) AND latency_ms > 150) IS TRUE OR (NOT isnan(packet_loss_pct) AND packet_loss_pct > 3) IS TRUE
                 OR (NOT isnan(throughput_mbps) AND throughput_mbps < 5) IS TRUE OR network_drop IS TRUE) AS failed
  FROM signal_readings GROUP BY ALL
), failing AS (SELECT site_id, minute, count(*) OVER (PARTITION BY site_id) AS n FROM minutes WHERE failed AND site_id IS NOT NULL)
SELECT *, minutes_both * (SELECT count(DISTINCT minute) FROM minutes) / (minutes_a * minutes_b) AS lift
FROM (SELECT a.site_id AS site_a, b.site_id AS site_b, a.n AS minutes_a, b.n AS minutes_b, count(*) AS minutes_both
      FROM failing a JOIN failing b ON a.minute = b.minute AND a.site_id < b.site_id GROUP BY ALL)
WHERE minutes_both >= 20 AND lift > 1
"""
