"""Where the signal reaches, hour by hour, on a grid of degrees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import utc_hour_start
from ..plans.joins import bounded_broadcast
from .neighbours import EARTH_KM, site_places
from .rules import nan_to_null


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), F.lit(2))


def _indices(low: Column, high: Column) -> Column:
    """The cells whose centres lie between two places given in cells; an empty list where there are none."""
    first, last = F.ceil(low - 0.5), F.floor(high - 0.5)
    return F.when(first <= last, F.sequence(first, last))


def coverage_map(readings: DataFrame, sites: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """(hour_start, cell_row, cell_col, sites): how many registered sites reach each cell's centre in each hour.

    A site reaches as far as its greatest ``range_km`` of the hour.  For each row
    of cells, the haversine formula gives the span of longitudes within reach, so
    no cell out of reach is formed.  Readings shrink to one row per site and hour
    first, and cells are counted in each task before they move.  Columns go on
    across the date line.
    """
    n, around = cells_per_degree, 360 * cells_per_degree
    reaches = readings.groupBy("site_id", utc_hour_start("arrival_time").alias("hour_start")).agg(F.max(nan_to_null("range_km")).alias("km"))
    placed = reaches.where("km >= 0").join(bounded_broadcast(site_places(sites).select("site_id", "lat", "lon")), "site_id")
    reach = F.least(F.col("km") / EARTH_KM, F.pi())
    rows = placed.withColumn("reach", reach).withColumn("cell_row", F.explode(_indices(
        F.greatest((F.col("lat") - F.degrees("reach")) * n, F.lit(-90.0 * n)), F.least((F.col("lat") + F.degrees("reach")) * n, F.lit(90.0 * n))
    )))
    lat, centre = F.radians("lat"), F.radians((F.col("cell_row") + 0.5) / n)
    left = (_haversine(F.col("reach")) - _haversine(centre - lat)) / (F.cos(lat) * F.cos(centre))
    half = F.degrees(2 * F.asin(F.sqrt(F.least(left, F.lit(1.0)))))
    spans = rows.withColumn("left", left).where("left >= 0").withColumn("half", half)
    low, high = (F.col("lon") - F.col("half")) * n, (F.col("lon") + F.col("half")) * n
    # A row that is in reach all around has each of its cells once.
    cells = spans.withColumn("cell", F.explode(_indices(low, F.least(high, F.ceil(low - 0.5) + around - 0.5))))
    column = F.pmod(F.col("cell") + around // 2, F.lit(around)) - around // 2
    return cells.groupBy("hour_start", "cell_row", column.alias("cell_col")).agg(F.count(F.lit(1)).alias("sites"))
