"""Checks of readings against the site registry.

The registry is unique on site_id and matched on exact text.  It is broadcast
when its size is checked small; otherwise the joins stay shuffle joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import EVENT_TIME_SQL, MICROS_PER_HOUR, parse_event_time, utc_hour_start


def site_attribute_drift(readings: DataFrame) -> DataFrame:
    """Sites whose rows carry two or more distinct (city, lat, lon) triples."""
    triples = readings.where(F.col("site_id").isNotNull()).groupBy("site_id", "city", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    per_site = triples.groupBy("site_id").agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("readings"))
    return per_site.where(F.col("variants") >= 2).select("site_id", "variants", F.col("readings").cast("long"))


def silent_sites(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """(registered site, UTC hour) pairs with no reading, over the readings' hour span.

    The first and last hour are scalar subqueries; each registry row expands to
    its hours with ``sequence`` and the reporting pairs are removed by an anti
    join on (site_id, hour_start).
    """
    first = readings.select(utc_hour_start(F.min("arrival_time"))).scalar()
    last = readings.select(utc_hour_start(F.max("arrival_time"))).scalar()
    step = F.expr(f"INTERVAL {MICROS_PER_HOUR // 1_000_000} SECONDS")
    hours = sites.select("site_id", "sla_tier", F.explode(F.sequence(first, last, step)).alias("hour_start"))
    reporting = readings.select("site_id", utc_hour_start("arrival_time").alias("hour_start")).distinct()
    return hours.join(reporting, ["site_id", "hour_start"], "left_anti").select("site_id", "sla_tier", "hour_start")


def match_registry_history(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Every reading with the registry entry in force at its event time, null where there is none.

    An entry is in force until the site's next one; of several with the same
    start, the one with the greatest version_id counts.  ``at_registered_place``
    tells whether the reading's coordinates equal the entry's, null when any is
    missing.  Each reading meets at most one entry, and a hot site's readings
    are split by adaptive execution like any skewed join.
    """
    entry = F.max_by(F.struct("version_id", "city", "lat", "lon", "sla_tier"), "version_id").alias("entry")
    starts = versions.groupBy(F.col("site_id").alias("entry_site"), "valid_from").agg(entry)
    following = F.lead("valid_from").over(Window.partitionBy("entry_site").orderBy("valid_from"))
    entries = starts.withColumn("valid_to", following)
    timed = readings.select("record_id", "site_id", parse_event_time("timestamp").alias("event_time"), "arrival_time", F.struct("lat", "lon").alias("sent"))
    in_force = (
        (F.col("site_id") == F.col("entry_site"))
        & (F.col("event_time") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("event_time") < F.col("valid_to")))
    )
    places = [F.col(f"{side}.{c}") for side in ("sent", "entry") for c in ("lat", "lon")]
    known = F.lit(True)
    for place in places:
        known = known & place.isNotNull() & ~F.isnan(place)
    at_place = F.when(known, (places[0] == places[2]) & (places[1] == places[3]))
    return timed.join(entries, in_force, "left").select(
        "record_id", "site_id", "event_time", "arrival_time", "entry.version_id", "entry.city", "entry.lat", "entry.lon", "entry.sla_tier", at_place.alias("at_registered_place")
    )


def entries_to_add(versions: DataFrame, sites: DataFrame, as_of: dt.datetime) -> DataFrame:
    """An entry from ``as_of`` on for each registered site that its history lacks or that differs from its entry in force.

    Ids are above all of ``versions`` and unique, but not consecutive, so no task numbers all rows.
    """
    values = ("city", "lat", "lon", "sla_tier")
    entry = F.max_by(F.struct(*values), F.struct("valid_from", "version_id")).alias("entry")
    in_force = versions.where(F.col("valid_from") <= F.lit(as_of)).groupBy("site_id").agg(entry)
    same = F.col("entry").isNotNull()
    for name in values:
        same = same & F.col(name).eqNullSafe(F.col(f"entry.{name}"))
    changed = sites.select("site_id", *values).join(in_force, "site_id", "left").where(~same)
    last_id = F.coalesce(versions.select(F.max("version_id")).scalar(), F.lit(0))
    return changed.select((last_id + 1 + F.monotonically_increasing_id()).alias("version_id"), "site_id", F.lit(as_of).alias("valid_from"), *values)


# DuckDB statement of the history brought up to date at noon of 2024-03-01, without the ids, used in tests.
UPDATED_HISTORY_SQL = """
WITH in_force AS (
  SELECT * FROM site_versions WHERE valid_from <= TIMESTAMPTZ '2024-03-01 12:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY valid_from DESC, version_id DESC) = 1)
SELECT site_id, valid_from, city, lat, lon, sla_tier FROM site_versions
UNION ALL
SELECT s.site_id, TIMESTAMPTZ '2024-03-01 12:00:00+00', s.city, s.lat, s.lon, s.sla_tier
FROM cell_sites s LEFT JOIN in_force v USING (site_id)
WHERE v.version_id IS NULL OR s.city IS DISTINCT FROM v.city OR s.sla_tier IS DISTINCT FROM v.sla_tier
   OR s.lat IS DISTINCT FROM v.lat OR s.lon IS DISTINCT FROM v.lon
"""

# DuckDB statement of the match with the registry's history, used in tests.
MATCH_REGISTRY_HISTORY_SQL = f"""
WITH timed AS MATERIALIZED (SELECT *, {EVENT_TIME_SQL} AS event_time, row_number() OVER () AS n FROM signal_readings),
newest AS (
  SELECT n, max({{'valid_from': v.valid_from, 'version_id': v.version_id}}).version_id AS version_id
  FROM timed t JOIN site_versions v ON v.site_id = t.site_id AND v.valid_from <= t.event_time
  GROUP BY n)
SELECT t.record_id, t.site_id, t.event_time, t.arrival_time, v.version_id, v.city, v.lat, v.lon, v.sla_tier,
       CASE WHEN NOT isnan(t.lat) AND NOT isnan(t.lon) AND NOT isnan(v.lat) AND NOT isnan(v.lon)
            THEN t.lat = v.lat AND t.lon = v.lon END AS at_registered_place
FROM timed t LEFT JOIN newest USING (n) LEFT JOIN site_versions v ON v.version_id = newest.version_id
"""

# DuckDB statements of two registry checks over the stored tables, used in tests.
UNKNOWN_SITES_SQL = """
SELECT r.site_id, CAST(count(*) AS BIGINT) AS readings,
       min(r.arrival_time) AS first_arrival, max(r.arrival_time) AS last_arrival
FROM signal_readings r
WHERE NOT EXISTS (SELECT 1 FROM cell_sites s WHERE s.site_id = r.site_id)
GROUP BY r.site_id
"""

SITE_ATTRIBUTE_DRIFT_SQL = """
SELECT site_id, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS readings
FROM (SELECT site_id, city, lat, lon, count(*) AS n
      FROM signal_readings WHERE site_id IS NOT NULL
      GROUP BY site_id, city, lat, lon)
GROUP BY site_id
HAVING count(*) >= 2
"""

ENRICH_SITES_SQL = """
SELECT r.record_id, r.site_id, r.arrival_time, s.city, s.lat, s.lon, s.sla_tier, s.network_types
FROM signal_readings r LEFT JOIN cell_sites s ON r.site_id = s.site_id
"""

UNSUPPORTED_NETWORK_READINGS_SQL = """
SELECT r.record_id, r.site_id, r.network_type, s.network_types AS served, r.arrival_time
FROM signal_readings r JOIN cell_sites s ON r.site_id = s.site_id
WHERE r.network_type IS NOT NULL AND NOT list_contains(s.network_types, r.network_type)
"""

SILENT_SITES_SQL = """
WITH span AS (
  SELECT floor(epoch_us(min(arrival_time)) / 3600000000) AS h0,
         floor(epoch_us(max(arrival_time)) / 3600000000) AS h1
  FROM signal_readings),
hours AS (SELECT CAST(h AS BIGINT) AS h FROM span, range(CAST(h0 AS BIGINT), CAST(h1 AS BIGINT) + 1) t(h)),
seen AS (SELECT DISTINCT site_id, CAST(floor(epoch_us(arrival_time) / 3600000000) AS BIGINT) AS h FROM signal_readings)
SELECT s.site_id, s.sla_tier, to_timestamp(hours.h * 3600) AS hour_start
FROM cell_sites s CROSS JOIN hours
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.site_id = s.site_id AND seen.h = hours.h)
"""
