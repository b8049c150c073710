"""Keyed JSON payloads as the producer publishes them, and their sinks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ..operators.rules import nan_to_null
from ..schema import NUMBER_FIELDS, READING_FIELDS


def encode_readings(readings: DataFrame) -> DataFrame:
    """(key, value): key is site_id ('unknown-site' when null), value one JSON object
    with exactly the thirteen fields, null written as JSON null (NaN too)."""
    fields = [nan_to_null(f).alias(f) if f in NUMBER_FIELDS else F.col(f) for f in READING_FIELDS]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return readings.select(F.coalesce(F.col("site_id"), F.lit("unknown-site")).alias("key"), value.alias("value"))


def print_rows(rows: Iterable[Row]) -> None:
    for row in rows:
        print(row.key, row.value, sep="\t")


def publish(encoded: DataFrame, path: str | None = None, fmt: str = "json", options: dict | None = None, dry_run: bool = False) -> None:
    """Write (key, value) rows to a folder sink (or a keyed broker through ``fmt``/``options``).

    A dry run prints every row where it is computed instead of writing it.
    """
    if dry_run:
        encoded.foreachPartition(print_rows)
        return
    writer = encoded.write.format(fmt).options(**(options or {}))
    if path is None:
        writer.save()
    else:
        writer.mode("append").save(path)
