"""Mending quarantined payloads whose faults are known, and replaying them into the history.

Known faults are several objects sent as one payload, numbers sent as text and
drop flags sent as 0, 1 or text.  A payload is replayed whole or stays where it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.payloads import type_ok, variant_of_payload
from ..plans.storage import finish_replacing, replace_folders, stored
from ..schema import BOOLEAN_FIELDS, NUMBER_FIELDS, READING_FIELDS
from .history import PARTITION_COLUMNS, history_schema, with_arrival_partitions
from .payloads import typed_reading_columns

# Consumes text up to the end of an object that another one follows; string literals are skipped whole.
_BETWEEN_OBJECTS = r'\G((?:[^"}]++|"(?:[^"\\]++|\\.)*+"|}(?![ \t\r\n]*+\{))*+)}'
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def objects_of(value: str) -> Column:
    """The JSON objects of a text column that holds one or more back to back or one array of them, as variants; else null.

    A comma is set between neighbouring objects to read them as one array.  Text
    that lacks commas elsewhere would pass too, so the array must have grown
    by one object for each comma.
    """
    text = F.col(value)
    joined = F.regexp_replace(text, _BETWEEN_OBJECTS, r"$1},")
    in_a_row = text.rlike(r"\A[ \t\r\n]*\{")
    parsed = variant_of_payload(F.when(in_a_row, F.concat(F.lit("["), joined, F.lit("]"))).otherwise(text))
    items = F.try_variant_get(parsed, "$[0]", "array<variant>")
    commas = F.length(joined) - F.length(text)
    whole = (F.size(items) > 0) & (~in_a_row | (F.size(items) == commas + 1))
    return F.when(whole & F.forall(items, lambda item: F.schema_of_variant(item).startswith("OBJECT")), items)


def _mended_field(item: Column, name: str) -> tuple[Column, Column]:
    """Whether a field is right once it is mended, and its value."""
    path = f"$.{name}"
    kind = F.schema_of_variant(F.variant_get(item, path, "variant"))
    text = F.when(kind == "STRING", F.try_variant_get(item, path, "string"))
    right = type_ok(name, kind)
    if name in NUMBER_FIELDS:
        number = text.rlike(_JSON_NUMBER)
        value = F.when(number, text.try_cast("double")).when(text.isNull(), F.try_variant_get(item, path, "double"))
        return right | F.coalesce(number | text.isin("None", "nan"), F.lit(False)), value
    if name in BOOLEAN_FIELDS:
        number = F.when(kind != "BOOLEAN", F.when(text.isNull(), F.try_variant_get(item, path, "double")))
        value = F.when(kind == "BOOLEAN", F.try_variant_get(item, path, "boolean"))
        value = F.coalesce(value, F.when((text == "true") | (number == 1), True).when((text == "false") | (number == 0), False))
        return right | value.isNotNull(), value
    return right, text


def _mended(item: Column) -> Column:
    fields = {name: _mended_field(item, name) for name in READING_FIELDS}
    accepted = F.lit(True)
    for right, _ in fields.values():
        accepted = accepted & right
    return F.struct(accepted.alias("accepted"), *(value.alias(name) for name, (_, value) in fields.items()))


def mended_readings(rejected: DataFrame) -> DataFrame:
    """(sequence_number, object_index, reading..., event_time, arrival_time) of every rejected payload that can be mended whole."""
    mended = rejected.select("sequence_number", "arrival_time", F.transform(objects_of("value"), _mended).alias("objects"))
    whole = mended.where(F.forall("objects", lambda item: item["accepted"]))
    each = whole.select("sequence_number", "arrival_time", F.posexplode("objects").alias("object_index", "_reading"))
    return each.select("sequence_number", "object_index", *typed_reading_columns(), "arrival_time")


def read_quarantine(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The quarantined payloads; a day that lost its last one holds an empty row, left out here."""
    return spark.read.schema(history_schema(schema)).parquet(path).where("sequence_number IS NOT NULL")


def replay_quarantine(spark: SparkSession, history: str, quarantine: str, schema: StructType) -> None:
    """Add what can be mended to the table at ``history``, then take it out of the one at ``quarantine``.

    ``schema`` is that of the raw payloads.  Readings that the history already
    holds aren't added again, so a run that failed at any point can be repeated.
    Only the quarantine's days that lose a payload are written.
    """
    finish_replacing(spark, quarantine, history_schema(schema), *PARTITION_COLUMNS)
    held = read_quarantine(spark, quarantine, schema)
    mended = stored(with_arrival_partitions(mended_readings(held)), "mended-readings")
    days = mended.select(*PARTITION_COLUMNS).distinct()
    known = spark.read.schema(mended.schema).parquet(history).where("object_index IS NOT NULL")
    keys = ["sequence_number", "object_index", *PARTITION_COLUMNS]
    mended.join(known.select(*keys), keys, "left_anti").select(*mended.columns).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(history)

    left = held.join(days, [*PARTITION_COLUMNS], "left_semi").join(mended.select("sequence_number"), "sequence_number", "left_anti")
    empty_rows = days.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields), *PARTITION_COLUMNS)
    replace_folders(left.select(*empty_rows.columns).unionByName(empty_rows), quarantine, *PARTITION_COLUMNS)
