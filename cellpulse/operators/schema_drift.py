"""Noticing when devices change their payloads: unknown keys and changed types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import variant_of_payload
from ..functions.times import utc_date
from ..schema import BOOLEAN_FIELDS, NUMBER_FIELDS, STRING_FIELDS


def json_type(value: Column) -> Column:
    """string, number, boolean, object, array or null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )


def payload_schema_drift(raw: DataFrame) -> DataFrame:
    """Per arrival date and shard, each key that no reading has, and each reading field of another JSON type.

    Only payloads that are exactly one JSON object count, and only their
    top-level keys.  Returns arrival_date, shard_id, field, json_type, payloads
    and first_arrival.  Keys are judged before anything is counted, so usual
    payloads cost no shuffle.
    """
    payload = F.variant_get(variant_of_payload("value", nan="0"), "$[0]", "variant")
    whole = raw.select(utc_date("arrival_time").alias("arrival_date"), "shard_id", "arrival_time", payload.alias("payload"))
    objects = whole.where(F.schema_of_variant("payload").startswith("OBJECT"))
    entries = objects.lateralJoin(raw.sparkSession.tvf.variant_explode(F.col("payload").outer()))
    typed = entries.select("arrival_date", "shard_id", "arrival_time", F.col("key").alias("field"), json_type(F.col("value")).alias("json_type"))

    wanted = F.when(F.col("field").isin(*STRING_FIELDS), "string").when(F.col("field").isin(*NUMBER_FIELDS), "number").when(F.col("field").isin(*BOOLEAN_FIELDS), "boolean")
    drifting = wanted.isNull() | ~F.col("json_type").isin("null") & (F.col("json_type") != wanted)
    return typed.where(drifting).groupBy("arrival_date", "shard_id", "field", "json_type").agg(
        F.count(F.lit(1)).alias("payloads"), F.min("arrival_time").alias("first_arrival")
    )
