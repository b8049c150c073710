"""Alert-function invocations: envelopes of base64 records -> raw payload rows.

An envelope is ``{"Records": [{"kinesis": {"partitionKey", "sequenceNumber",
"data": <base64 of one payload>}}, ...]}``.  Each element becomes one row with
its 0-based position; ``value`` is the decoded UTF-8 text, null when ``data``
is absent, not base64 or not UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import reading_struct, with_variant
from ..sources.payloads import typed_reading_columns

# Elements are first taken as the text they are written in, whatever their JSON
# type, so one odd element never costs the others.
ENVELOPE_SCHEMA = "Records array<string>"
ELEMENT_SCHEMA = "kinesis struct<partitionKey string, sequenceNumber string, data string>"

# Standard base64 text in groups of four, padded; line breaks are ignored.
_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def decode_base64_text(data) -> F.Column:
    """UTF-8 text of base64 data; null when not base64 or not valid UTF-8."""
    compact = F.regexp_replace(data, "[\r\n]", "")
    raw = F.when(compact.rlike(_BASE64), F.try_to_binary(compact, F.lit("base64")))
    return F.try_validate_utf8(raw.cast("string"))


def envelope_elements(batches: DataFrame, payload_col: str = "payload", outer: bool = False) -> DataFrame:
    """One row per element of Records with ``element_index`` and the raw ``data`` text.

    With ``outer=True`` an envelope with no elements keeps one row whose
    ``element_index`` is null, so per-invocation counters see it.
    """
    env = batches.withColumn("_records", F.from_json(payload_col, ENVELOPE_SCHEMA).getField("Records"))
    explode = F.posexplode_outer if outer else F.posexplode
    keep = [c for c in batches.columns if c != payload_col]
    rows = env.select(*keep, explode("_records").alias("element_index", "_text"))
    element = F.from_json("_text", ELEMENT_SCHEMA).getField("kinesis")
    rows = rows.select(*keep, F.col("element_index").cast("int").alias("element_index"), element.alias("_el"))
    return rows.select(
        *keep,
        "element_index",
        F.col("_el.partitionKey").alias("partition_key"),
        F.col("_el.sequenceNumber").alias("sequence_number"),
        F.col("_el.data").alias("data"),
    )


def unwrap_envelopes(batches: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Raw payload rows of every envelope element, decoded to text."""
    el = envelope_elements(batches, payload_col)
    return el.select("request_id", "element_index", "partition_key", "sequence_number", decode_base64_text(F.col("data")).alias("value"))


def parsed_elements(batches: DataFrame, payload_col: str = "payload", outer: bool = False) -> DataFrame:
    """Envelope elements with ``data``, decoded ``value``, ``accepted`` and the typed reading."""
    el = envelope_elements(batches, payload_col, outer=outer).withColumn("value", decode_base64_text(F.col("data")))
    el = with_variant(el, "value")
    el = el.withColumn("_reading", reading_struct("_wrapped", F.col("value"))).drop("_wrapped")
    keep = [c for c in el.columns if c != "_reading"]
    el = el.select(*keep, F.inline(F.array(F.struct(F.col("_reading").alias("_reading")))))
    accepted = F.col("value").isNotNull() & F.col("_reading.accepted")
    return el.select(*keep, accepted.alias("accepted"), *typed_reading_columns())


def envelope_rejects(batches: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Elements that cannot become a reading, with their raw data for replay."""
    el = parsed_elements(batches, payload_col)
    return el.where(~F.col("accepted")).select("request_id", "element_index", "data")
