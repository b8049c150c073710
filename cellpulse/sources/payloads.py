"""Raw keyed payloads -> typed readings, with a quarantine for bad payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import payload_accepted, reading_struct, with_variant
from ..functions.times import parse_event_time
from ..operators.rules import nan_to_null
from ..schema import NUMBER_FIELDS, READING_FIELDS


class RejectedPayloadError(ValueError):
    """Raised by ``parse_readings(on_error="fail")`` when a payload is rejected."""


def with_parsed_payload(raw: DataFrame, value_col: str = "value", name: str = "_reading") -> DataFrame:
    """Add a struct column holding ``accepted`` and the typed fields of the payload.

    The struct is produced through ``inline(array(...))``: the generator keeps a
    later filter on ``accepted`` from being pushed under the projection, which
    would copy the JSON parse into the filter and parse every payload twice.
    """
    parsed = with_variant(raw, value_col)
    parsed = parsed.withColumn(name, reading_struct("_wrapped", F.col(value_col))).drop("_wrapped")
    keep = [c for c in parsed.columns if c != name]
    return parsed.select(*keep, F.inline(F.array(F.struct(F.col(name).alias(name)))))


def with_acceptance(raw: DataFrame, value_col: str = "value", name: str = "_accepted") -> DataFrame:
    """Add only the boolean acceptance of each payload, without reading its values.

    For counts and the quarantine, which never look at the typed fields, this
    skips the typed JSON read of every payload.  Like ``with_parsed_payload``
    it goes through a generator, so a later filter is not pushed under it.
    """
    checked = with_variant(raw, value_col)
    checked = checked.withColumn(name, payload_accepted("_wrapped")).drop("_wrapped")
    return checked.select(*raw.columns, F.inline(F.array(F.struct(F.col(name).alias(name)))))


def typed_reading_columns(struct_name: str = "_reading") -> list:
    """The thirteen fields (NaN as null) and the parsed event time, from the parse struct."""
    cols = []
    for field in READING_FIELDS:
        c = F.col(f"{struct_name}.{field}")
        if field in NUMBER_FIELDS:
            c = nan_to_null(c)
        cols.append(c.alias(field))
    cols.append(parse_event_time(F.col(f"{struct_name}.timestamp")).alias("event_time"))
    return cols


def parse_readings(raw: DataFrame, value_col: str = "value", keep=("sequence_number",), on_error: str = "quarantine") -> DataFrame:
    """Typed readings of the accepted payloads of a raw ``(…, value, arrival_time)`` frame.

    ``keep`` names input columns copied in front of the reading fields;
    ``arrival_time`` is copied after them when present.  With
    ``on_error="fail"`` a rejected payload raises ``RejectedPayloadError`` (this
    needs an action, so it is meant for batch runs).
    """
    parsed = with_parsed_payload(raw, value_col)
    if on_error == "fail":
        bad = parsed.where(~F.col("_reading.accepted")).select(value_col).limit(1).collect()
        if bad:
            raise RejectedPayloadError(f"rejected payload: {bad[0][0]!r}")
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    tail = [F.col("arrival_time")] if "arrival_time" in raw.columns else []
    return parsed.where(F.col("_reading.accepted")).select(*[F.col(k) for k in keep], *typed_reading_columns(), *tail)


def rejected_payloads(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """The input rows whose payload is not accepted, every column unchanged."""
    return with_acceptance(raw, value_col).where(~F.col("_accepted")).select(*raw.columns)
