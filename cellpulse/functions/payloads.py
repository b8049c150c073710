"""Strict reading of one JSON payload into the thirteen reading fields.

A payload is accepted when it is exactly one JSON object (white space around it
allowed) and each reading field that is present and not null has its JSON type:
text for the five string fields, a number for the seven numeric ones, true or
false for ``network_drop``.  Unknown keys are ignored; absent fields are null;
the bare literal ``NaN`` is read as null; of a repeated key, the last value counts
in sessions that accept repeated keys (``sources.tables.accept_repeated_keys``).

Parsing uses Spark's VARIANT type, which keeps each value's JSON type, so a
latency sent as text ("200.0") or a drop flag sent as 1 is seen and rejected
rather than silently converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import BOOLEAN_FIELDS, NUMBER_FIELDS, READING_FIELDS, STRING_FIELDS

# Consumes, from where the previous match ended, text outside string literals up
# to a bare NaN token; string literals are skipped whole so NaN inside text stays.
_BARE_NAN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+"|N(?!aN))*+)NaN'

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def variant_of_payload(value, nan: str = "null") -> Column:
    """A JSON array that holds the payload first; null when the text is not exactly one JSON value.

    The parser stops at the closing bracket of an array and ignores what
    follows.  So a hash of the text stands after it: where the text closes the
    array itself or holds further values, the hash is not the second element.
    ``nan`` is the JSON that stands for a bare NaN, which JSON lacks.
    """
    value = _col(value)
    cleaned = F.when(value.contains("NaN"), F.regexp_replace(value, _BARE_NAN, f"$1{nan}")).otherwise(value)
    check = F.xxhash64(value)
    parsed = F.try_parse_json(F.concat(F.lit("["), cleaned, F.lit(","), check.cast("string"), F.lit("]")))
    whole = lambda v: F.when((F.try_variant_get(v, "$[1]", "bigint") == check) & F.variant_get(v, "$[2]", "variant").isNull(), v)
    return F.transform(F.array(parsed), whole)[0]


def with_variant(df: DataFrame, text: str, name: str = "_wrapped") -> DataFrame:
    """``df`` with ``variant_of_payload`` of its column ``text``."""
    return df.withColumn(name, variant_of_payload(F.col(text)))


def type_ok(field: str, kind: Column) -> Column:
    """Whether ``kind``, the JSON type of a field or null where it is absent, is one that ``field`` may have."""
    if field in STRING_FIELDS:
        allowed = kind == "STRING"
    elif field in NUMBER_FIELDS:
        allowed = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    else:
        allowed = kind == "BOOLEAN"
    return kind.isNull() | (kind == "VOID") | allowed


def _spark_type(field: str) -> str:
    if field in STRING_FIELDS:
        return "string"
    if field in NUMBER_FIELDS:
        return "double"
    assert field in BOOLEAN_FIELDS
    return "boolean"


# The thirteen fields with their Spark types, for reading values with from_json.
READING_DDL = ", ".join(f"{f} {_spark_type(f)}" for f in READING_FIELDS)


def payload_accepted(wrapped) -> Column:
    """True when ``wrapped`` (``variant_of_payload`` of the text) holds exactly
    one object whose present reading fields each have their JSON type; never null."""
    wrapped = _col(wrapped)
    obj = F.variant_get(wrapped, "$[0]", "variant")
    accepted = F.coalesce(F.schema_of_variant(obj).startswith("OBJECT"), F.lit(False))
    for field in READING_FIELDS:
        kind = F.schema_of_variant(F.variant_get(obj, f"$.{field}", "variant"))
        accepted = accepted & type_ok(field, kind)
    return F.coalesce(accepted, F.lit(False))


def reading_struct(wrapped, text) -> Column:
    """Struct of ``accepted`` and the thirteen typed fields of one payload.

    ``wrapped`` is ``variant_of_payload(text)``: it decides acceptance.  The
    values come from one typed ``from_json`` of the text, which is cheaper than
    thirteen variant lookups and gives the same values on accepted payloads;
    the bare NaN literal reads as a NaN double, which callers turn into null.
    """
    values = F.from_json(_col(text), READING_DDL, {"allowNonNumericNumbers": "true"})
    return F.struct(payload_accepted(wrapped).alias("accepted"), *[values.getField(f).alias(f) for f in READING_FIELDS])
