"""One sensor reading per payload, from either JSON text or a binary ``Reading``.

JSON devices send ``{"eqp": .., "v": .., "unit": .., "ms": ..}``.  A payload
whose first byte is ``{`` is treated as JSON: it must be UTF-8 and a JSON
object whose ``v`` is a finite number.  Everything else is decoded as a
Protobuf ``Reading``; a NaN value there makes the reading unusable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions.protobuf import with_decoded_readings

JSON = "json"
PROTOBUF = "protobuf"
BAD = "bad"

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_payload(payload: Column | str) -> Column:
    """True when the payload's first byte is ``{`` (JSON text rather than Protobuf)."""
    return F.substring(_col(payload), 1, 1) == F.lit(b"{")


def _is_number(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).rlike(_NUMERIC_TYPE), F.lit(False))


def json_reading(payload: Column | str) -> Column:
    """Struct ``(ok, eqp_id, sample_ms, value, unit)`` parsed from JSON text."""
    doc = F.try_parse_json(F.try_validate_utf8(_col(payload).cast("string")))
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    v = F.try_variant_get(doc, "$.v", "variant")
    value = F.try_variant_get(doc, "$.v", "double")
    ok = (
        is_object
        & _is_number(v)
        & value.isNotNull()
        & ~F.isnan(value)
        & (F.abs(value) != F.lit(float("inf")))
    )
    ms_variant = F.try_variant_get(doc, "$.ms", "variant")
    ms_decimal = F.try_variant_get(doc, "$.ms", "decimal(38,9)")
    ms_integral = _is_number(ms_variant) & (ms_decimal == F.floor(ms_decimal))
    sample_ms = F.when(ms_integral, ms_decimal.try_cast("bigint"))
    return F.struct(
        ok.alias("ok"),
        F.try_variant_get(doc, "$.eqp", "string").alias("eqp_id"),
        sample_ms.alias("sample_ms"),
        value.alias("value"),
        F.try_variant_get(doc, "$.unit", "string").alias("unit"),
    )


READING_FIELDS = ["format", "eqp_id", "sample_ms", "value", "unit", "battery"]


def with_reading(df: DataFrame, payload: str = "payload") -> DataFrame:
    """``df`` plus ``format, eqp_id, sample_ms, value, unit, battery`` decoded from ``payload``.

    ``format`` is ``json``, ``protobuf`` or ``bad``; the other fields are NULL
    for ``bad``.  JSON text is parsed in the JVM; only the other payloads go
    through the per-partition Protobuf decoder.
    """
    decoded = with_decoded_readings(df, payload)
    p = F.col(payload)
    as_json = is_json_payload(p)
    j = json_reading(p)
    good_json = as_json & j["ok"]
    good_pb = ~as_json & F.coalesce(F.col("_pb_ok") & ~F.isnan("_pb_value"), F.lit(False))
    fmt = F.when(good_json, F.lit(JSON)).when(good_pb, F.lit(PROTOBUF)).otherwise(F.lit(BAD))

    def pick(json_field: Column | None, pb_field: str) -> Column:
        out = F.when(good_pb, F.col(pb_field))
        return F.when(good_json, json_field).otherwise(out) if json_field is not None else out

    return decoded.select(
        *df.columns,
        fmt.alias("format"),
        pick(j["eqp_id"], "_pb_eqp_id").alias("eqp_id"),
        pick(j["sample_ms"], "_pb_sample_ms").alias("sample_ms"),
        pick(j["value"], "_pb_value").alias("value"),
        pick(j["unit"], "_pb_unit").alias("unit"),
        pick(None, "_pb_battery").alias("battery"),
    )
