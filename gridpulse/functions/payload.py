"""Strict decoding of JSON reading payloads, evaluated inside the JVM.

A payload is parsed once into a VARIANT value; the type recorded for each
field then tells an integer from a decimal, a number from a quoted number
and a JSON null from an absent field, which a lenient JSON reader would
blur.  The rules are driven by the explicit payload schema.

Decoding runs as separate projections (text, parsed value, field types,
typed fields).  The optimizer keeps a projection apart when an expensive
column feeds several later expressions, so each payload is parsed once
instead of once per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse import schemas

# Variant types that hold a whole number written without fraction or exponent.
INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Variant types of any JSON number, but for decimals, whose names go on with their precision.
NUMBER_TYPES = [*INTEGRAL_TYPES, "FLOAT", "DOUBLE"]

# Reasons a message cannot become a reading, in the order they are tested.
REJECT_REASONS = ["null_value", "not_json", "bad_id", "bad_reading"]


# White space around a payload: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def payload_text(value: Column) -> Column:
    """The payload as text with surrounding white space removed; null if it is not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), F.btrim(text, F.lit(WHITE_SPACE)))


def parse_payload(text: Column) -> Column:
    """A VARIANT array with one object when ``text`` is one complete JSON object, else null.

    The parser stops after the first complete value.  Brackets around the
    text make anything that follows the object a syntax error or a second element.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(text.startswith("{") & text.endswith("}"), parsed)


def _type_ok(kind: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        ok = kind == F.lit("STRING")
    elif isinstance(data_type, (T.IntegerType, T.LongType)):
        ok = kind.isin(INTEGRAL_TYPES)
    else:
        ok = kind.startswith("DECIMAL") | kind.isin(NUMBER_TYPES)
    return F.coalesce(ok, F.lit(False))


def decode_payloads(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``reason`` (null for a decodable payload) and the typed payload
    fields prefixed ``p_``.

    A payload is decodable when it is a JSON object with an integer ``id``
    and a numeric ``powerConsumptionDiff``.  Attributes of the wrong type,
    or absent, decode to null.
    """
    keep = df.columns
    fields = schemas.PAYLOAD.fields
    staged = df.select(*keep, payload_text(F.col(value)).alias("_text"))
    staged = staged.select(*keep, parse_payload(F.col("_text")).alias("_v"))
    staged = staged.select(
        *keep, "_v",
        (F.col("_v").isNotNull() & F.variant_get("_v", "$[1]", "variant").isNull()).alias("_obj"),
        *[F.schema_of_variant(F.variant_get("_v", f"$[0].{f.name}", "variant")).alias(f"_t_{f.name}")
          for f in fields])
    ok = {f.name: _type_ok(F.col(f"_t_{f.name}"), f.dataType) for f in fields}
    is_object = F.coalesce(F.col("_obj"), F.lit(False))
    reason = (F.when(F.col(value).isNull(), F.lit("null_value"))
              .when(~is_object, F.lit("not_json"))
              .when(~ok["id"], F.lit("bad_id"))
              .when(~ok["powerConsumptionDiff"], F.lit("bad_reading")))
    typed = [F.when(is_object & ok[f.name],
                    F.try_variant_get("_v", f"$[0].{f.name}", f.dataType.simpleString())).alias(f"p_{f.name}")
             for f in fields]
    return staged.select(*keep, reason.alias("reason"), *typed)
