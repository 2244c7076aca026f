"""Decoding of JSON payloads with built-in variant functions.

Raw device messages arrive as base64 text of UTF-8 JSON; the parsed stream
carries column-oriented JSON. Both are parsed once into a VARIANT column
and read with ``try_variant_get``/``try_cast``, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import is_json_number, is_json_string
from .once import evaluate_once

# Standard base64 alphabet in groups of four, padded, nothing else.
STRICT_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

def json_value(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null unless the text is exactly one JSON value.

    ``try_parse_json`` rejects invalid text, duplicate member names and bare
    NaN, but stops after the first value. The text is therefore parsed as the
    only item of a list and as the only member of an object: text with anything
    after its first value breaks at least one of the two.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(listed.isNotNull(), F.try_variant_get(member, "$.value", "variant"))


def decode_base64_json(df: DataFrame, data: str = "data") -> DataFrame:
    """Base64 -> bytes -> UTF-8 text -> JSON, each step computed once per row.

    Adds ``reason`` (the first failing step: ``bad_base64``, ``bad_utf8``,
    ``bad_json``, else null), ``text`` (decoded text when no step failed)
    and ``value`` (the parsed VARIANT when no step failed).
    """
    col = F.col(data)
    df = evaluate_once(df, {"_raw": F.when(col.rlike(STRICT_BASE64), F.try_to_binary(col, F.lit("base64")))})
    df = evaluate_once(df, {"_text": F.try_validate_utf8(F.col("_raw").cast("string"))})
    df = evaluate_once(df, {"value": json_value(F.col("_text"))})
    reason = (
        F.when(F.col("_raw").isNull(), F.lit("bad_base64"))
        .when(F.col("_text").isNull(), F.lit("bad_utf8"))
        .when(F.col("value").isNull(), F.lit("bad_json"))
    )
    return (df.withColumn("reason", reason)
            .withColumn("text", F.when(F.col("reason").isNull(), F.col("_text")))
            .drop("_raw", "_text"))


def object_members(v: Column) -> Column:
    """A JSON object as MAP<STRING, VARIANT>; null for any other value."""
    return v.try_cast("map<string,variant>")


def list_items(v: Column) -> Column:
    """A JSON list as ARRAY<VARIANT>; null for any other value."""
    return v.try_cast("array<variant>")


def member(v: Column, name: str) -> Column:
    """The VARIANT member ``name`` of a JSON object, null when absent."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(v, f"$['{escaped}']", "variant")


def leaf_text(v: Column) -> Column:
    """A VARIANT rendered as JSON text."""
    return F.to_json(v)


# ---------------------------------------------------------------------------
# Column-oriented payloads of the parsed stream: {"column": {"label": value}}
# ---------------------------------------------------------------------------

def payload_labels(payload: Column) -> Column:
    """Distinct row labels over all column members of a payload object."""
    cols = object_members(payload)
    return F.array_distinct(
        F.flatten(
            F.transform(
                F.map_values(cols),
                lambda x: F.coalesce(F.map_keys(object_members(x)), F.array().cast("array<string>")),
            )
        )
    )


def explode_payload_rows(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (seq, label) of each valid payload object.

    Output: ``seq``, ``label``, ``label_no`` (label as an integer, for
    arrival order), ``payload`` (the parsed VARIANT) and the ``keep`` columns.
    Payloads that are not valid JSON objects give no rows.
    """
    parsed = evaluate_once(parsed.select("seq", *keep, "data"), {"payload": json_value(F.col("data"))})
    return (
        parsed.select("seq", *keep, "payload")
        .where(object_members(F.col("payload")).isNotNull())
        .select("seq", *keep, "payload",
                F.explode(payload_labels(F.col("payload"))).alias("label"))
        .withColumn("label_no", F.col("label").try_cast("bigint"))
    )


def payload_cell(column: str, payload: str = "payload", label: str = "label") -> Column:
    """The VARIANT value of ``column`` at this row's label, null when absent."""
    escaped = column.replace("\\", "\\\\").replace("'", "\\'")
    values = F.try_variant_get(F.col(payload), f"$['{escaped}']", "map<string,variant>")
    return F.try_element_at(values, F.col(label))


def payload_long(parsed: DataFrame) -> DataFrame:
    """Column-oriented payloads -> one row per (seq, column, label).

    Payloads that are not a JSON object of objects give no rows. A JSON
    string fills ``value_text``, a JSON number ``value_number``; a numeric
    string stays text and a JSON null leaves both null.
    """
    cols = json_value(F.col("data")).try_cast("map<string,map<string,variant>>")
    return (
        evaluate_once(parsed.select("seq", "data"), {"cols": cols})
        .where(F.col("cols").isNotNull())
        .select("seq", F.explode("cols").alias("column", "labels"))
        .select("seq", "column", F.explode("labels").alias("label", "value"))
        .select(
            "seq", "column", "label",
            F.when(is_json_string(F.col("value")),
                   F.try_variant_get("value", "$", "string")).alias("value_text"),
            F.when(is_json_number(F.col("value")),
                   F.try_variant_get("value", "$", "double")).alias("value_number"),
        )
    )
