"""Numeric reading helpers.

Device payloads carry measures as JSON numbers, numeric strings, nulls or
junk. ``text_to_double`` accepts the decimal, exponent, infinity and NaN forms
a Python ``float()`` accepts, and rejects Java-only forms such as ``1d`` that
a plain Spark cast would take.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or exponent notation, or the special values, with optional sign and
# surrounding white space.
NUMERIC_TEXT = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))\s*$"

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def text_to_double(text: Column) -> Column:
    """Double of numeric text, null for anything else."""
    return F.when(text.rlike(NUMERIC_TEXT), F.trim(text).try_cast("double"))


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    t = variant_type(v)
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_json_string(v: Column) -> Column:
    return variant_type(v) == F.lit("STRING")


def is_json_integer(v: Column) -> Column:
    return variant_type(v).isin(*INTEGER_TYPES)


def json_double(v: Column) -> Column:
    """A JSON number, or a numeric JSON string, as double; else null."""
    t = variant_type(v)
    return (
        F.when(t == F.lit("STRING"), text_to_double(F.try_variant_get(v, "$", "string")))
        .when(t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
              F.try_variant_get(v, "$", "double"))
    )


def json_string(v: Column) -> Column:
    """A JSON string's text; null for every other kind of value."""
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))


def json_bigint(v: Column) -> Column:
    """A JSON integer as BIGINT; null for every other kind of value."""
    return F.when(is_json_integer(v), F.try_variant_get(v, "$", "bigint"))


def safe_float(value: Column, default: float = 0.0) -> Column:
    """The value as double, ``default`` when null, absent or unparsable.

    NaN and infinity pass through unchanged.
    """
    return F.coalesce(value, F.lit(float(default)))


def safe_text_float(text: Column, default: float = 0.0) -> Column:
    return safe_float(text_to_double(text), default)
