"""Computing an expensive expression exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` through a one-row generator, so each is computed once per row.

    Plain projections let the optimizer inline an expression into every
    later reference and into pushed-down filters; a generator's output is
    a barrier to both. Parsing (JSON, regular expressions, zone
    conversions) therefore runs once, however often the result is used.
    """
    one = F.array(F.struct(*(c.alias(k) for k, c in columns.items())))
    return df.select("*", F.inline(one))
