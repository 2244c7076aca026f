"""A bit table of fixed size that drops most rows without a partner before a shuffle.

It never drops a row that has one, so joins after it give the same result. When
a corpus has far more values than bits, it lets more through and saves less.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def bit_table(rows: DataFrame, value: Column) -> np.ndarray:
    """Set the bit of each ``value`` (a long). At most 2 ** 20 rows reach the driver."""
    cell = value.bitwiseAND(F.lit(BITS - 1))
    found = rows.select(F.shiftright(cell, 6).alias("at"), F.expr("1L").alias("one"), cell.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    found = found.groupBy("at").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, dtype=np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table


def may_hold(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` (signed 64-bit) have their bit set."""
    cells = values & (BITS - 1)
    return (table[cells >> 6] >> (cells & 63)) & 1 == 1
