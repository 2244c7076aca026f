"""Power metrics of a three-phase reading.

All functions are Column expressions over the serving column names, so they
run inside whole-stage code generation in batch and streaming jobs alike.
The order of operations follows the published formulas, so floating-point
results match them bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..columns import (ACTIVE_POWERS, CURRENTS, PHASE_VALUES, POWER_FACTORS,
                       REACTIVE_POWERS, SIGNED_VALUES, VOLTAGES)
from ..functions.numbers import safe_float

# Factor the serving load multiplies load by to get `energy` (a ten-minute
# share of a kW reading), kept as the literal the published formula uses.
ENERGY_FACTOR = 0.166667
MINUTES_PER_HOUR = 60.0

REJECT_REASONS = ("zero_voltage", "zero_current", "zero_power_factor", "zero_capacity")


def _sum3(cols) -> Column:
    a, b, c = (F.col(x) if isinstance(x, str) else x for x in cols)
    return (a + b) + c


def mean3(cols) -> Column:
    return _sum3(cols) / F.lit(3.0)


def phase_normalize(df: DataFrame, source: dict[str, Column] | None = None) -> DataFrame:
    """Absolute safe doubles for the 15 phase values; safe doubles for the rest.

    ``source`` maps a column name to the parsed value to normalise (default:
    the column itself). Null, absent or unparsable values become 0.0.
    """
    source = source or {}
    cols = {}
    for name in PHASE_VALUES:
        cols[name] = F.abs(safe_float(source.get(name, F.col(name))))
    for name in SIGNED_VALUES:
        cols[name] = safe_float(source.get(name, F.col(name)))
    return df.withColumns(cols)


def load() -> Column:
    return _sum3(ACTIVE_POWERS)


def reactive_total() -> Column:
    return _sum3(REACTIVE_POWERS)


def power_factor_mean() -> Column:
    return mean3(POWER_FACTORS)


def power_totals(df: DataFrame) -> DataFrame:
    """load, reactive_power_overall and power_factor_overall from the phases."""
    return df.withColumns({
        "load": load(),
        "reactive_power_overall": reactive_total(),
        "power_factor_overall": power_factor_mean(),
    })


def interval_energy(df: DataFrame, load_col: str = "load") -> DataFrame:
    """distributed_electricity = load / 60 and energy = load * 0.166667."""
    return df.withColumns({
        "distributed_electricity": F.col(load_col) / F.lit(MINUTES_PER_HOUR),
        "energy": F.col(load_col) * F.lit(ENERGY_FACTOR),
    })


def upward_unbalance(cols) -> Column:
    """(max - mean) / mean * 100 over three phases; null when the mean is 0."""
    mean = mean3(cols)
    top = F.greatest(*(F.col(c) for c in cols))
    return F.try_divide(top - mean, mean) * F.lit(100.0)


def phase_unbalance(df: DataFrame) -> DataFrame:
    """Upward voltage and current unbalance, replacing the device's factors."""
    return df.withColumns({
        "voltage_unbalance_factor": upward_unbalance(VOLTAGES),
        "current_unbalance_factor": upward_unbalance(CURRENTS),
    })


def loading_percentage(load_col: Column, pf_col: Column, capacity: Column) -> Column:
    """((load / power factor) / capacity) * 100; null when a divisor is 0."""
    return F.try_divide(F.try_divide(load_col, pf_col), capacity) * F.lit(100.0)


def transformer_loading(df: DataFrame, capacity_col: str = "transformer_capacity") -> DataFrame:
    return df.withColumn(
        "transformer_load_percentage",
        loading_percentage(F.col("load"), F.col("power_factor_overall"), F.col(capacity_col)),
    )


def reject_reason(capacity_col: str = "transformer_capacity") -> Column:
    """First unmeasurable condition of a normalised reading, else null.

    Tested in order: zero mean voltage, current, power factor, then zero
    transformer capacity (unknown gateways have capacity 0).
    """
    return (
        F.when(mean3(VOLTAGES) == 0, F.lit("zero_voltage"))
        .when(mean3(CURRENTS) == 0, F.lit("zero_current"))
        .when(mean3(POWER_FACTORS) == 0, F.lit("zero_power_factor"))
        .when(F.col(capacity_col) == 0, F.lit("zero_capacity"))
    )


def serving_metrics(df: DataFrame, capacity_col: str = "transformer_capacity") -> DataFrame:
    """All derived serving columns of a normalised reading."""
    df = power_totals(df)
    df = interval_energy(df)
    df = phase_unbalance(df)
    return transformer_loading(df, capacity_col)


def voltage_unbalance_abs(va: Column, vb: Column, vc: Column) -> Column:
    """max |v - mean| / mean * 100 on signed voltages; 0 when mean <= 0.

    Any null voltage gives null.
    """
    mean = ((va + vb) + vc) / F.lit(3.0)
    spread = F.greatest(F.abs(va - mean), F.abs(vb - mean), F.abs(vc - mean))
    value = F.when(mean <= 0, F.lit(0.0)).otherwise(spread / mean * F.lit(100.0))
    return F.when(va.isNotNull() & vb.isNotNull() & vc.isNotNull(), value)


# Metric names and units of the published voltage points.
VOLTAGE_POINTS = (
    ("VoltagePhase_A", "None"),
    ("VoltagePhase_B", "None"),
    ("VoltagePhase_C", "None"),
    ("VoltageUnbalanceCalculated", "Percent"),
)


def voltage_points(df: DataFrame, va: str, vb: str, vc: str, keep: tuple[str, ...],
                   more: tuple[tuple[str, Column, str], ...] = ()) -> DataFrame:
    """Four long-format points per row: three phase voltages and the unbalance.

    ``more`` adds points of the same row, as (name, value, unit).

    Output columns: ``keep`` + metric_name, value, unit.
    """
    a, b, c = F.col(va), F.col(vb), F.col(vc)
    vuc = voltage_unbalance_abs(a, b, c)
    pairs = [(F.lit(name), val, F.lit(unit))
             for (name, unit), val in zip(VOLTAGE_POINTS, (a, b, c, vuc))]
    pairs += [(F.lit(name), val, F.lit(unit)) for name, val, unit in more]
    points = F.array(*(F.struct(n.alias("metric_name"), v.cast("double").alias("value"),
                                u.alias("unit")) for n, v, u in pairs))
    return df.select(*keep, F.inline(points))
