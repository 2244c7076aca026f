"""Windowed threshold alarms over long-format metric points.

Rules are rows (metric_name, statistic, period_s, comparison, threshold and
an optional gateway_serial), so they are joined rather than compiled into
code. Points are aggregated per (gateway, metric, period, window) with a
partial hash aggregate, and only the small aggregate is joined to the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeops import instant_from_micros, micros_of_ntz, ntz_from_micros

STATISTICS = ("Average", "Sum", "Maximum", "Minimum", "SampleCount")
COMPARISONS = {
    "GreaterThanThreshold": lambda v, t: v > t,
    "GreaterThanOrEqualToThreshold": lambda v, t: v >= t,
    "LessThanThreshold": lambda v, t: v < t,
    "LessThanOrEqualToThreshold": lambda v, t: v <= t,
}


def window_start_micros(micros: Column, period_s: Column) -> Column:
    """Start (epoch microseconds) of the epoch-aligned window of ``period_s`` seconds."""
    width = period_s.cast("bigint") * F.lit(1000000)
    return micros - F.pmod(micros, width)


def summaries() -> list[Column]:
    """The aggregates of ``value`` that :func:`statistic` picks from."""
    return [F.avg("value").alias("avg_value"), F.sum("value").alias("sum_value"), F.max("value").alias("max_value"),
            F.min("value").alias("min_value"), F.count(F.lit(1)).alias("n")]


def statistic(stat: Column) -> Column:
    return (
        F.when(stat == "Average", F.col("avg_value"))
        .when(stat == "Sum", F.col("sum_value"))
        .when(stat == "Maximum", F.col("max_value"))
        .when(stat == "Minimum", F.col("min_value"))
        .when(stat == "SampleCount", F.col("n").cast("double"))
    )


def breached(comparison: Column, value: Column, threshold: Column) -> Column:
    out = F.lit(False)
    expr = None
    for name, fn in COMPARISONS.items():
        expr = (F.when(comparison == name, fn(value, threshold)) if expr is None
                else expr.when(comparison == name, fn(value, threshold)))
    return F.coalesce(expr.otherwise(out), out)


def breaches(points: DataFrame, rules: DataFrame, ts_col: str = "ts", wall_clock: bool = False) -> DataFrame:
    """Breaching (rule, gateway, window) rows for points (gateway_serial, metric_name, value, ts).

    Null and NaN values are no points. A rule with a null gateway_serial
    applies to every gateway. Windows
    align to the epoch of ``ts_col``: instants for TIMESTAMP, the wall clock
    when ``wall_clock`` is set (TIMESTAMP_NTZ).
    Output: the columns of ``rules``, with the gateway that breached, start_us (epoch microseconds) and ``value``.
    """
    ts = F.col(ts_col)
    micros = micros_of_ntz(ts) if wall_clock else F.unix_micros(ts)
    periods = rules.select("metric_name", "period_s").distinct()
    pts = (points.where(F.col("value").isNotNull() & ~F.isnan(F.col("value")))
           .join(periods, "metric_name"))
    start = window_start_micros(micros, F.col("period_s"))
    agg = pts.groupBy("gateway_serial", "metric_name", "period_s", start.alias("start_us")).agg(*summaries())
    r = rules.withColumnsRenamed({"metric_name": "_m", "period_s": "_p", "gateway_serial": "_g"})
    joined = agg.join(
        r,
        (F.col("metric_name") == F.col("_m")) & (F.col("period_s") == F.col("_p"))
        & (F.col("_g").isNull() | (F.col("_g") == F.col("gateway_serial"))),
    )
    value = statistic(F.col("statistic"))
    return joined.where(breached(F.col("comparison"), value, F.col("threshold"))).select(*rules.columns, "start_us", value.alias("value"))


def evaluate(points: DataFrame, rules: DataFrame, ts_col: str = "ts",
             wall_clock: bool = False) -> DataFrame:
    """Firings of :func:`breaches`, one evaluation period per window.

    Output: rule_name, gateway_serial, window_start, window_end, statistic value.
    """
    to_ts = ntz_from_micros if wall_clock else instant_from_micros
    end_us = F.col("start_us") + F.col("period_s").cast("bigint") * F.lit(1000000)
    return breaches(points, rules, ts_col, wall_clock).select(
        "rule_name", "gateway_serial",
        to_ts(F.col("start_us")).alias("window_start"),
        to_ts(end_us).alias("window_end"),
        F.col("value").alias("average"),
    )


def incidents(broken: DataFrame) -> DataFrame:
    """Join adjoining windows of :func:`breaches` on wall clocks into incidents.

    An incident is a longest run of them for one rule and gateway, with at least ``evaluation_periods`` windows. It
    raises its alarm at the end of the window that completes that number. Rules with fewer than one period give none.
    Output: rule_name, gateway_serial, incident_start, alarm_time, incident_end, window_count, worst_value.
    """
    width = F.col("period_s").cast("bigint") * F.lit(1000000)
    # Windows in a row minus their place in that row have the same start.
    place = F.row_number().over(Window.partitionBy("rule_name", "gateway_serial").orderBy("start_us"))
    runs = broken.where("period_s >= 1 and evaluation_periods >= 1").withColumn("run", F.col("start_us") - place * width)
    found = runs.groupBy("rule_name", "gateway_serial", "period_s", "evaluation_periods", "comparison", "run").agg(
        F.min("start_us").alias("first"), F.max("start_us").alias("last"), F.count("*").alias("window_count"),
        F.max("value").alias("highest"), F.min("value").alias("lowest")).where("window_count >= evaluation_periods")
    return found.select(
        "rule_name", "gateway_serial", ntz_from_micros(F.col("first")).alias("incident_start"),
        ntz_from_micros(F.col("first") + F.col("evaluation_periods") * width).alias("alarm_time"),
        ntz_from_micros(F.col("last") + width).alias("incident_end"), "window_count",
        F.when(F.startswith("comparison", F.lit("Greater")), F.col("highest")).otherwise(F.col("lowest")).alias("worst_value"))
