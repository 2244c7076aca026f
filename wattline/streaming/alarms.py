"""Continuous voltage alarms on five-minute windows of serving readings.

Serving rows stream in; each gives four voltage points at its wall-clock
time. Points are summarised per gateway, metric and epoch-aligned tumbling
window in a stateful aggregation bounded by a watermark, so each window is
emitted once, in append mode, when the watermark passes its end; rules (a
small table) are applied to each emitted window. Windows still open when a
run stops stay in the stream's state for the next run. Until then they are
evaluated from the same rows in one batch pass, into a new folder for each run,
so the emitted windows and those of the last run's folder are all windows, once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import VOLTAGES
from ..functions.timeops import instant_to_wall, wall_to_instant
from ..operators import alarms, metrics
from ..session import fresh_dir
from ..sources.tables import read_table, stream_table
from .runner import join, run_available_now, table_exists

WATERMARK_DELAY = "10 minutes"
OUTPUT = ("rule_name", "gateway_serial", "window_start", "window_end", "average")


def serving_points(rows: DataFrame) -> DataFrame:
    """Voltage points of serving rows with all three voltages, at their wall clock.

    ``event_time`` carries the wall clock as if it were UTC, the form
    Spark's event-time windows and watermarks work on.
    """
    complete = rows.where(F.col(VOLTAGES[0]).isNotNull() & F.col(VOLTAGES[1]).isNotNull()
                          & F.col(VOLTAGES[2]).isNotNull())
    points = metrics.voltage_points(complete, *VOLTAGES, keep=("gateway_serial", "timestamp"))
    return (points.where(F.col("value").isNotNull() & ~F.isnan("value"))
            .withColumn("event_time", wall_to_instant(F.col("timestamp"), "UTC")))


def window_summaries(points: DataFrame, period_s: int) -> DataFrame:
    return (points.groupBy(F.window("event_time", f"{period_s} seconds").alias("w"), "gateway_serial", "metric_name")
            .agg(*alarms.summaries()))


def fire(windows: DataFrame, rules: DataFrame, period_s: int) -> DataFrame:
    """Rules of this period whose statistic stands to the threshold as they say, per window."""
    r = rules.where(F.col("period_s") == period_s).select(
        "rule_name", F.col("metric_name").alias("_m"), F.col("gateway_serial").alias("_g"), "statistic", "comparison", "threshold")
    joined = windows.join(r, (F.col("metric_name") == F.col("_m"))
                          & (F.col("_g").isNull() | (F.col("_g") == F.col("gateway_serial"))))
    value = alarms.statistic(F.col("statistic"))
    return joined.where(alarms.breached(F.col("comparison"), value, F.col("threshold"))).select(
        "rule_name", "gateway_serial",
        instant_to_wall(F.col("w.start"), "UTC").alias("window_start"),
        instant_to_wall(F.col("w.end"), "UTC").alias("window_end"),
        value.alias("average"))


def stream_alarms(spark: SparkSession, folder: str, out: str) -> list[str]:
    """Run the alarm stream to the end of its input, resuming an earlier run at ``out``.

    Returns the folders that together hold every firing so far once.
    """
    written = []
    rules = read_table(spark, folder, "alarm_rules")
    periods = [r.period_s for r in rules.select("period_s").distinct().collect()]
    rows = stream_table(spark, folder, "serving_readings")
    for period_s in periods:
        points = serving_points(rows).withWatermark("event_time", WATERMARK_DELAY)
        windows = window_summaries(points, period_s)
        target = join(out, f"fired_{period_s}")

        def emit(batch: DataFrame, batch_id: int, period_s=period_s, target=target) -> None:
            (fire(batch, rules, period_s).withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(target))

        query = run_available_now(windows, emit, join(out, f"_checkpoint_{period_s}"))
        watermark = (query.lastProgress or {}).get("eventTime", {}).get("watermark")
        watermark = latest_watermark(spark, join(out, f"watermark_{period_s}"), watermark)
        still_open = fresh_dir(spark, f"open-windows-{period_s}")
        write_open_windows(spark, folder, rules, period_s, watermark, still_open)
        written += [target, still_open]
    return written


def latest_watermark(spark: SparkSession, path: str, watermark: str | None) -> str | None:
    """The latest watermark of all runs; a run without new rows reports none."""
    if watermark:
        spark.createDataFrame([(watermark,)], "value string").write.mode("append").text(path)
    saved = table_exists(lambda: spark.read.text(path))
    return None if saved is None else saved.agg(F.max("value")).first()[0]


def write_open_windows(spark: SparkSession, folder: str, rules: DataFrame, period_s: int,
                       watermark: str | None, target: str) -> None:
    """Evaluate, in one batch, the windows the watermark has not closed yet.

    Only rows that can fall in such a window are read: those later than
    one period before the watermark (a filter on the bare timestamp column,
    so it reaches the scan).
    """
    rows = read_table(spark, folder, "serving_readings")
    if watermark:
        mark = dt.datetime.fromisoformat(watermark.replace("Z", "+00:00")).replace(tzinfo=None)
        rows = rows.where(F.col("timestamp") > F.lit(mark - dt.timedelta(seconds=period_s)))
    windows = window_summaries(serving_points(rows), period_s)
    if watermark:
        windows = windows.where(F.col("w.end") > F.to_timestamp(F.lit(watermark)))
    fire(windows, rules, period_s).write.mode("errorifexists").parquet(target)


def stream_alarms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every alarm firing over the serving table, streamed windows and the open tail."""
    out = fresh_dir(spark, "stream-alarms")
    fired = None
    for path in stream_alarms(spark, folder, out):
        part = spark.read.parquet(path).select(*OUTPUT)
        fired = part if fired is None else fired.unionByName(part)
    return fired


# Reference SQL (DuckDB dialect) stating what the job returns ----------------

STREAM_ALARMS_SQL = """
WITH pts AS (
  SELECT gateway_serial, timestamp, m.metric_name, m.value
  FROM serving_readings,
  LATERAL (SELECT (line_to_neutral_voltage_phase_a + line_to_neutral_voltage_phase_b
                   + line_to_neutral_voltage_phase_c) / 3.0 AS mean) mm,
  LATERAL (VALUES ('VoltagePhase_A', line_to_neutral_voltage_phase_a),
                  ('VoltagePhase_B', line_to_neutral_voltage_phase_b),
                  ('VoltagePhase_C', line_to_neutral_voltage_phase_c),
                  ('VoltageUnbalanceCalculated',
                   CASE WHEN mm.mean <= 0 THEN 0.0 ELSE greatest(abs(line_to_neutral_voltage_phase_a - mm.mean),
                        abs(line_to_neutral_voltage_phase_b - mm.mean),
                        abs(line_to_neutral_voltage_phase_c - mm.mean)) / mm.mean * 100 END)) m(metric_name, value)
  WHERE line_to_neutral_voltage_phase_a IS NOT NULL AND line_to_neutral_voltage_phase_b IS NOT NULL
    AND line_to_neutral_voltage_phase_c IS NOT NULL AND NOT isnan(m.value)
), w AS (
  SELECT gateway_serial, metric_name,
         time_bucket(INTERVAL 300 SECOND, timestamp, TIMESTAMP '1970-01-01') AS window_start,
         avg(value) AS average
  FROM pts GROUP BY ALL
)
SELECT r.rule_name, w.gateway_serial, w.window_start, w.window_start + INTERVAL 300 SECOND AS window_end, w.average
FROM w JOIN alarm_rules r ON r.metric_name = w.metric_name
 AND (r.gateway_serial IS NULL OR r.gateway_serial = w.gateway_serial)
WHERE w.average > r.threshold
"""
