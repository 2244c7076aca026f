"""Jobs over the stored serving table: audits, deduplication, resume state,
content hashes, alarm points and site records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..columns import SERVING_KEY, VOLTAGES
from ..functions.hashing import content_hash
from ..functions.timeops import week_of_month
from ..operators import enrich, metrics
from ..session import fresh_dir, work_root
from ..sources.resume_state import save_resume_point, saved_points
from ..sources.serving_table import change_rows
from ..sources.tables import read_table


def serving(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "serving_readings")


def reading_count(stored: DataFrame) -> DataFrame:
    """Number of stored rows, duplicates included."""
    return stored.agg(F.count(F.lit(1)).alias("number_of_readings"))


def key_uniqueness_audit(stored: DataFrame) -> DataFrame:
    """Every (gateway_serial, timestamp) held by more than one row."""
    return (
        stored.groupBy(*SERVING_KEY)
        .agg(F.count(F.lit(1)).alias("row_count"), F.min("id").alias("min_id"),
             F.max("id").alias("max_id"))
        .where(F.col("row_count") > 1)
    )


def dedupe_keep_first(stored: DataFrame) -> DataFrame:
    """Rows to delete so each key keeps only its lowest id."""
    w = Window.partitionBy(*SERVING_KEY)
    return (
        stored.select("id", *SERVING_KEY, "date", F.min("id").over(w).alias("kept_id"))
        .where(F.col("id") != F.col("kept_id"))
    )


def first_per_key(stored: DataFrame) -> DataFrame:
    """The stored row with the lowest id for each key."""
    cols = [c for c in stored.columns if c not in SERVING_KEY]
    return (stored.groupBy(*SERVING_KEY)
            .agg(F.min_by(F.struct(*cols), F.col("id")).alias("_r"))
            .select(*SERVING_KEY, "_r.*")
            .select(*stored.columns))


RESUME_DEPTH = 100


def resume_point(stored: DataFrame, depth: int = RESUME_DEPTH) -> DataFrame:
    """The earliest of the ``depth`` latest distinct timestamps.

    Null when the table is empty; the earliest of all with fewer values.
    The distinct step aggregates map-side, so only each partition's distinct
    timestamps are shuffled; the top ``depth`` is a bounded sort.
    """
    latest = (stored.select("timestamp").where(F.col("timestamp").isNotNull())
              .distinct().orderBy(F.col("timestamp").desc()).limit(depth))
    return latest.agg(F.min("timestamp").alias("resume_point"))


def week_of_month_dates(stored: DataFrame) -> DataFrame:
    return stored.select("date").distinct().select("date", week_of_month(F.col("date")).alias("week_of_month"))


def voltage_unbalance_rows(stored: DataFrame) -> DataFrame:
    a, b, c = (F.col(v) for v in VOLTAGES)
    return stored.select("id", metrics.voltage_unbalance_abs(a, b, c).alias("voltage_unbalance_calculated"))


def metric_points(stored: DataFrame) -> DataFrame:
    """Four long-format voltage points per row whose voltages are all present."""
    present = F.col(VOLTAGES[0]).isNotNull() & F.col(VOLTAGES[1]).isNotNull() & F.col(VOLTAGES[2]).isNotNull()
    rows = stored.where(present).select("id", "gateway_serial", F.col("timestamp").alias("ts"), *VOLTAGES)
    pts = metrics.voltage_points(rows, *VOLTAGES, keep=("id", "ts", "gateway_serial"))
    return pts.select("id", "metric_name", "value", "unit", "ts", "gateway_serial")


def content_hashes(stored: DataFrame) -> DataFrame:
    return stored.select("id", content_hash(F.col("date"), F.col("timestamp")).alias("hash_id"))


def site_records(stored: DataFrame, registry: DataFrame) -> DataFrame:
    gateways = stored.select("gateway_serial").distinct()
    return enrich.site_lookup(gateways, registry)


# Jobs ---------------------------------------------------------------------

def reading_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return reading_count(serving(spark, folder))


def key_uniqueness_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return key_uniqueness_audit(serving(spark, folder))


def dedupe_keep_first_job(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate rows deleted from the serving table."""
    work_root(spark)
    stored_rows = serving(spark, folder)
    extra = dedupe_keep_first(stored_rows).checkpoint()
    change_rows(stored_rows, fresh_dir(spark, "serving"), removed=extra)
    return extra.select("id", "gateway_serial", "timestamp", "kept_id")


def resume_point_job(spark: SparkSession, folder: str) -> DataFrame:
    """The time from which a replay must restart, saved for it."""
    path = fresh_dir(spark, "resume")
    save_resume_point(resume_point(serving(spark, folder)), path)
    return saved_points(spark, path).select("resume_point")


def week_of_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return week_of_month_dates(serving(spark, folder))


def voltage_unbalance_abs_job(spark: SparkSession, folder: str) -> DataFrame:
    return voltage_unbalance_rows(serving(spark, folder))


def metric_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return metric_points(serving(spark, folder))


def content_hash_job(spark: SparkSession, folder: str) -> DataFrame:
    return content_hashes(serving(spark, folder))


def site_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return site_records(serving(spark, folder), read_table(spark, folder, "site_registry"))


OUTAGE_GAP = "90 seconds"


def outage_intervals(stored_rows: DataFrame, gap: str = OUTAGE_GAP) -> DataFrame:
    """Supply outages: runs of minutes at which a gateway reported all three voltages as 0.

    A minute counts when any stored copy of it has all-zero voltages.
    Consecutive outage minutes (no more than ``gap`` apart) form one
    interval. Only outage rows reach the shuffle, and the session windows
    are built by a hash aggregate per gateway, so a gateway with a large
    share of all readings sends just its outage minutes to one task.
    Output: gateway_serial, outage_start, outage_end (last outage minute),
    outage_minutes.
    """
    zero = F.lit(True)
    for v in VOLTAGES:
        zero = zero & (F.col(v) == F.lit(0.0))
    minutes = (stored_rows.where(zero).select("gateway_serial", "timestamp")
               .where(F.col("timestamp").isNotNull()).distinct())
    runs = minutes.groupBy("gateway_serial", F.session_window("timestamp", gap).alias("s")).agg(
        F.min("timestamp").alias("outage_start"), F.max("timestamp").alias("outage_end"),
        F.count(F.lit(1)).alias("outage_minutes"))
    return runs.select("gateway_serial", "outage_start", "outage_end", "outage_minutes")


def outage_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    """All-zero-voltage outage intervals per gateway from the serving table."""
    return outage_intervals(serving(spark, folder))


OVERLOAD_PERCENT = 100.0


def transformer_overload(stored_rows: DataFrame, limit: float = OVERLOAD_PERCENT) -> DataFrame:
    """Per gateway and local day: readings loaded above ``limit`` percent and the peak loading.

    Each reading counts once (its lowest-id copy). The rows are shuffled
    once, by (gateway_serial, date): the per-key step runs within those
    partitions because the key's timestamp fixes its date, and a
    gateway-day holds at most one reading per minute, so no group grows
    with the table.
    """
    rows = stored_rows.select("id", "gateway_serial", "date", "timestamp", "transformer_load_percentage")
    by_day = rows.repartition("gateway_serial", "date")
    first = (by_day.groupBy("gateway_serial", "date", "timestamp")
             .agg(F.min_by("transformer_load_percentage", "id").alias("loading")))
    over = F.col("loading") > F.lit(limit)
    return first.groupBy("gateway_serial", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(over).alias("overloaded_readings"),
        F.max("loading").alias("peak_loading_percentage"),
    )


def transformer_overload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overloaded readings per gateway and day from the serving table."""
    return transformer_overload(serving(spark, folder))


# Reference SQL (DuckDB dialect) stating what each job returns --------------

READING_COUNT_SQL = "SELECT count(*) AS number_of_readings FROM serving_readings"

DUPLICATE_KEYS_SQL = """
SELECT gateway_serial, timestamp, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM serving_readings GROUP BY gateway_serial, timestamp HAVING count(*) > 1
"""

ROWS_TO_DELETE_SQL = """
SELECT id, gateway_serial, timestamp, kept_id FROM (
  SELECT id, gateway_serial, timestamp,
         min(id) OVER (PARTITION BY gateway_serial, timestamp) AS kept_id
  FROM serving_readings) WHERE id <> kept_id
"""

RESUME_POINT_SQL = """
SELECT min(timestamp) AS resume_point FROM (
  SELECT DISTINCT timestamp FROM serving_readings WHERE timestamp IS NOT NULL
  ORDER BY timestamp DESC LIMIT 100)
"""

WEEK_OF_MONTH_SQL = """
SELECT date, CAST(weekofyear(date) - weekofyear(date_trunc('month', date)) + 1 AS INTEGER) AS week_of_month
FROM (SELECT DISTINCT date FROM serving_readings)
"""

VOLTAGE_UNBALANCE_SQL = """
SELECT id, CASE
  WHEN a IS NULL OR b IS NULL OR c IS NULL THEN NULL
  WHEN (a + b + c) / 3 <= 0 THEN 0.0
  ELSE greatest(abs(a - (a + b + c) / 3), abs(b - (a + b + c) / 3), abs(c - (a + b + c) / 3))
       / ((a + b + c) / 3) * 100 END AS voltage_unbalance_calculated
FROM (SELECT id, line_to_neutral_voltage_phase_a AS a, line_to_neutral_voltage_phase_b AS b,
             line_to_neutral_voltage_phase_c AS c FROM serving_readings)
"""

METRIC_POINTS_SQL = """
WITH r AS (
  SELECT id, timestamp AS ts, gateway_serial, line_to_neutral_voltage_phase_a AS a,
         line_to_neutral_voltage_phase_b AS b, line_to_neutral_voltage_phase_c AS c
  FROM serving_readings
  WHERE line_to_neutral_voltage_phase_a IS NOT NULL AND line_to_neutral_voltage_phase_b IS NOT NULL
    AND line_to_neutral_voltage_phase_c IS NOT NULL)
SELECT id, 'VoltagePhase_A' AS metric_name, a AS value, 'None' AS unit, ts, gateway_serial FROM r
UNION ALL SELECT id, 'VoltagePhase_B', b, 'None', ts, gateway_serial FROM r
UNION ALL SELECT id, 'VoltagePhase_C', c, 'None', ts, gateway_serial FROM r
UNION ALL SELECT id, 'VoltageUnbalanceCalculated',
  CASE WHEN (a + b + c) / 3 <= 0 THEN 0.0
       ELSE greatest(abs(a - (a + b + c) / 3), abs(b - (a + b + c) / 3), abs(c - (a + b + c) / 3))
            / ((a + b + c) / 3) * 100 END,
  'Percent', ts, gateway_serial FROM r
"""

SITE_RECORDS_SQL = """
SELECT g.gateway_serial, s.serial IS NOT NULL AS listed,
       CASE WHEN s.serial IS NOT NULL THEN s.asset_id ELSE 'C' || right(g.gateway_serial, 3) END AS asset_id,
       coalesce(s.tier, 'CRITICAL') AS tier, coalesce(s.enabled, true) AS enabled
FROM (SELECT DISTINCT gateway_serial FROM serving_readings) g
LEFT JOIN site_registry s ON s.serial = g.gateway_serial
"""

OUTAGE_INTERVALS_SQL = """
WITH m AS (
  SELECT DISTINCT gateway_serial, timestamp FROM serving_readings
  WHERE line_to_neutral_voltage_phase_a = 0 AND line_to_neutral_voltage_phase_b = 0
    AND line_to_neutral_voltage_phase_c = 0 AND timestamp IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(timestamp) OVER (PARTITION BY gateway_serial ORDER BY timestamp)
                      >= timestamp - INTERVAL 90 SECOND THEN 0 ELSE 1 END AS starts
  FROM m
), r AS (
  SELECT *, sum(starts) OVER (PARTITION BY gateway_serial ORDER BY timestamp) AS run FROM g
)
SELECT gateway_serial, min(timestamp) AS outage_start, max(timestamp) AS outage_end, count(*) AS outage_minutes
FROM r GROUP BY gateway_serial, run
"""

TRANSFORMER_OVERLOAD_SQL = """
WITH first AS (
  SELECT gateway_serial, date, timestamp, arg_min_null(transformer_load_percentage, id) AS loading
  FROM serving_readings GROUP BY gateway_serial, date, timestamp
)
SELECT gateway_serial, date, count(*) AS readings, count(*) FILTER (WHERE loading > 100.0) AS overloaded_readings,
       max(loading) AS peak_loading_percentage
FROM first GROUP BY gateway_serial, date
"""
