"""Jobs over the raw typed lake: range scans, schema projection, stamps,
publishing, loads into the serving table, hash backfills, replays and
threshold alarms."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import (ACTIVE_POWERS, CURRENTS, LAKE_COLUMNS, LOCAL_ZONE, POWER_FACTORS,
                       REPLAY_COLUMNS, SERVING_KEY, SERVING_TYPES, VOLTAGES)
from ..functions.hashing import content_hash
from ..functions.timeops import calendar_parts, instant_to_wall, utc_date
from ..operators import alarms, enrich, metrics
from ..operators.nesting import nest_columns
from ..session import fresh_dir, work_root
from ..sources import sinks
from ..sources.resume_state import current_resume_point, save_resume_point
from ..sources.serving_table import change_rows, current_rows
from ..sources.tables import read_table
from . import stored
from .serving import capacity_table


def lake(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_readings")


def epoch_range(df: DataFrame, lo_s: int, hi_s: int) -> DataFrame:
    """Rows whose ``timestamp`` lies in [lo_s, hi_s] epoch seconds, inclusive.

    The bounds are constants, so the comparison on the bare column reaches
    the Parquet reader as pushed filters.
    """
    lo = F.timestamp_seconds(F.lit(lo_s))
    hi = F.timestamp_seconds(F.lit(hi_s))
    return df.where((F.col("timestamp") >= lo) & (F.col("timestamp") <= hi))


def conform(df: DataFrame, columns, types: dict[str, str]) -> DataFrame:
    """Project onto ``columns``, padding absent ones with typed nulls."""
    present = set(df.columns)
    return df.select(*(F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c)
                       for c in columns))


def reorder_columns(df: DataFrame, first, types: dict[str, str] | None = None) -> DataFrame:
    """Named columns first, the rest in order; a missing named column is null."""
    types = types or {}
    present = set(df.columns)
    head = [F.col(c) if c in present else F.lit(None).cast(types.get(c, "string")).alias(c)
            for c in first]
    return df.select(*head, *(c for c in df.columns if c not in set(first)))


def ingest_stamp(df: DataFrame, run_time: dt.datetime) -> DataFrame:
    """date_extracted, timestamp_extracted (ms text) from the run time; UTC date."""
    run_utc = run_time.astimezone(dt.timezone.utc).replace(tzinfo=None) if run_time.tzinfo else run_time
    stamp = run_utc.strftime("%Y-%m-%d %H:%M:%S.") + f"{run_utc.microsecond // 1000:03d}"
    return df.withColumns({
        "timestamp_extracted": F.lit(stamp),
        "date_extracted": F.lit(run_utc.strftime("%Y%m%d")),
        "date": utc_date(F.col("timestamp")),
    })


def local_key(df: DataFrame) -> DataFrame:
    """Serving key of lake rows: the measurement time as Lagos wall clock."""
    return df.withColumn("timestamp", instant_to_wall(F.col("timestamp"), LOCAL_ZONE))


def latest_ingest(df: DataFrame, key=SERVING_KEY) -> DataFrame:
    """Per key, the row with the greatest timestamp_extracted (text order)."""
    cols = [c for c in df.columns if c not in key]
    return (df.groupBy(*key)
            .agg(F.max_by(F.struct(*cols), F.col("timestamp_extracted")).alias("_r"))
            .select(*key, "_r.*"))


def stored_keys(stored_rows: DataFrame) -> DataFrame:
    return stored_rows.select(*SERVING_KEY).where(F.col("timestamp").isNotNull())


def insert_if_absent(incoming: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Incoming rows whose key the stored table does not hold.

    A left anti-join on the key: a stored row always wins, null keys never
    match, and loading the same input twice inserts nothing the second time.
    """
    return incoming.join(stored_keys(stored_rows), list(SERVING_KEY), "left_anti")


def lake_incoming(raw: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Serving rows for the keys of ``raw`` that are not stored yet, latest ingest per key.

    Stored keys are dropped first, so only rows that can be inserted are shuffled to
    find the latest. Keys use the Lagos wall clock; rows without a time are left out.
    """
    fresh = insert_if_absent(local_key(raw.where(F.col("timestamp").isNotNull())), stored_rows)
    return latest_ingest(fresh).withColumns(calendar_parts(F.col("timestamp")))


def lake_measures(df: DataFrame) -> DataFrame:
    """Serving-load measures of lake rows: null counts 0, phases absolute."""
    return metrics.phase_normalize(df)


# Jobs ---------------------------------------------------------------------

RANGE_LO = 1772323200  # 2026-03-01 00:00:00 UTC
RANGE_HI = 1772928000  # 2026-03-08 00:00:00 UTC


def lake_range_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return epoch_range(lake(spark, folder), RANGE_LO, RANGE_HI)


def conform_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    types = dict(SERVING_TYPES)
    types["timestamp"] = "timestamp"
    return conform(lake(spark, folder), REPLAY_COLUMNS, types)


SENSOR_FIRST = ("date", "timestamp_extracted", "date_extracted", "sensor_status")


def reorder_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return reorder_columns(lake(spark, folder), SENSOR_FIRST, {"sensor_status": "string"})


STAMP_RUN_TIME = dt.datetime(2026, 3, 23, 1, 2, 3, 456789, tzinfo=dt.timezone.utc)


def ingest_stamp_job(spark: SparkSession, folder: str) -> DataFrame:
    df = ingest_stamp(lake(spark, folder), STAMP_RUN_TIME)
    return df.select("gateway_serial", "timestamp", "timestamp_extracted", "date_extracted", "date")


NEST_INPUT = ("gateway_serial", "gateway_name", "gateway_model", "device_name", "device_serial",
              "date", "date_extracted")


def nest_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    out = nest_columns(lake(spark, folder).select(*NEST_INPUT), NEST_INPUT)
    return out.select("device", "gateway", "date")


def insert_if_absent_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lake readings inserted into the serving table, which had no row of their keys."""
    work_root(spark)
    stored_rows = stored.serving(spark, folder)
    inserted = lake_incoming(lake(spark, folder), stored_rows).checkpoint()
    change_rows(stored_rows, fresh_dir(spark, "serving"), added=inserted)
    return inserted.select("gateway_serial", "timestamp", *VOLTAGES, "active_power_overall_total")


BACKFILL_FIRST = dt.date(2026, 3, 1)
BACKFILL_LAST = dt.date(2026, 3, 7)


def backfill_by_hash(raw: DataFrame, stored_rows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Serving rows with a ``hash_id`` for distinct hashes (lake rows of a UTC date range) not yet stored.

    Incoming rows get their Lagos wall-clock time and date before hashing.
    Stored rows are only hashed from the first date to the day after the last, where
    Lagos dates of the range lie: the date leads the hashed text, so rows of
    other dates cannot match.
    """
    inc = raw.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last)))
    inc = local_key(inc).withColumns(calendar_parts(F.col("timestamp")))
    inc = inc.withColumn("hash_id", content_hash(F.col("date"), F.col("timestamp")))
    have = (stored_rows.where(F.col("date").between(F.lit(first), F.lit(last + dt.timedelta(days=1))))
            .select(content_hash(F.col("date"), F.col("timestamp")).alias("hash_id")))
    fresh = inc.join(have, "hash_id", "left_anti")
    return (fresh.groupBy("hash_id")
            .agg(F.min_by(F.struct(*(c for c in inc.columns if c != "hash_id")), F.col("timestamp")).alias("_r"))
            .select("hash_id", "_r.*"))


def backfill_by_hash_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lake readings of one week that the serving table lacked by content hash, now inserted."""
    work_root(spark)
    stored_rows = stored.serving(spark, folder)
    inserted = backfill_by_hash(lake(spark, folder), stored_rows, BACKFILL_FIRST, BACKFILL_LAST).checkpoint()
    change_rows(stored_rows, fresh_dir(spark, "serving"), added=inserted)
    return inserted.select("hash_id", "gateway_serial", "timestamp")


REPLAY_UNTIL = dt.datetime(2026, 3, 23, 0, 0, 0, tzinfo=dt.timezone.utc)


def utc_instant(wall: dt.datetime) -> dt.datetime:
    """A Lagos wall clock time as a UTC instant."""
    return wall.replace(tzinfo=ZoneInfo(LOCAL_ZONE)).astimezone(dt.timezone.utc)


def replay_rows(raw: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Lake rows measured within [since, until], as the replay reads them."""
    lo_us = int((since - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    hi_us = int((until - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return raw.where((F.col("timestamp") >= F.timestamp_micros(F.lit(lo_us)))
                     & (F.col("timestamp") <= F.timestamp_micros(F.lit(hi_us))))


def replay_gap(replayed: DataFrame, stored_rows: DataFrame, capacity: DataFrame) -> DataFrame:
    """Serving rows the replay inserts: latest ingest per key, measurable, new keys only."""
    inc = lake_incoming(replayed, stored_rows)
    inc = enrich.with_capacity(lake_measures(inc), capacity)
    inc = metrics.interval_energy(metrics.power_totals(inc))
    return metrics.transformer_loading(inc).where(metrics.reject_reason().isNull())


def replay_since_saved(raw: DataFrame, stored_rows: DataFrame, capacity: DataFrame, state: str, table: str) -> DataFrame:
    """Fill the serving table at ``table`` from the lake, from the point saved at ``state`` on; returns what was inserted.

    Readings replayed are also copied as CSV. Without a saved point there is nothing to replay.
    """
    spark = raw.sparkSession
    since = current_resume_point(spark, state)
    replayed = raw.limit(0) if since is None else replay_rows(raw, utc_instant(since), REPLAY_UNTIL)
    sinks.csv_export(sinks.lake_typed(replayed), fresh_dir(spark, "replay-copy"), dt.datetime.now(dt.timezone.utc))
    inserted = replay_gap(replayed, current_rows(stored_rows, table), capacity).checkpoint()
    change_rows(stored_rows, table, added=inserted)
    return inserted


def replay_gap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lake readings since the resume point, copied as CSV and inserted where the serving table lacks them."""
    work_root(spark)
    stored_rows, state = stored.serving(spark, folder), fresh_dir(spark, "resume")
    save_resume_point(stored.resume_point(stored_rows), state)
    out = replay_since_saved(lake(spark, folder), stored_rows, capacity_table(spark, folder), state, fresh_dir(spark, "serving"))
    return out.select("gateway_serial", "timestamp", "date", "load", "transformer_load_percentage")


def lake_compact_job(spark: SparkSession, folder: str) -> DataFrame:
    """The lake in few large files, with each reading that was ingested repeatedly stored once."""
    path = fresh_dir(spark, "lake-compact")
    sinks.compact_lake(sinks.lake_typed(lake(spark, folder)), path)
    return sinks.lake_typed(spark.read.parquet(path))


def lake_points(raw: DataFrame) -> DataFrame:
    """Alarm points from lake rows: phase voltages, calculated voltage
    unbalance and the device's current unbalance factor, at the UTC instant."""
    rows = raw.where(F.col("timestamp").isNotNull())
    factor = ("CurrentUnbalanceFactor", F.col("current_unbalance_factor"), "Percent")
    return metrics.voltage_points(rows, *VOLTAGES, keep=("gateway_serial", "timestamp"), more=(factor,)).withColumnRenamed("timestamp", "ts")


def threshold_alarms_job(spark: SparkSession, folder: str) -> DataFrame:
    fired = alarms.evaluate(lake_points(lake(spark, folder)), read_table(spark, folder, "alarm_rules"))
    return fired.select("rule_name", "gateway_serial", "window_start", "average")


def parsed_value(df: DataFrame, skip=("timestamp_extracted", "date_extracted", "date")) -> Column:
    """Column-oriented JSON of one typed row: {"column": {"0": value}}.

    Timestamps become epoch milliseconds, doubles are rounded to ten
    decimals, nulls are written as JSON null.
    """
    members = []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        c = F.col(field.name)
        t = field.dataType.simpleString()
        if t == "timestamp":
            c = F.unix_millis(c)
        elif t == "double":
            c = F.when(F.isnan(c) | (F.abs(c) == float("inf")), c).otherwise(F.round(c, 10))
        members.append(F.struct(c.alias("0")).alias(field.name))
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def parsed_publish(df: DataFrame) -> DataFrame:
    """(key, value) records for the parsed stream, keyed by gateway serial."""
    return df.select(F.col("gateway_serial").alias("key"), parsed_value(df).alias("value"))


def parsed_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_publish(lake(spark, folder))


def lake_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lake rows appended to a new lake, each extraction date as a batch of its own, and read back by the table's name."""
    path = fresh_dir(spark, "lake")
    name = "lake_readings_" + path.rsplit("-", 1)[-1]
    sinks.lake_append(sinks.lake_typed(lake(spark, folder)), path, name)
    return sinks.lake_typed(spark.table(name))


def csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """One week of lake rows exported as CSV into a run-time folder and read back."""
    rows = sinks.lake_typed(epoch_range(lake(spark, folder), RANGE_LO, RANGE_HI))
    written = sinks.csv_export(rows, fresh_dir(spark, "csv-export"), dt.datetime.now(dt.timezone.utc))
    return sinks.read_csv_export(spark, written, rows)


# Reference SQL (DuckDB dialect) stating what each job returns --------------

LAKE_ROWS_SQL = "SELECT * FROM lake_readings"

RANGE_SCAN_SQL = """
SELECT * FROM lake_readings
WHERE timestamp >= to_timestamp(1772323200) AND timestamp <= to_timestamp(1772928000)
"""

REPLAY_PROJECTION_SQL = """
SELECT date, timestamp, gateway_name, gateway_model, gateway_serial, device_name, device_serial,
       line_to_neutral_voltage_phase_a, line_to_neutral_voltage_phase_b, line_to_neutral_voltage_phase_c,
       active_power_overall_total, import_active_energy_overall_total,
       analog_input_channel_1, analog_input_channel_2,
       power_factor_overall_phase_a, power_factor_overall_phase_b, power_factor_overall_phase_c,
       active_power_overall_phase_a, active_power_overall_phase_b, active_power_overall_phase_c,
       CAST(NULL AS VARCHAR) AS company_id, CAST(NULL AS BOOLEAN) AS device_online
FROM lake_readings
"""

SENSOR_FIRST_SQL = """
SELECT date, timestamp_extracted, date_extracted, CAST(NULL AS VARCHAR) AS sensor_status,
       * EXCLUDE (date, timestamp_extracted, date_extracted)
FROM lake_readings
"""

INGEST_STAMP_SQL = """
SELECT gateway_serial, timestamp, '2026-03-23 01:02:03.456' AS timestamp_extracted,
       '20260323' AS date_extracted, CAST(timezone('UTC', timestamp) AS DATE) AS date
FROM lake_readings
"""

NEW_LAKE_KEYS_SQL = """
WITH inc AS (
  SELECT *, timezone('Africa/Lagos', timestamp) AS wall FROM lake_readings WHERE timestamp IS NOT NULL),
win AS (
  SELECT gateway_serial, wall, arg_max(line_to_neutral_voltage_phase_a, timestamp_extracted) AS a,
         arg_max(line_to_neutral_voltage_phase_b, timestamp_extracted) AS b,
         arg_max(line_to_neutral_voltage_phase_c, timestamp_extracted) AS c,
         arg_max(active_power_overall_total, timestamp_extracted) AS p,
         count(DISTINCT timestamp_extracted) AS n, max(timestamp_extracted) AS te
  FROM inc GROUP BY gateway_serial, wall)
SELECT gateway_serial, wall AS timestamp, a AS line_to_neutral_voltage_phase_a,
       b AS line_to_neutral_voltage_phase_b, c AS line_to_neutral_voltage_phase_c,
       p AS active_power_overall_total
FROM win
WHERE NOT EXISTS (SELECT 1 FROM serving_readings s
                  WHERE s.gateway_serial = win.gateway_serial AND s.timestamp = win.wall)
"""

REPLAYED_KEYS_SQL = """
WITH r AS (
  SELECT min(timestamp) AS wall FROM (
    SELECT DISTINCT timestamp FROM serving_readings WHERE timestamp IS NOT NULL
    ORDER BY timestamp DESC LIMIT 100)),
inc AS (
  SELECT l.*, timezone('Africa/Lagos', l.timestamp) AS key_wall FROM lake_readings l, r
  WHERE l.timestamp >= timezone('Africa/Lagos', r.wall)
    AND l.timestamp <= TIMESTAMPTZ '2026-03-23 00:00:00+00'),
win AS (
  SELECT gateway_serial, key_wall, arg_max(inc, timestamp_extracted) AS w
  FROM inc GROUP BY gateway_serial, key_wall),
m AS (
  SELECT gateway_serial, key_wall AS timestamp, CAST(key_wall AS DATE) AS date,
    abs(coalesce(w.line_to_neutral_voltage_phase_a, 0)) + abs(coalesce(w.line_to_neutral_voltage_phase_b, 0))
      + abs(coalesce(w.line_to_neutral_voltage_phase_c, 0)) AS v,
    abs(coalesce(w.line_current_overall_phase_a, 0)) + abs(coalesce(w.line_current_overall_phase_b, 0))
      + abs(coalesce(w.line_current_overall_phase_c, 0)) AS i,
    (abs(coalesce(w.power_factor_overall_phase_a, 0)) + abs(coalesce(w.power_factor_overall_phase_b, 0))
      + abs(coalesce(w.power_factor_overall_phase_c, 0))) / 3 AS pf,
    abs(coalesce(w.active_power_overall_phase_a, 0)) + abs(coalesce(w.active_power_overall_phase_b, 0))
      + abs(coalesce(w.active_power_overall_phase_c, 0)) AS load
  FROM win),
c AS (
  SELECT a.gateway_serial, coalesce(CAST(t.kva_rating AS DOUBLE), 0) AS cap
  FROM gateway_assets a LEFT JOIN transformers t ON t.asset_name = a.asset_name)
SELECT m.gateway_serial, m.timestamp, m.date, m.load,
       ((m.load / m.pf) / coalesce(c.cap, 0)) * 100 AS transformer_load_percentage
FROM m LEFT JOIN c ON c.gateway_serial = m.gateway_serial
WHERE m.v <> 0 AND m.i <> 0 AND m.pf <> 0 AND coalesce(c.cap, 0) <> 0
  AND NOT EXISTS (SELECT 1 FROM serving_readings s
                  WHERE s.gateway_serial = m.gateway_serial AND s.timestamp = m.timestamp)
"""

LAKE_ALARMS_SQL = """
WITH rows AS (
  SELECT gateway_serial, timestamp AS ts, line_to_neutral_voltage_phase_a AS a,
         line_to_neutral_voltage_phase_b AS b, line_to_neutral_voltage_phase_c AS c,
         current_unbalance_factor AS cuf
  FROM lake_readings WHERE timestamp IS NOT NULL),
pts AS (
  SELECT gateway_serial, ts, 'VoltagePhase_A' AS metric_name, a AS value FROM rows
  UNION ALL SELECT gateway_serial, ts, 'VoltagePhase_B', b FROM rows
  UNION ALL SELECT gateway_serial, ts, 'VoltagePhase_C', c FROM rows
  UNION ALL SELECT gateway_serial, ts, 'VoltageUnbalanceCalculated',
    CASE WHEN (a + b + c) / 3 <= 0 THEN 0.0
         ELSE greatest(abs(a - (a + b + c) / 3), abs(b - (a + b + c) / 3), abs(c - (a + b + c) / 3))
              / ((a + b + c) / 3) * 100 END FROM rows
  UNION ALL SELECT gateway_serial, ts, 'CurrentUnbalanceFactor', cuf FROM rows),
agg AS (
  SELECT gateway_serial, metric_name,
         to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, avg(value) AS average
  FROM pts WHERE value IS NOT NULL AND NOT isnan(value)
  GROUP BY ALL)
SELECT r.rule_name, agg.gateway_serial, agg.window_start, agg.average
FROM agg JOIN alarm_rules r ON r.metric_name = agg.metric_name
 AND (r.gateway_serial IS NULL OR r.gateway_serial = agg.gateway_serial)
WHERE agg.average > r.threshold
"""
