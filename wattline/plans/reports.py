"""Reports over the stored tables: energy, consumption, missing readings, alarm
digests and unknown message formats.

Readings of one gateway are compared with the reading before them. That is done
per gateway and day first, and only one row per day is then compared across
days, so a gateway with a large share of all readings is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..columns import LOCAL_ZONE, PHASES
from ..functions.timeops import instant_to_wall, micros_of_ntz, ntz_from_micros
from ..operators.alarms import evaluate
from ..sources.tables import read_table
from ..streaming.alarms import STREAM_ALARMS_SQL
from .raw import classified, messages
from .stored import metric_points, serving

MINUTE_MICROS = 60_000_000
DAY_MINUTES = 1440


def daily_energy_by_site(stored_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Energy per site tier and local day, from the enabled sites' one-minute readings.

    Each reading counts once, by its lowest-id copy. Its energy is a sixtieth of
    the absolute active power of its phases; missing phases count 0.
    """
    sites = (registry.where(F.col("tier").isNotNull() & F.coalesce("enabled", F.lit(True)))
             .select(F.col("serial").alias("gateway_serial"), "tier"))
    power = sum((F.coalesce(F.nanvl(F.abs(f"active_power_overall_phase_{p}"), F.lit(0.0)), F.lit(0.0)) for p in PHASES), F.lit(0.0))
    readings = (stored_rows.select("id", "gateway_serial", "timestamp", (power / 60).alias("energy")).join(sites, "gateway_serial")
                .groupBy("tier", "gateway_serial", "timestamp").agg(F.min_by("energy", "id").alias("energy")))
    by_site = readings.groupBy("tier", F.to_date("timestamp").alias("date"), "gateway_serial").agg(
        F.count("*").alias("readings"), F.sum("energy").alias("energy"))
    return by_site.groupBy("tier", "date").agg(
        F.count("*").alias("site_count"), F.sum("readings").alias("reading_count"), F.sum("energy").alias("energy_kwh"))


def monthly_consumption(stored_rows: DataFrame) -> DataFrame:
    """Energy per gateway and month by the rise of its import register.

    A rise belongs to the month of the later reading. A register that fell was
    reset to 0, so the reading after adds its own value. Readings count once, by
    their lowest-id copy, and are skipped if their register is null or NaN.
    """
    register = F.col("register")
    readings = (stored_rows.groupBy("gateway_serial", "timestamp").agg(F.min_by("import_active_energy_overall_total", "id").alias("register"))
                .where(register.isNotNull() & ~F.isnan(register)).withColumn("day", F.to_date("timestamp")))

    def rise(before: Column, now: Column) -> Column:
        return F.when(now < before, now).otherwise(now - before)

    within = readings.withColumn("before", F.lag("register").over(Window.partitionBy("gateway_serial", "day").orderBy("timestamp")))
    days = within.groupBy("gateway_serial", "day").agg(
        F.sum(F.when(F.col("before").isNotNull(), rise(F.col("before"), register))).alias("risen"),
        F.count_if(register < F.col("before")).alias("resets"),
        F.min_by("register", "timestamp").alias("first"), F.max_by("register", "timestamp").alias("last"))
    days = days.withColumn("before", F.lag("last").over(Window.partitionBy("gateway_serial").orderBy("day")))
    overnight = F.when(F.col("before").isNotNull(), rise(F.col("before"), F.col("first")))
    return (days.where(F.col("risen").isNotNull() | overnight.isNotNull())
            .groupBy("gateway_serial", F.trunc("day", "month").alias("month"))
            .agg(F.sum(F.coalesce("risen", F.lit(0.0)) + F.coalesce(overnight, F.lit(0.0))).alias("energy_kwh"),
                 F.sum(F.col("resets") + F.coalesce((F.col("first") < F.col("before")).cast("long"), F.lit(0))).alias("reset_count")))


def serving_gaps(stored_rows: DataFrame, lake: DataFrame) -> DataFrame:
    """Runs of minutes without a stored reading, and how many of them the lake has.

    Only runs between a gateway's first and last stored minute count. Every
    minute, stored or in the lake, looks up the last stored minute before it;
    minutes that find the same one belong to the same gap.
    """
    def minute(wall: Column) -> Column:
        return F.floor(micros_of_ntz(wall) / MINUTE_MICROS)

    minutes = (stored_rows.select("gateway_serial", minute(F.col("timestamp")).alias("minute"), F.lit(True).alias("stored"))
               .union(lake.where(F.col("timestamp").isNotNull())
                      .select("gateway_serial", minute(instant_to_wall(F.col("timestamp"), LOCAL_ZONE)), F.lit(False)))
               .groupBy("gateway_serial", "minute").agg(F.bool_or("stored").alias("stored"))
               .withColumn("day", F.floor(F.col("minute") / DAY_MINUTES)))
    own = F.when(F.col("stored"), F.col("minute"))
    earlier = Window.partitionBy("gateway_serial").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = minutes.groupBy("gateway_serial", "day").agg(F.max(own).alias("last"))
    days = days.select("gateway_serial", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    same_day = Window.partitionBy("gateway_serial", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    placed = (minutes.withColumn("before", F.last(own, ignorenulls=True).over(same_day)).join(days, ["gateway_serial", "day"])
              .withColumn("before", F.coalesce("before", "carried")).where("before is not null"))
    gaps = placed.groupBy("gateway_serial", "before").agg(F.min(own).alias("after"), F.count_if(~F.col("stored")).alias("lake_minutes"))
    return gaps.where("after > before + 1").select(
        "gateway_serial", ntz_from_micros((F.col("before") + 1) * MINUTE_MICROS).alias("gap_start"),
        ntz_from_micros((F.col("after") - 1) * MINUTE_MICROS).alias("gap_end"),
        (F.col("after") - F.col("before") - 1).alias("missing_minutes"), "lake_minutes")


def daily_alarm_digest(stored_rows: DataFrame, rules: DataFrame, registry: DataFrame) -> DataFrame:
    """Voltage alarms per non-critical site, day of measurement and rule."""
    sites = (registry.where((F.col("tier") == "NON_CRITICAL") & F.coalesce("enabled", F.lit(True)))
             .select(F.col("serial").alias("gateway_serial"), "asset_id"))
    fired = evaluate(metric_points(stored_rows.join(sites, "gateway_serial", "left_semi")), rules, wall_clock=True)
    digest = fired.groupBy("gateway_serial", F.to_date("window_start").alias("date"), "rule_name").agg(
        F.count("*").alias("alarm_count"), F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"), F.max("average").alias("highest_average"))
    return (digest.join(rules.select("rule_name", "metric_name", "threshold"), "rule_name").join(sites, "gateway_serial")
            .select("gateway_serial", "date", "rule_name", "asset_id", "metric_name", "threshold", "alarm_count",
                    "first_window", "last_window", "highest_average"))


def format_discovery(msgs: DataFrame) -> DataFrame:
    """Sets of flat keys among message objects of no known format, with their frequency."""
    unknown = classified(msgs).where("format is null")
    keys = F.coalesce(F.array_sort(F.map_keys("flat")), F.array().cast("array<string>"))
    return unknown.groupBy(keys.alias("keys")).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count("*").alias("message_count"),
        F.count_distinct("partition_key").alias("sender_count")).select(
        "first_seq", "last_seq", F.size("keys").alias("key_count"), "keys", "message_count", "sender_count")


# Jobs ---------------------------------------------------------------------

def daily_energy_by_site_job(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per site tier and day from the stored readings."""
    return daily_energy_by_site(serving(spark, folder), read_table(spark, folder, "site_registry"))


def monthly_consumption_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register-based energy per gateway and month from the stored readings."""
    return monthly_consumption(serving(spark, folder))


def serving_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spells missing from the serving table, and how much of each a replay could fill."""
    return serving_gaps(serving(spark, folder), read_table(spark, folder, "lake_readings"))


def daily_alarm_digest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily alarm summary for sites without immediate alerts."""
    return daily_alarm_digest(serving(spark, folder), read_table(spark, folder, "alarm_rules"), read_table(spark, folder, "site_registry"))


def format_discovery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key sets of messages that the format catalogue doesn't know."""
    return format_discovery(messages(spark, folder))


# Reference SQL (DuckDB dialect) stating what each job returns --------------

ENERGY_BY_SITE_SQL = """
WITH first AS (
  SELECT DISTINCT ON (gateway_serial, timestamp) * FROM serving_readings ORDER BY gateway_serial, timestamp, id
), e AS (
  SELECT s.tier, r.gateway_serial, CAST(r.timestamp AS DATE) AS date,
         list_sum([CASE WHEN p IS NULL OR isnan(p) THEN 0.0 ELSE abs(p) END FOR p IN
           [active_power_overall_phase_a, active_power_overall_phase_b, active_power_overall_phase_c]]) / 60 AS energy
  FROM first r JOIN site_registry s ON s.serial = r.gateway_serial
  WHERE s.tier IS NOT NULL AND coalesce(s.enabled, true))
SELECT tier, date, count(DISTINCT gateway_serial) AS site_count, count(*) AS reading_count, sum(energy) AS energy_kwh
FROM e GROUP BY tier, date
"""

MONTHLY_CONSUMPTION_SQL = """
WITH first AS (
  SELECT DISTINCT ON (gateway_serial, timestamp) gateway_serial, timestamp, import_active_energy_overall_total AS register
  FROM serving_readings ORDER BY gateway_serial, timestamp, id
), steps AS (
  SELECT *, lag(register) OVER (PARTITION BY gateway_serial ORDER BY timestamp) AS before
  FROM first WHERE register IS NOT NULL AND NOT isnan(register))
SELECT gateway_serial, CAST(date_trunc('month', timestamp) AS DATE) AS month,
       sum(CASE WHEN register < before THEN register ELSE register - before END) AS energy_kwh,
       count(*) FILTER (WHERE register < before) AS reset_count
FROM steps WHERE before IS NOT NULL GROUP BY ALL
"""

SERVING_GAPS_SQL = """
WITH m AS (
  SELECT DISTINCT gateway_serial, date_trunc('minute', timestamp) AS minute FROM serving_readings
), g AS (
  SELECT gateway_serial, minute AS after, lag(minute) OVER (PARTITION BY gateway_serial ORDER BY minute) AS before FROM m
), l AS (
  SELECT DISTINCT gateway_serial, date_trunc('minute', (timestamp AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AS minute
  FROM lake_readings WHERE timestamp IS NOT NULL)
SELECT g.gateway_serial, before + INTERVAL 1 MINUTE AS gap_start, after - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', before, after) - 1 AS missing_minutes, count(l.minute) AS lake_minutes
FROM g LEFT JOIN l ON l.gateway_serial = g.gateway_serial AND l.minute > before AND l.minute < after
WHERE after > before + INTERVAL 1 MINUTE GROUP BY g.gateway_serial, before, after
"""

ALARM_DIGEST_SQL = f"""
WITH fired AS ({STREAM_ALARMS_SQL})
SELECT f.gateway_serial, CAST(f.window_start AS DATE) AS date, f.rule_name, s.asset_id, r.metric_name, r.threshold,
       count(*) AS alarm_count, min(f.window_start) AS first_window, max(f.window_start) AS last_window,
       max(f.average) AS highest_average
FROM fired f JOIN alarm_rules r USING (rule_name) JOIN site_registry s ON s.serial = f.gateway_serial
WHERE s.tier = 'NON_CRITICAL' AND coalesce(s.enabled, true) GROUP BY ALL
"""
