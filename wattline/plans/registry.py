"""The site registry: loading, tier selection, field-level patches and
reconciliation with the broker's device routes.

The registry is a small dimension (one row per gateway site); Spark broadcasts
it in joins when its size estimate is under the broadcast threshold. Only
the registry document itself is written as one object.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeops import instant_to_wall
from ..session import fresh_dir
from ..sources.tables import read_table, table_path
from .raw import routed_devices

SITE_COLUMNS = ("serial", "asset_id", "tier", "enabled")
REGISTRY_SCHEMA = ("serial string, asset_id string, tier string, enabled boolean, "
                   "version string, last_updated string")
CRITICAL = "CRITICAL"
# Version of a registry created from nothing, before its first patch.
FIRST_VERSION = "1.0"
VERSION_STEP = "0.1"


def registry_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per site with the document's version and update time.

    A registry that cannot be read gives no sites rather than an error.
    """
    try:
        reg = spark.read.option("ignoreCorruptFiles", "true").parquet(table_path(folder, "site_registry"))
        out = reg.select(*SITE_COLUMNS, F.col("registry_version").alias("version"),
                         F.col("registry_updated").alias("last_updated"))
        out.schema  # resolve now, so an unreadable table fails here
        return out
    except AnalysisException:
        return spark.createDataFrame([], REGISTRY_SCHEMA)


def selectable(tier: str) -> F.Column:
    """Sites of ``tier`` (exact match) that are enabled or carry no flag."""
    return (F.col("tier") == F.lit(tier)) & F.coalesce(F.col("enabled"), F.lit(True))


def sites_by_tier(registry: DataFrame, tier: str = CRITICAL) -> DataFrame:
    return registry.where(selectable(tier)).select("serial", "asset_id")


def patch_stamp(registry: DataFrame, updates: DataFrame) -> tuple[str, str | None]:
    """(version, last_updated) of the patched document, from two one-row aggregates."""
    current = registry.agg(F.max("version").alias("v")).first()["v"]
    utc = instant_to_wall(F.max_by("requested_at", "batch_id"), "UTC").cast("string")
    at = F.concat(F.substring(utc, 1, 10), F.lit("T"), F.substring(utc, 12, 8), F.lit("Z"))
    stats = updates.agg(F.count_distinct("batch_id").alias("n"), at.alias("at")).first()
    base = Decimal(current if current is not None else FIRST_VERSION)
    version = (base + Decimal(VERSION_STEP) * stats["n"]).quantize(Decimal(VERSION_STEP))
    return str(version), stats["at"]


def registry_document(registry: DataFrame) -> DataFrame:
    """The registry as one JSON document: {version, last_updated, sites: {serial: fields}}."""
    sites = F.map_from_entries(F.collect_list(F.struct(
        "serial", F.struct("asset_id", "tier", "enabled"))))
    return registry.groupBy("version", "last_updated").agg(sites.alias("sites")).select(
        F.to_json(F.struct("version", "last_updated", "sites")).alias("value"))


def write_registry(registry: DataFrame, path: str) -> None:
    """Replace the registry document at ``path`` with the new one."""
    registry_document(registry).coalesce(1).write.mode("overwrite").text(path)


def route_reconcile(registry: DataFrame, rules: DataFrame) -> DataFrame:
    """(device, action): routes to create for critical sites, to delete for the rest.

    Only listed sites are considered; a route of an unlisted device is left alone.
    """
    routed = routed_devices(rules).withColumn("_routed", F.lit(True))
    sites = registry.select(F.col("serial").alias("device"), selectable(CRITICAL).alias("critical"))
    both = sites.join(routed, "device", "left")
    is_routed = F.coalesce(F.col("_routed"), F.lit(False))
    critical = F.coalesce(F.col("critical"), F.lit(False))
    action = F.when(critical & ~is_routed, F.lit("create")).when(~critical & is_routed, F.lit("delete"))
    return both.select("device", action.alias("action")).where(F.col("action").isNotNull())


# Jobs ---------------------------------------------------------------------

def site_registry_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sites of the registry document, as stored."""
    return registry_scan(spark, folder)


def sites_by_tier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Critical sites that are enabled or carry no flag."""
    return sites_by_tier(registry_scan(spark, folder), CRITICAL)


def route_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Device routes to create and delete so routing matches the critical sites."""
    return route_reconcile(registry_scan(spark, folder), read_table(spark, folder, "topic_rules"))


# Reference SQL (DuckDB dialect) stating what each job returns --------------

SITES_BY_TIER_SQL = """
SELECT serial, asset_id FROM site_registry
WHERE tier = 'CRITICAL' AND coalesce(enabled, true)
"""

ROUTE_ACTIONS_SQL = """
WITH routed AS (
  SELECT DISTINCT substr(rule_name, 11) AS device FROM topic_rules WHERE starts_with(rule_name, 'route_raw_')
), sites AS (
  SELECT serial AS device, coalesce(tier = 'CRITICAL' AND coalesce(enabled, true), false) AS critical
  FROM site_registry
)
SELECT s.device, CASE WHEN s.critical THEN 'create' ELSE 'delete' END AS action
FROM sites s LEFT JOIN routed r ON s.device = r.device
WHERE (s.critical AND r.device IS NULL) OR (NOT s.critical AND r.device IS NOT NULL)
"""

PATCHED_REGISTRY_SQL = """
WITH latest AS (
  SELECT serial,
    arg_max(asset_id, (batch_id, update_id)) FILTER (WHERE asset_id IS NOT NULL) AS new_asset_id,
    arg_max(tier, (batch_id, update_id)) FILTER (WHERE tier IS NOT NULL) AS new_tier,
    arg_max(enabled, (batch_id, update_id)) FILTER (WHERE enabled IS NOT NULL) AS new_enabled
  FROM registry_updates GROUP BY serial
), head AS (
  SELECT CAST(CAST(CAST(coalesce((SELECT max(registry_version) FROM site_registry), '1.0') AS DECIMAL(20,1))
              + CAST(count(DISTINCT batch_id) AS DECIMAL(20,1)) * 0.1 AS DECIMAL(20,1)) AS VARCHAR) AS version,
         strftime(arg_max(requested_at, batch_id) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS last_updated
  FROM registry_updates
)
SELECT coalesce(r.serial, l.serial) AS serial,
       coalesce(l.new_asset_id, CASE WHEN r.serial IS NOT NULL THEN r.asset_id
                                     ELSE 'C' || right(l.serial, 3) END) AS asset_id,
       coalesce(l.new_tier, CASE WHEN r.serial IS NOT NULL THEN r.tier ELSE 'CRITICAL' END) AS tier,
       coalesce(l.new_enabled, CASE WHEN r.serial IS NOT NULL THEN r.enabled ELSE true END) AS enabled,
       head.version, head.last_updated
FROM site_registry r FULL OUTER JOIN latest l ON r.serial = l.serial CROSS JOIN head
"""
