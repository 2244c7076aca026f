"""Alarm incidents: one alert for each spell in which a rule is broken, instead of one for each window."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..columns import VOLTAGES
from ..operators import alarms, metrics
from ..session import fresh_dir, work_root
from ..sources.tables import read_table
from .stored import serving

ALERT_KEY = ("rule_name", "gateway_serial", "incident_start")


def voltage_incidents(stored: DataFrame, rules: DataFrame) -> DataFrame:
    """Incidents of the voltage rules on serving rows with all three voltages."""
    points = metrics.voltage_points(stored.dropna(subset=list(VOLTAGES)), *VOLTAGES, keep=("gateway_serial", "timestamp"))
    return alarms.incidents(alarms.breaches(points, rules, "timestamp", wall_clock=True))


def write_new_alerts(found: DataFrame, path: str) -> DataFrame:
    """Append the incidents that have no alert at ``path`` yet, and return them.

    An incident that goes on keeps its start, so it is reported once.
    """
    try:
        told = found.sparkSession.read.schema(found.schema).parquet(path)
        found = found.join(told, list(ALERT_KEY), "left_anti")
    except AnalysisException:  # no alerts yet
        pass
    found = found.checkpoint()
    found.write.mode("append").parquet(path)
    return found


def alarm_incidents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Start, alarm time, end and worst value of every voltage incident, each reported by one alert."""
    work_root(spark)
    found = voltage_incidents(serving(spark, folder), read_table(spark, folder, "alarm_rules"))
    return write_new_alerts(found, fresh_dir(spark, "alerts"))
