"""Alarm incidents on rules and readings made up for the test, and on the test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wattline.plans import incidents, stored
from wattline.session import fresh_dir
from wattline.sources.tables import read_table
from wattline.streaming import alarms as stream_alarms

RULE = "rule_name string, metric_name string, statistic string, comparison string, threshold double, period_s int, evaluation_periods int, gateway_serial string"
READING = "gateway_serial string, timestamp timestamp_ntz, " + ", ".join(f"{v} double" for v in incidents.VOLTAGES)
NOON = dt.datetime(2026, 1, 1, 12)


def readings(spark, values, gateway="g1", minutes=5):
    return spark.createDataFrame([(gateway, NOON + dt.timedelta(minutes=minutes * k), float(v), 230.0, 230.0) for k, v in enumerate(values) if v], READING)


def test_only_enough_breaches_in_a_row_are_an_incident(spark):
    rules = spark.createDataFrame([
        ("three", "VoltagePhase_A", "Average", "GreaterThanThreshold", 240.0, 300, 3, None),
        ("low", "VoltagePhase_A", "Minimum", "LessThanOrEqualToThreshold", 200.0, 300, 1, "g1"),
        ("other", "VoltagePhase_A", "Minimum", "LessThanThreshold", 300.0, 300, 1, "g2"),
        ("never", "VoltagePhase_A", "Average", "GreaterThanThreshold", 1.0, 300, 0, None),
        ("odd", "VoltagePhase_A", "Median", "GreaterThanThreshold", 1.0, 300, 1, None)], RULE)
    rows = readings(spark, [250, 251, 200, 241, 245, 243, 242, 240, 250, None, 250, 250])

    def at(k):
        return NOON + dt.timedelta(minutes=5 * k)

    got = sorted(tuple(row) for row in incidents.voltage_incidents(rows, rules).collect())
    assert got == [("low", "g1", at(2), at(3), at(3), 1, 200.0), ("three", "g1", at(3), at(6), at(7), 4, 245.0)]


def test_each_incident_is_reported_once(spark):
    rules = spark.createDataFrame([("high", "VoltagePhase_A", "Average", "GreaterThanThreshold", 240.0, 300, 2, None)], RULE)
    path, values = fresh_dir(spark, "alerts-test"), [250, 250, 230, 250]

    def reported(values):
        return incidents.write_new_alerts(incidents.voltage_incidents(readings(spark, values), rules), path).count()

    assert [reported(values), reported(values), reported([*values, 250]), reported([*values, 250, 250, 250])] == [1, 0, 1, 0]


def test_incidents_cover_all_streamed_firings(spark, folder):
    found = incidents.alarm_incidents_job(spark, folder)
    assert found.agg(F.sum("window_count")).first()[0] == stream_alarms.stream_alarms_job(spark, folder).count()


def test_stream_rules_keep_their_statistic(spark, folder):
    rows = stored.serving(spark, folder)
    rules = read_table(spark, folder, "alarm_rules").limit(0).unionByName(spark.createDataFrame(
        [("low", "VoltagePhase_A", "Minimum", "LessThanThreshold", 210.0, 300, 1, None)], RULE), allowMissingColumns=True)
    windows = stream_alarms.window_summaries(stream_alarms.serving_points(rows), 300)
    fired = stream_alarms.fire(windows, rules, 300)
    assert fired.count() == incidents.voltage_incidents(rows, rules).agg(F.sum("window_count")).first()[0] > 0
    assert fired.where("average >= 210").isEmpty()
