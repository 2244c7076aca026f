"""Load forecasts on readings made up for the test, and on the test tables."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from wattline.plans import forecast, stored


def made_up_hours(spark, days: int, seed: int = 1):
    """Gateways of different size with one daily shape, each seen at a few random hours."""
    draw, rows = random.Random(seed), []
    for gateway in range(30):
        for _ in range(12):
            hour = dt.datetime(2026, 1, 1) + dt.timedelta(hours=draw.randrange(24 * days))
            shape = 1 + 0.6 * math.sin((hour.hour - 8) / 24 * 2 * math.pi)
            rows.append((f"g{gateway}", hour, (gateway + 1) * 10 * shape * draw.uniform(0.9, 1.1)))
    return spark.createDataFrame(rows, "gateway_serial string, hour timestamp_ntz, load double").groupBy("gateway_serial", "hour").agg(F.avg("load").alias("load"))


def error(rows, column: str) -> float:
    return rows.agg(F.sum(F.abs(F.col(column) - F.col("load")))).first()[0]


def test_levels_and_shape_are_told_apart(spark):
    hours, later = made_up_hours(spark, 40), made_up_hours(spark, 10, seed=2)
    model = forecast.fit(hours)
    told = forecast.forecast(model, later)
    means = later.join(hours.groupBy("gateway_serial").agg(F.avg("load").alias("mean")), "gateway_serial")
    assert told.count() == later.count()
    assert error(told, "forecast_load") < 0.5 * error(means, "mean")


def test_gateways_without_load_or_history(spark):
    hour = dt.datetime(2026, 1, 1, 5)
    rows = spark.createDataFrame([("idle", hour, 0.0), ("broken", hour, float("inf"))], "gateway_serial string, hour timestamp_ntz, load double")
    later = spark.createDataFrame([("idle", hour), ("new", hour)], "gateway_serial string, hour timestamp_ntz")
    assert [tuple(row) for row in forecast.forecast(forecast.fit(rows), later).collect()] == [("idle", hour, 0.0)]
    assert forecast.fit(rows.limit(0)).collect() == []


def test_later_readings_never_change_a_forecast(spark, folder, tmp_path):
    rows = stored.serving(spark, folder)
    after = F.col("timestamp") >= F.lit(forecast.FORECAST_FROM)
    changed = rows.withColumns({c: F.when(after, F.coalesce(F.col(c), F.lit(0.0)) * 3 + 7).otherwise(F.col(c)) for c in forecast.ACTIVE_POWERS})
    changed.write.parquet(str(tmp_path / "serving_readings.parquet"))

    def forecasts(tables):
        return {(row.gateway_serial, row.hour): row.forecast_load for row in forecast.load_forecast_job(spark, tables).collect()}

    want, got = forecasts(folder), forecasts(str(tmp_path))
    assert got.keys() == want.keys() and all(math.isclose(got[key], want[key], rel_tol=1e-9) and want[key] >= 0 for key in want)
