"""Hourly load forecasts: a level for each gateway times one daily shape for all.

Gateways may have few readings, and at other hours than those to be forecast. Their levels are therefore compared
after the daily shape is taken out, and the shape after the levels are, in turns. One row per gateway holds all
that the fit needs; each turn sends 48 sums to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import ACTIVE_POWERS, SERVING_KEY
from ..session import fresh_dir, work_root
from .stored import first_per_key, serving

HOURS = range(24)
TURNS = 8
#: Hours of average load at shape 1 that each hour of the day starts with, so hours nobody has seen get 1.
PRIOR_HOURS = 0.1
#: How much the hours before and after count for an hour's shape.
NEIGHBOUR_WEIGHT = 0.5
FORECAST_FROM = dt.datetime(2026, 3, 1)


def hourly_loads(stored: DataFrame) -> DataFrame:
    """Mean load per gateway and clock hour, from the row with the lowest id of each key."""
    rows = first_per_key(stored.select("id", *SERVING_KEY, *ACTIVE_POWERS).where("timestamp is not null"))
    load = sum((F.abs(F.coalesce(F.nanvl(power, F.lit(0.0)), F.lit(0.0))) for power in ACTIVE_POWERS), F.lit(0.0))
    return (rows.groupBy("gateway_serial", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour"))
            .agg(F.avg(load).alias("load")))


def _level(shape: list[float]) -> Column:
    """A gateway's load over what the shape expects of the hours it was seen at."""
    return F.try_divide(sum((F.col(f"load_{h}") for h in HOURS), F.lit(0.0)), sum((F.col(f"seen_{h}") * shape[h] for h in HOURS), F.lit(0.0)))


def fit(hours: DataFrame) -> DataFrame:
    """Fit ``gateway_serial, level, shape`` to ``hours(gateway_serial, hour, load)``; ``shape`` has 24 factors.

    Infinite loads are left out; a gateway with no others has no row. The model keeps no date, so it can forecast any later hour.
    """
    at = F.hour("hour")
    gateways = hours.where(F.col("load") < float("inf")).groupBy("gateway_serial").agg(
        *(F.sum(F.when(at == h, F.col("load")).otherwise(0.0)).alias(f"load_{h}") for h in HOURS),
        *(F.count_if(at == h).alias(f"seen_{h}") for h in HOURS)).checkpoint()
    shape = [1.0] * 24
    for _ in range(TURNS):
        level = _level(shape)
        sums = gateways.agg(F.avg(level), *(F.sum(f"load_{h}") for h in HOURS), *(F.sum(F.col(f"seen_{h}") * level) for h in HOURS)).first()
        if not sums[0]:  # no readings, or no load at all
            break
        prior = PRIOR_HOURS * sums[0]

        def around(values: tuple, h: int) -> float:
            return values[h] + NEIGHBOUR_WEIGHT * (values[h - 1] + values[(h + 1) % 24])

        shape = [(around(sums[1:25], h) + prior) / (around(sums[25:], h) + prior) for h in HOURS]
    return gateways.select("gateway_serial", _level(shape).alias("level"), F.lit(shape).alias("shape"))


def forecast(model: DataFrame, hours: DataFrame) -> DataFrame:
    """Add ``forecast_load`` to the rows of ``hours(gateway_serial, hour)`` whose gateway the model knows."""
    return (hours.join(model, "gateway_serial").withColumn("forecast_load", F.col("level") * F.get("shape", F.hour("hour")))
            .drop("level", "shape"))


def load_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and forecast load of every gateway and hour from March 2026 on, by a model of the time before."""
    work_root(spark)
    hours = hourly_loads(serving(spark, folder))
    path = fresh_dir(spark, "load-model")
    fit(hours.where(F.col("hour") < F.lit(FORECAST_FROM))).write.parquet(path)
    later = hours.where(F.col("hour") >= F.lit(FORECAST_FROM))
    return forecast(spark.read.parquet(path), later).select("gateway_serial", "hour", F.col("load").alias("actual_load"), "forecast_load")
