"""The time from which a replay restarts, kept across jobs.

Every saved point is a row of one append-only table. The newest is the current state and the others are the
archive, so one write does both and no stop can lose either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_SCHEMA = "resume_point timestamp_ntz, saved_at timestamp"


def save_resume_point(point: DataFrame, path: str, saved_at: dt.datetime | None = None) -> None:
    """Make ``point(resume_point)``, one row, the current state at ``path``."""
    saved_at = saved_at or dt.datetime.now(dt.timezone.utc)
    point.select("resume_point", F.lit(saved_at).alias("saved_at")).coalesce(1).write.mode("append").parquet(path)


def saved_points(spark: SparkSession, path: str) -> DataFrame:
    """All points ever saved at ``path``, with the time of each."""
    try:
        return spark.read.schema(STATE_SCHEMA).parquet(path)
    except AnalysisException:  # nothing has been saved yet
        return spark.createDataFrame([], STATE_SCHEMA)


def current_resume_point(spark: SparkSession, path: str) -> dt.datetime | None:
    """The point saved last; None if there is none, or if the table it was taken from was empty."""
    return saved_points(spark, path).agg(F.max_by("resume_point", "saved_at")).first()[0]
