"""One unusual record next to a good one; all are made up for the test."""

from __future__ import annotations

import base64

import pandas as pd
from pyspark.sql import functions as F

from wattline.functions.timeops import epoch_ms_to_wall, epoch_number_to_micros
from wattline.operators.payload import json_value
from wattline.sources.sinks import lake_append


def test_only_one_json_value_is_accepted(spark):
    texts = ['{"a":1}', " [1, 2] ", "7", "null", '{"a":1}{"b":2}', "[1] [2]", "1 2", "1,2", "1],[2", '1},{"a":2', '1,"b":2', "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    good = {row.k for row in df.where(json_value(F.col("text")).isNotNull()).collect()}
    assert good == {0, 1, 2, 3}


def test_times_out_of_range_are_null(spark):
    df = spark.createDataFrame([(0,), (9223372036854775807,)], "ms long").select(
        epoch_ms_to_wall(F.col("ms"), "Africa/Lagos").alias("wall"),
        epoch_number_to_micros((F.col("ms") * F.lit(1).cast("decimal(1,0)")).cast("decimal(30,3)"), F.lit(True)).alias("micros"))
    assert [(row.wall is None, row.micros) for row in df.collect()] == [(False, 0), (True, None)]


def test_second_batch_of_a_date_is_appended(spark, tmp_path):
    path = str(tmp_path / "lake")
    for batch, value in (("one", 1.0), ("two", 2.0), ("two", 2.0)):
        lake_append(spark.createDataFrame([("20260101", value)], "date_extracted string, frequency double"), path, "two_batches", batch)
    assert sorted(row.frequency for row in spark.table("two_batches").collect()) == [1.0, 2.0]
