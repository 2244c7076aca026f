"""Appends, compaction and saved resume points of the lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wattline.plans import lake, serving
from wattline.session import fresh_dir
from wattline.sources import sinks


def new_lake(spark):
    path = fresh_dir(spark, "lake-test")
    return path, "lake_test_" + path.rsplit("-", 1)[-1]


def test_new_columns_reach_the_registered_table(spark):
    path, name = new_lake(spark)
    first = spark.createDataFrame([("20260101", "g1", 1.0)], "date_extracted string, gateway_serial string, frequency double")
    second = spark.createDataFrame([("20260101", "g2", "ok"), ("20260102", "g3", None)], "date_extracted string, gateway_serial string, note string")
    sinks.lake_append(first, path, name, "one")
    sinks.lake_append(second, path, name, "two")
    sinks.lake_append(second, path, name, "two")
    rows = spark.table(name).select("gateway_serial", "date_extracted", "frequency", "note").collect()
    assert sorted(map(tuple, rows), key=str) == [("g1", "20260101", 1.0, None), ("g2", "20260101", None, "ok"), ("g3", "20260102", None, None)]
    assert sorted(spark.table(name).columns) == ["date_extracted", "frequency", "gateway_serial", "note"]
    comments = {row.col_name: row.comment for row in spark.sql(f"DESCRIBE TABLE {name}").collect()}
    assert comments["gateway_serial"] == sinks.LAKE_COMMENTS["gateway_serial"]


def test_each_extraction_date_is_a_batch(spark, folder):
    path, name = new_lake(spark)
    rows = sinks.lake_typed(lake.lake(spark, folder))
    dates = [row.date_extracted for row in rows.select("date_extracted").distinct().orderBy("date_extracted").limit(3).collect()]
    some = rows.where(F.col("date_extracted").isin(dates))
    sinks.lake_append(some, path, name)
    for date in dates:  # again, one by one
        sinks.lake_append(some.where(F.col("date_extracted") == date), path, name)
    assert spark.table(name).count() == some.count()


def test_compacting_keeps_one_row_of_each_reading(spark, folder):
    rows = sinks.lake_typed(lake.lake(spark, folder))
    names = [c for c in rows.columns if c not in ("timestamp_extracted", "date_extracted")]

    def told(row):
        return tuple("NaN" if value != value else value for value in (row[c] for c in names))

    want = {}
    for row in rows.collect():
        want[told(row)] = max(want.get(told(row), ("", "")), (row.timestamp_extracted, row.date_extracted))
    got = lake.lake_compact_job(spark, folder)
    assert sorted(((told(row), (row.timestamp_extracted, row.date_extracted)) for row in got.collect()), key=str) == sorted(want.items(), key=str)

    path = fresh_dir(spark, "lake-test")
    sinks.compact_lake(got, path)
    again = sinks.lake_typed(spark.read.parquet(path))
    assert again.count() == got.count() and again.exceptAll(got).isEmpty()
    assert len(again.inputFiles()) == again.select("date_extracted").distinct().count()
