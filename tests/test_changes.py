"""Jobs that write: changes to the serving table, exports, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from wattline.plans import lake, raw, registry, serving, stored
from wattline.session import fresh_dir
from wattline.sources import sinks
from wattline.streaming import alarms, raw_ingest


def test_export_keeps_every_text(spark):
    texts = [" a ", "", None, "\\N", "\\", 'say "x", y', "two\nlines", "cr\r\nlf", "null"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    folder = sinks.csv_export(rows, fresh_dir(spark, "export-test"), dt.datetime(2026, 1, 2, 3, 4, 5))
    assert folder.endswith("/20260102/030405")
    assert [row.text for row in sinks.read_csv_export(spark, folder, rows).orderBy("k").collect()] == texts


def test_damaged_registry_has_no_sites(spark, tmp_path):
    (tmp_path / "site_registry.parquet").write_bytes(b"PAR1 damaged for this test PAR1")
    assert registry.registry_scan(spark, str(tmp_path)).collect() == []


def test_alarms_resume_on_the_same_folder(spark, tmp_path, folder):
    rows = stored.serving(spark, folder).where("timestamp is not null")
    first, last = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
    half = first + (last - first) / 2
    source, out = str(tmp_path / "tables"), fresh_dir(spark, "alarms-test")
    spark.read.parquet(os.path.join(folder, "alarm_rules.parquet")).write.parquet(source + "/alarm_rules.parquet")

    def firings():
        fired = [row for path in alarms.stream_alarms(spark, source, out)
                 for row in spark.read.parquet(path).select("rule_name", "gateway_serial", "window_start").collect()]
        assert len(fired) == len(set(fired))
        return set(fired)

    rows.where(F.col("timestamp") < half).write.parquet(source + "/serving_readings.parquet")
    before = firings()
    assert firings() == before
    rows.where(F.col("timestamp") >= half).write.mode("append").parquet(source + "/serving_readings.parquet")
    want = {tuple(row)[:3] for row in alarms.stream_alarms_job(spark, folder).collect()}
    assert firings() == want


def test_published_readings_can_be_served(spark, folder):
    out = fresh_dir(spark, "publish-test")
    messages = raw.messages(spark, folder)
    raw_ingest.ingest_batch(messages, 0, out)
    raw_ingest.ingest_batch(messages, 0, out)
    accepted = raw.checked(messages).where("reason is null").count()
    assert spark.read.parquet(out + "/lake").count() == accepted
    parsed = spark.read.parquet(out + "/parsed").select(
        F.monotonically_increasing_id().alias("seq"), F.col("key").alias("partition_key"), F.col("value").alias("data"))
    measured = serving.measured(serving.normalised(parsed), serving.capacity_table(spark, folder))
    assert measured.where("reject_reason is null").count() > accepted / 2


def test_all_nested_items_are_kept(spark, folder):
    nested = raw.explode_nested_job(spark, folder)
    values = sum((F.count(f"`{c}`") for c in nested.columns if c.startswith("metrics_value")), F.lit(0))
    leaves = raw.flatten_json_job(spark, folder).where("key rlike '^metrics_[0-9]+_value$' and value != 'null'").count()
    assert nested.agg(values).first()[0] == leaves
    assert {"type", "gw", "t"} <= set(nested.columns)


def test_no_messages_give_no_nested_rows(spark, folder, tmp_path):
    raw.messages(spark, folder).limit(0).write.parquet(str(tmp_path / "meter_messages.parquet"))
    assert raw.explode_nested_job(spark, str(tmp_path)).collect() == []
