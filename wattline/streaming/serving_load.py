"""Parsed readings -> serving table, inserting only new keys.

Per micro-batch: decode the column-oriented payloads, convert times to the
Lagos wall clock, look up transformer capacity (a small dimension), compute
power metrics, reject readings without a time or that are unmeasurable, keep the last arrival per key, and
insert the keys that the serving table doesn't hold, whichever job stored them. Invalid payloads and rejected readings go to the
quarantine with a reason, and each batch reports its counts. A replayed
batch finds its keys stored and inserts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import IDENTITY, MEASURES, SERVING_KEY
from ..operators import metrics
from ..operators.payload import json_value, object_members
from ..plans import serving
from ..plans.rejected import rejected_readings, unmeasurable
from ..session import fresh_dir
from ..sources.quarantine import store_rejected
from ..sources.serving_table import change_rows, current_rows, dates_of, on_dates
from ..sources.tables import read_table, stream_table
from .runner import join, run_available_now, write_batch

INSERTED_COLUMNS = ("gateway_serial", "timestamp", "date", "month", "year", "load", "energy",
                    "distributed_electricity", "power_factor_overall", "transformer_capacity",
                    "transformer_load_percentage")
#: How rows of this load are marked in the serving table.
NAME = "stream"


def new_readings(latest: DataFrame, stored_rows: DataFrame, table: str) -> DataFrame:
    """Readings whose key the serving table lacks; only stored rows of their dates can hold it."""
    near = current_rows(stored_rows, table).where(on_dates(dates_of(latest)))
    return latest.join(near.select(*SERVING_KEY), list(SERVING_KEY), "left_anti")


def load_batch(batch: DataFrame, batch_id: int, out: str, stored_rows: DataFrame, table: str, capacity: DataFrame) -> None:
    """Insert one micro-batch's new keys into ``table``; write its quarantine, report and accepted keys to ``out``."""
    readings = metrics.phase_normalize(serving.parsed_rows(batch, MEASURES, texts=IDENTITY))
    measured = unmeasurable(serving.measured(readings, capacity)).persist()
    latest = None
    try:
        store_rejected(rejected_readings(batch, measured), join(out, "quarantine"), batch_id)

        outcomes = (measured.select(F.col("reject_reason"), F.lit(False).alias("failed"))
                    .unionByName(batch.where(object_members(json_value(F.col("data"))).isNull()).select(F.lit(None).cast("string").alias("reject_reason"),
                                                F.lit(True).alias("failed"))))
        report = outcomes.agg(
            F.count_if(~F.col("failed") & F.col("reject_reason").isNull()).alias("processed_readings"),
            F.count_if(~F.col("failed") & F.col("reject_reason").isNotNull()).alias("rejected_readings"),
            F.count_if(F.col("failed")).alias("failed_payloads"))
        write_batch(report, join(out, "report"), batch_id)

        accepted = measured.where(F.col("reject_reason").isNull()).drop("reject_reason", "partition_key")
        latest = serving.keep_last(accepted).persist()
        write_batch(latest.select(*SERVING_KEY), join(out, "accepted"), batch_id)
        # The table comes last: a batch that stops before it is replayed as a whole.
        change_rows(stored_rows, table, added=new_readings(latest, stored_rows, table), loaded_by=NAME, load_batch=batch_id)
    finally:
        for rows in (measured, latest):
            if rows is not None:
                rows.unpersist()


def stream_serving_load(spark: SparkSession, folder: str, out: str, table: str | None = None) -> None:
    """Load every parsed reading available in ``folder`` into the serving table with changes at ``table``.

    ``out`` keeps the stream's progress, quarantine and reports, and the table's changes unless ``table`` is given.
    """
    parsed = stream_table(spark, folder, "parsed_readings")
    stored_rows = read_table(spark, folder, "serving_readings")
    capacity = serving.capacity_table(spark, folder)
    run_available_now(parsed, lambda df, bid: load_batch(df, bid, out, stored_rows, table or join(out, "serving"), capacity),
                      join(out, "_checkpoint"))


def stream_serving_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the load inserted into the serving table."""
    out = fresh_dir(spark, "serving-load")
    stream_serving_load(spark, folder, out)
    rows = current_rows(read_table(spark, folder, "serving_readings"), join(out, "serving"), origin=True)
    return rows.where(F.col("loaded_by") == NAME).select(*INSERTED_COLUMNS)
