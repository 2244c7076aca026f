"""The serving table rebuilt from the raw device messages, without the parsed stream in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import SERVING_TYPES
from ..operators import metrics
from ..session import fresh_dir
from ..sources.quarantine import store_rejected
from ..sources.serving_table import change_rows, current_rows
from . import raw, serving
from .rejected import rejected_messages, unmeasurable

REBUILT_COLUMNS = ("gateway_serial", "timestamp", "date", "load", "power_factor_overall", "transformer_capacity",
                   "transformer_load_percentage", "voltage_unbalance_factor", "current_unbalance_factor")


def rebuild(messages: DataFrame, capacity: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write all measurable readings of ``messages`` to a new serving table; return its rows.

    Typed readings go straight into the load, with every measure that their format carries. The last message of each
    key wins. All other messages go to the quarantine with a reason.
    """
    readings = metrics.phase_normalize(raw.typed_messages(messages)).withColumn("timestamp_ms", F.unix_millis("timestamp"))
    measured = unmeasurable(serving.measured(readings, capacity))
    measured = measured.withColumn("reason", F.coalesce("reason", "reject_reason")).drop("reject_reason")
    # Messages keep their text until it is known which are rejected, so none has to be looked up again.
    measured = measured.withColumn("data", F.when(F.col("reason").isNotNull(), F.col("data"))).persist()
    try:
        store_rejected(rejected_messages(measured), quarantine, "all")
        rows = serving.keep_last(measured.where("reason is null").drop("reason", *raw.MESSAGE_COLUMNS), order=("seq",))
        empty = messages.sparkSession.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in SERVING_TYPES.items()))
        change_rows(empty, table, added=rows)
    finally:
        measured.unpersist()
    return current_rows(empty, table)


def serving_rebuild_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load and unbalance of every reading in the rebuilt serving table."""
    out = fresh_dir(spark, "rebuild")
    rows = rebuild(raw.messages(spark, folder), serving.capacity_table(spark, folder), f"{out}/serving", f"{out}/quarantine")
    return rows.select(*REBUILT_COLUMNS)
