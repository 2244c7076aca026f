"""Raw device messages -> typed lake, parsed stream and quarantine.

Each micro-batch is decoded, classified and typed once, and persisted for
its three outputs without the leaves of the messages and with the text of
rejected ones only. Accepted readings are appended to the lake table,
partitioned by extraction date, and published as column-oriented JSON keyed
by gateway serial; every other message goes to the quarantine with its
reason and raw payload, also when a batch has no valid message. Outputs are
written per batch id and keep the time of a batch's first run, so a replayed
batch replaces its own files, also on a later day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import raw
from ..plans.lake import ingest_stamp, parsed_publish
from ..plans.rejected import rejected_messages
from ..session import fresh_dir
from ..sources.quarantine import store_rejected
from ..sources.tables import stream_table
from .runner import batch_time, join, run_available_now, write_batch

LAKE_OUTPUT = ("seq", "format", "gateway_serial", "timestamp", "line_to_neutral_voltage_phase_a",
               "line_to_neutral_voltage_phase_b", "line_to_neutral_voltage_phase_c", "frequency", "date")


def ingest_batch(batch: DataFrame, batch_id: int, out: str, run_time: dt.datetime | None = None) -> None:
    """Write one micro-batch's lake rows, published readings and quarantine."""
    messages = raw.typed_messages(batch)
    messages = messages.withColumn("data", F.when(F.col("reason").isNotNull(), F.col("data"))).persist()
    typed = messages.where("reason is null").drop("reason", *raw.MESSAGE_COLUMNS)
    try:
        stamped = ingest_stamp(typed, run_time or batch_time(batch.sparkSession, join(out, "runs"), batch_id))
        write_batch(stamped, join(out, "lake"), batch_id, ("date_extracted",))
        published = parsed_publish(typed.drop("seq", "format", "date"))
        write_batch(published, join(out, "parsed"), batch_id)
        store_rejected(rejected_messages(messages), join(out, "quarantine"), batch_id)
    finally:
        messages.unpersist()


def stream_raw_ingest(spark: SparkSession, folder: str, out: str) -> None:
    """Run the raw ingest over every message available in ``folder``."""
    messages = stream_table(spark, folder, "meter_messages")
    run_available_now(messages, lambda df, bid: ingest_batch(df, bid, out), join(out, "_checkpoint"))


def stream_raw_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings of the raw stream, read back from the lake it wrote."""
    out = fresh_dir(spark, "raw-ingest")
    stream_raw_ingest(spark, folder, out)
    return spark.read.parquet(join(out, "lake")).select(*LAKE_OUTPUT).drop("frequency")
