"""Landed logger CSV files -> serving table upserts.

Each micro-batch takes newly landed files (rows of path, modified_at,
content). Files without a gateway serial in their name or without a time
column are quarantined, as are lines whose time can't be read or whose New York time a clock change
skips or repeats. The remaining lines are folded onto the current serving
rows of their keys (see ``plans.logger.fold_upserts``), whichever job stored them: new keys are
inserted and stored all-zero-voltage rows repaired, with the measures, calendar parts and company of their gateway. Only the dates that
a batch touches are read and rewritten. The stream's checkpoint
makes each landed file processed once, also after a restart; a replayed batch finds its lines applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import CURRENTS, SERVING_KEY, VOLTAGES
from ..plans.logger import UPSERT_COLUMNS, apply_upserts, fold_upserts, incoming_lines, named_rows
from ..plans.rejected import rejected_files, rejected_lines
from ..plans.stored import first_per_key
from ..session import fresh_dir
from ..sources.quarantine import store_rejected
from ..sources.serving_table import current_rows, dates_of, on_dates
from ..sources.tables import read_table, stream_table
from .runner import join, run_available_now, write_batch

#: How rows of this load are marked in the serving table.
NAME = "file"


def ingest_batch(files: DataFrame, batch_id: int, out: str, stored_rows: DataFrame, table: str) -> None:
    """Apply one micro-batch of files to ``table``; write what it rejects and the keys it touches to ``out``."""
    files = files.persist()
    rows = named_rows(files).persist()
    folded = None
    try:
        store_rejected(rejected_files(files).unionByName(rejected_lines(rows)), join(out, "quarantine"), batch_id)
        lines = incoming_lines(files, rows)
        near = current_rows(stored_rows, table).where(on_dates(dates_of(lines.select(F.to_date("timestamp").alias("date")))))
        folded = fold_upserts(lines, near.select("id", *SERVING_KEY, *UPSERT_COLUMNS)).persist()
        write_batch(folded.select(*SERVING_KEY), join(out, "touched"), batch_id)
        # The table comes last: a batch that stops before it is replayed as a whole.
        apply_upserts(folded, near, stored_rows, table, loaded_by=NAME, load_batch=batch_id)
    finally:
        for each in (folded, rows, files):
            if each is not None:
                each.unpersist()


def stream_csv_ingest(spark: SparkSession, folder: str, out: str, table: str | None = None) -> None:
    """Apply every landed file in ``folder`` to the serving table with changes at ``table``.

    ``out`` keeps the stream's progress and quarantine, and the table's changes unless ``table`` is given.
    """
    files = stream_table(spark, folder, "logger_files")
    stored_rows = read_table(spark, folder, "serving_readings")
    run_available_now(files, lambda df, bid: ingest_batch(df, bid, out, stored_rows, table or join(out, "serving")),
                      join(out, "_checkpoint"))


def rows_of_keys(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """The serving row of each key: where several share it, the one with the lowest id."""
    near = rows.where(on_dates(dates_of(keys.select(F.to_date("timestamp").alias("date")))))
    return first_per_key(near.join(keys.distinct(), list(SERVING_KEY), "left_semi"))


def stream_csv_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final voltages and currents of every key the landed files touched."""
    out = fresh_dir(spark, "csv-ingest")
    stream_csv_ingest(spark, folder, out)
    rows = current_rows(read_table(spark, folder, "serving_readings"), join(out, "serving"))
    touched = spark.read.parquet(join(out, "touched"))
    return rows_of_keys(touched.select(*SERVING_KEY), rows.select("id", "date", *SERVING_KEY, *VOLTAGES, *CURRENTS)).drop("id", "date")
