"""Both backlogs into the one serving table: the parsed stream first, then the logger files as its backup.

After an outage the stream's readings count most, so they are inserted first. Logger files then fill the keys that are still
missing and repair rows whose voltages are all zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import SERVING_KEY, VOLTAGES
from ..session import fresh_dir
from ..sources.serving_table import current_rows
from ..sources.tables import read_table
from .csv_ingest import rows_of_keys, stream_csv_ingest
from .runner import join
from .serving_load import stream_serving_load


def catch_up(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load all that is new in both backlogs; return the serving row of every key that either has."""
    table, stream, files = join(out, "serving"), join(out, "stream"), join(out, "files")
    stream_serving_load(spark, folder, stream, table)
    stream_csv_ingest(spark, folder, files, table)
    keys = spark.read.parquet(join(stream, "accepted")).select(*SERVING_KEY).union(
        spark.read.parquet(join(files, "touched")).select(*SERVING_KEY))
    return rows_of_keys(keys, current_rows(read_table(spark, folder, "serving_readings"), table, origin=True))


def serving_catchup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per key of the backlogs, where its serving row comes from, its company and its voltages."""
    rows = catch_up(spark, folder, fresh_dir(spark, "catchup"))
    return rows.select(*SERVING_KEY, F.coalesce("loaded_by", F.lit("stored")).alias("source"), "company_id", *VOLTAGES)
