"""Running a micro-batch stream to completion.

Every streaming job here writes its outputs from ``foreachBatch`` and keeps
its progress in a checkpoint under the shared work folder, so a restart
resumes after the last committed batch. ``run_available_now`` processes
everything available and stops, which is how the jobs run on a schedule.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def run_available_now(stream: DataFrame, process_batch: Callable[[DataFrame, int], None],
                      checkpoint: str, name: str | None = None, output_mode: str = "append"):
    """Process all available input in micro-batches, then stop; returns the query."""
    writer = (stream.writeStream.foreachBatch(process_batch)
              .option("checkpointLocation", checkpoint)
              .outputMode(output_mode)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows so that replaying the batch replaces them.

    Rows are stored under a ``batch_id`` partition (below ``partition_by``)
    with dynamic partition overwrite: a batch re-run after a failure
    rewrites only its own partitions, so nothing is written twice.
    """
    from pyspark.sql import functions as F

    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by, "batch_id").parquet(path))


def batch_time(spark: SparkSession, path: str, batch_id: int) -> dt.datetime:
    """The time a batch was first run at, kept at ``path`` so that a replay gets the same."""
    path = join(path, f"batch-{batch_id}")
    saved = table_exists(lambda: spark.read.schema("run_time string").text(path))
    times = [] if saved is None else [row.run_time for row in saved.collect()]
    if times:
        return dt.datetime.fromisoformat(min(times))
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(now.isoformat(),)], "run_time string").write.mode("append").text(path)
    return now


def table_exists(df_reader: Callable[[], DataFrame]) -> DataFrame | None:
    """The DataFrame from ``df_reader``, or None when its table is not written yet."""
    from pyspark.errors import AnalysisException

    try:
        df = df_reader()
        df.schema
        return df
    except AnalysisException:
        return None


def join(*parts: str) -> str:
    return os.path.join(*parts)
