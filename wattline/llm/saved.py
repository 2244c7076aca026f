"""Intermediate tables in the shared work folder.

A written table outlives any executor, takes less room than a checkpoint, and
lets Spark free the shuffle files behind it at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattline.session import fresh_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class SavedTables:
    """Tables that one job writes on its way, and drops when it needs them no longer."""

    def __init__(self) -> None:
        self._paths: list[tuple[DataFrame, str]] = []

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and return them as read from there."""
        spark = rows.sparkSession
        path, before = fresh_dir(spark, "rows"), spark.conf.get(FREE_SHUFFLES, "false")
        spark.conf.set(FREE_SHUFFLES, "true")
        try:
            rows.write.option("compression", "zstd").parquet(path)
        finally:
            spark.conf.set(FREE_SHUFFLES, before)
        table = spark.read.schema(rows.schema).parquet(path)
        self._paths.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove the rows of tables that :meth:`save` returned here; nothing may read them afterwards."""
        for table, path in self._paths:
            if any(table is other for other in tables):
                table.sparkSession.createDataFrame([], table.schema).write.mode("overwrite").parquet(path)
        self._paths = [(table, path) for table, path in self._paths if not any(table is other for other in tables)]
