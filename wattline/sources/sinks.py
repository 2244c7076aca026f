"""Writers of the lake table and its CSV audit copies.

The lake is append-only Snappy Parquet partitioned by extraction date.
Each load batch has a folder below its extraction date; it is written with dynamic
partition overwrite, so re-running a batch rewrites the same files and
changes nothing, while other dates are never touched. Columns carry their
descriptions as comments. The catalogue knows all columns of all batches, so readers never
merge the schemas of files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..columns import IDENTITY, LAKE_COLUMNS, LAKE_TYPES, MEASURES

LAKE_PARTITION = "date_extracted"

# Descriptions stored as column comments in the lake schema.
LAKE_COMMENTS = {
    "timestamp_extracted": "ingest run time, UTC, yyyy-MM-dd HH:mm:ss.SSS",
    "date_extracted": "ingest run date, UTC, yyyyMMdd; partition column",
    "date": "UTC date of the measurement time",
    "timestamp": "measurement time (UTC instant)",
    "gateway_serial": "serial of the transformer gateway",
    **{c: f"device identity: {c.replace('_', ' ')}" for c in IDENTITY},
    **{c: f"measure: {c.replace('_', ' ')}" for c in MEASURES},
}

# Text keeps its outer spaces and line ends, and empty text differs from null.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "multiLine": "true",
}


BATCH_PARTITION = "append_batch"


def with_comments(df: DataFrame, comments: dict[str, str] = LAKE_COMMENTS) -> DataFrame:
    """Attach each known column's description as its schema comment."""
    for name in df.columns:
        if name in comments:
            df = df.withMetadata(name, {"comment": comments[name]})
    return df


def lake_append(df: DataFrame, path: str, name: str, batch: str | None = None) -> None:
    """Append typed rows to the lake at ``path``, which the catalogue lists as ``name``.

    Rows go below their extraction date, in a folder of the batch; without a ``batch`` name each extraction date is
    a batch with the date as its name. Writing the same batch again replaces its own rows only. Columns
    that the table lacks are added to it; earlier rows read null there.
    """
    spark = df.sparkSession
    label = F.col(LAKE_PARTITION) if batch is None else F.lit(batch)
    rows = with_comments(df).withColumn(BATCH_PARTITION, label)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
     .partitionBy(LAKE_PARTITION, BATCH_PARTITION).parquet(path))
    register_columns(spark, name, path, with_comments(df).schema)


def _column_list(fields: Iterable[StructField]) -> str:
    """``name type COMMENT text`` of each field."""
    told = []
    for field in fields:
        comment = field.metadata.get("comment", "").replace("'", "\\'")
        told.append(f"`{field.name}` {field.dataType.simpleString()} COMMENT '{comment}'")
    return ", ".join(told)


def register_columns(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """List the lake at ``path`` as ``name``, with all its batches and with the columns of ``schema`` added.

    The batch folders are partitions of a table ``<name>_batches``; ``name`` is a view of it without that column.
    """
    batches, data = f"{name}_batches", [field for field in schema if field.name != LAKE_PARTITION]
    if spark.catalog.tableExists(batches):
        known = set(spark.table(batches).columns)
        new = [field for field in data if field.name not in known]
        if new:
            spark.sql(f"ALTER TABLE {batches} ADD COLUMNS ({_column_list(new)})")
    else:
        spark.sql(f"CREATE TABLE {batches} ({_column_list(data)}, {LAKE_PARTITION} string, {BATCH_PARTITION} string) USING parquet "
                  f"PARTITIONED BY ({LAKE_PARTITION}, {BATCH_PARTITION}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(batches)
    fields = [field for field in spark.table(batches).schema if field.name != BATCH_PARTITION]
    told = [f"`{field.name}` COMMENT '{LAKE_COMMENTS.get(field.name, '')}'" for field in fields]
    spark.sql(f"CREATE OR REPLACE VIEW {name} ({', '.join(told)}) AS SELECT {', '.join(f'`{field.name}`' for field in fields)} FROM {batches}")


def compact_lake(rows: DataFrame, path: str) -> None:
    """Write ``rows`` of a lake to a new lake at ``path``, in few large files and without repeated ingests.

    Rows are copies if they agree in all but the two extraction columns, where null equals null and NaN
    equals NaN; the one extracted last stays. The old lake stays as it is, for readers to use until the new one is complete.
    """
    extraction = ("timestamp_extracted", LAKE_PARTITION)
    same = [c for c in rows.columns if c not in extraction]
    kept = rows.groupBy(*same).agg(F.max(F.struct(*extraction)).alias("last")).select("last.*", *same).select(rows.columns)
    (with_comments(kept).hint("rebalance", LAKE_PARTITION).write.mode("errorifexists")
     .option("compression", "snappy").partitionBy(LAKE_PARTITION).parquet(path))


def lake_typed(df: DataFrame) -> DataFrame:
    """Lake columns in table order with the lake types."""
    return df.select(*(F.col(c).cast(LAKE_TYPES[c]).alias(c) for c in LAKE_COLUMNS))


def export_folder(base: str, run_time: dt.datetime) -> str:
    """``<base>/yyyyMMdd/HHmmss`` of the run time (UTC)."""
    utc = run_time.astimezone(dt.timezone.utc) if run_time.tzinfo else run_time
    return f"{base.rstrip('/')}/{utc:%Y%m%d}/{utc:%H%M%S}"


def csv_export(df: DataFrame, base: str, run_time: dt.datetime) -> str:
    """Write ``df`` as CSV with a header into a new run-time folder; never overwrite.

    A folder that already exists fails the export, and so the job. Null is
    written as ``\\N``; text that starts with a backslash gets a second one.
    """
    folder = export_folder(base, run_time)
    marked = {f.name: F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name))
              for f in df.schema if f.dataType.typeName() == "string"}
    df.withColumns(marked).write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)
    return folder


def read_csv_export(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """An export read back with the column types of ``like``."""
    rows = spark.read.schema(like.schema).options(**CSV_OPTIONS).csv(folder)
    return rows.withColumns({f.name: F.regexp_replace(f.name, r"^\\", "") for f in like.schema if f.dataType.typeName() == "string"})


def jdbc_load(rows: DataFrame, url: str, table: str, properties: dict[str, str],
              key=("gateway_serial", "timestamp"), batch_rows: int = 1000) -> None:
    """Bulk-load serving rows into a relational table with a unique key, ignoring conflicts.

    Rows are taken in ascending id order: per key only the lowest id is
    loaded, and keys the target table already holds are skipped (read
    back through the same connection). Spark's JDBC writer commits one
    transaction per partition, so rows are split into partitions of about
    ``batch_rows`` rows; a failed partition rolls back and leaves the
    table as it was.
    """
    spark = rows.sparkSession
    cols = [c for c in rows.columns if c not in key]
    first = (rows.groupBy(*key).agg(F.min_by(F.struct(*cols), F.col("id")).alias("_r"))
             .select(*key, "_r.*").select(*rows.columns))
    existing = spark.read.jdbc(url, f"(SELECT {', '.join(key)} FROM {table}) existing_keys",
                               properties=properties)
    new_rows = first.join(existing, list(key), "left_anti").persist()
    try:
        partitions = max(1, -(-new_rows.count() // batch_rows))
        (new_rows.repartitionByRange(partitions, "id").sortWithinPartitions("id")
         .write.option("batchsize", str(batch_rows)).option("isolationLevel", "READ_COMMITTED")
         .jdbc(url, table, mode="append", properties=properties))
    finally:
        new_rows.unpersist()
