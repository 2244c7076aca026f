"""Removal of multi-line passages that occur elsewhere in the corpus.

Every two neighbouring lines of a text are looked up among those of all texts,
so a repeated passage is found whole, wherever it stands and however short it
is. Of equal passages, the first by ``doc_id`` stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.sources.tables import read_table


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def line_pairs(lines: Column) -> Column:
    """Neighbouring lines as ``array<struct<start, size>>``, with starts from 1.

    Blank lines don't count as neighbours; those between two lines belong to the pair.
    """
    filled = F.filter(F.transform(lines, lambda line, k: F.when(line.rlike("[^\\x20\\x09-\\x0D]"), k + 1)), lambda place: place.isNotNull())
    return _let(filled, lambda f: F.transform(F.slice(f, 1, F.greatest(F.size(f) - 1, F.lit(0))), lambda place, k: F.struct(
        place.alias("start"), (F.get(f, k + 1) - place + 1).alias("size"))))


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """Cut passages of two lines or more that an earlier document, or an earlier place in the same one, has too.

    Takes ``doc_id, text`` and ignores other columns. Returns one row per input
    row: ``doc_id, n_lines, n_removed`` and ``kept``, the lines left. Passages are
    compared by their SHA-256 digests. The first occurrence of each line stays, and so do
    single repeated lines and blank ones around them. A null text stays null and has no lines. Rows that share a
    ``doc_id`` don't cut each other at the same place. An empty table gives an empty result.
    """
    split = documents.select("doc_id", F.split("text", "\n").alias("lines"))
    digests = _let(F.col("lines"), lambda lines: F.transform(line_pairs(lines), lambda pair: F.struct(
        pair["start"].alias("start"), pair["size"].alias("size"),
        F.unhex(F.sha2(F.array_join(F.slice(lines, pair["start"], pair["size"]), "\n"), 256)).alias("digest"))))
    pairs = split.select("doc_id", F.explode(digests).alias("pair")).select("doc_id", "pair.*")
    place = F.struct("doc_id", "start")
    first = pairs.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    gone = (pairs.join(first, "digest").where(place != F.col("first")).groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("pairs"))
            .select("doc_id", F.array_distinct(F.flatten(F.transform("pairs", lambda pair: F.sequence(
                pair["start"], pair["start"] + pair["size"] - 1)))).alias("gone")))

    keeps = F.array_except(F.sequence(F.lit(1), F.size("lines")), F.col("gone"))
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(_let(F.col("lines"), lambda all_lines: F.transform(keeps, lambda k: F.get(all_lines, k - 1))), "\n"))
    n_removed = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))
    return (documents.select("doc_id", "text").join(gone, "doc_id", "left").withColumn("lines", F.split("text", "\n"))
            .select("doc_id", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"), n_removed.cast("long").alias("n_removed"), kept.alias("kept")))


def remove_repeated_chunks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines, the lines removed as repeated passages, and a digest of the text left."""
    left = remove_repeated_chunks(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
