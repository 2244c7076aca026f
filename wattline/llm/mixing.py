"""Mixing of sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a random but fixed order. The
finish time of a document is the number of words its source has served by then,
divided by the source's target. Sorted by finish time, all sources advance in
proportion to their targets, and cutting the order at time 1 meets the total
budget and every target at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.sources.tables import read_table

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
#: A source is repeated at most so often.
REPEATS = 2
#: Documents, on average, whose running sum one task takes.
BLOCK_DOCUMENTS = 8192


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source: ``source, source_size, target``, from ``source, size`` rows.

    Sources, by code point with null last, weigh ``WEIGHTS`` in turn. A target
    stops at ``REPEATS`` times its source's size and the excess is shared out
    again. That is a water level: each source gets its weight times one
    common level, or its limit. The level is found in one pass over the sources
    in the order in which they reach their limits.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(WEIGHTS)))
    sources = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), turn + 1).cast("double"))
               .withColumn("limit", REPEATS * F.col("source_size").cast("double")).withColumn("full_at", F.col("limit") / F.col("weight")))
    everything = Window.partitionBy()
    up_to = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    budget = BUDGET * F.sum("source_size").over(everything)
    level = (sources.withColumn("budget", budget)
             .withColumn("used", F.sum("limit").over(up_to) + F.col("full_at") * (F.sum("weight").over(everything) - F.sum("weight").over(up_to)))
             .withColumn("full", F.col("used") <= F.col("budget")))
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return level.select("source", "source_size", F.when(F.col("full"), F.col("limit"))
                        .otherwise(F.col("weight") * left / open_weight).alias("target"))


def mix(documents: DataFrame) -> DataFrame:
    """How much of each document the mix takes.

    Takes ``doc_id, source, text`` and ignores other columns. Returns one row per
    input row: ``doc_id, size`` (words), ``source_size``, ``target`` (of its source), ``taken``
    (words, repeats counted) and ``finish_time`` of its first copy. The document that the
    cut falls into is taken in part. Null and empty texts have size 0 and are
    never taken. Null is a source of its own. Repeated rows queue up each on
    their own. An empty table gives an empty result. Reruns agree.
    """
    sizes = documents.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("doc_id", F.lit("mix")).alias("draw"))
    sizes = sizes.checkpoint()
    bits = max(1, (sizes.count() // BLOCK_DOCUMENTS).bit_length())
    # Running sums go block by block, so a source with most of the rows is spread over many tasks.
    sizes = sizes.withColumn("block", F.shiftright("draw", 64 - bits))
    blocks = sizes.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("source", "block", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("ahead"))
    blocks = blocks.join(source_targets(sizes).withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).drop("own")
    within = Window.partitionBy("source", "block").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    queued = sizes.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d").join(
        blocks.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.block") == F.col("b.block")))
    before = F.col("before") + F.col("ahead")
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - before - turn * F.col("source_size")))
                 for turn in range(REPEATS)), F.lit(0).cast("long"))
    return queued.select("doc_id", "size", "source_size", "target", taken.alias("taken"),
                         F.try_divide(before + F.col("size"), "target").alias("finish_time"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: whole documents, once for each time they are taken, in order of finish time.

    Keeps all columns. Needs distinct ``doc_id`` values. A document taken in part is kept whole.
    """
    copies = mix(documents).where("taken > 0").select(
        F.col("doc_id").alias("mixed_id"), "finish_time", F.explode(F.sequence(F.lit(0), F.expr("cast((taken - 1) div size as int)"))).alias("turn"),
        F.expr("source_size / target").alias("lap"))
    return (documents.join(copies, F.col("doc_id") == F.col("mixed_id")).orderBy(F.expr("finish_time + turn * lap"), "mixed_id")
            .select(*(documents[name] for name in documents.columns)))


def mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mix(read_table(spark, folder, "documents"))
