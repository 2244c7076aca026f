"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all that the one before
it kept, and returns the columns of ``documents``; the last returns where each
piece of text lies in the packed sequences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.lines import remove_repeated_chunks
from wattline.llm.mixing import mixed_documents
from wattline.llm.packing import byte_pair_file, pack
from wattline.llm.quality import score_quality
from wattline.llm.similar import similar_documents
from wattline.session import fresh_dir
from wattline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality scorer rejects."""
    good = score_quality(docs).where("good").select("doc_id").distinct()
    return docs.join(good, "doc_id", "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut line chunks that earlier documents have; documents of which nothing is left go."""
    cut = remove_repeated_chunks(docs).where("n_removed > 0").select("doc_id", "kept").dropDuplicates(["doc_id"])
    text = F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.col("kept"))
    edited = docs.join(cut, "doc_id", "left").where("kept is null or trim(kept) != ''").withColumn("text", text)
    n_chars = F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return edited.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents from each source up to its target, some of them twice."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return pack(docs, byte_pair_file())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_class),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""

    def step(docs: DataFrame, stage: tuple) -> DataFrame:
        path = fresh_dir(spark, "corpus")
        stage[1](spark, docs, folder).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(step, STAGES, read_table(spark, folder, "documents"))
