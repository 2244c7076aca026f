"""Documents that share most of their five-word runs, joined exactly at corpus size.

A document is the set of its distinct five-word shingles after lower-casing
A-Z. Two documents are linked when their sets have a Jaccard similarity of at
least ``percent`` / 100. The join finds every such link that matters for the
classes of linked documents, without comparing all pairs:

1. Equal sets are one node, however many documents have them.
2. Nodes are partitioned into groups of similar documents. Nodes whose least
   shingles agree (a minhash) propose links, each group offers its likeliest
   one, and those that hold on the whole sets join groups. After two such
   rounds a crowd of near copies is one group and its members needn't be paired.
3. A token-group matrix keeps, for each rare shingle, one entry per group: the
   union over its members, with bounds on how far any of them can overlap.
   Only groups that can still hold a link to another group under a shingle are
   opened there, and only their documents are compared across groups. Places,
   sizes and parity bits bound each overlap before any text is fetched.

The order "rarest first" comes from a sketch of fixed size. Any order gives the
same links; a good one gives fewer comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.cells import bit_table, may_hold
from wattline.llm.components import components
from wattline.llm.saved import SavedTables
from wattline.llm.words import mixed, signed, window_hashes, word_hashes
from wattline.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
SKETCH_BITS = 20
#: A task reports a shingle as common from this many of its documents on.
COMMON_IN_TASK = 3
PARITY_LONGS = 8
PARITY = [f"parity_{k}" for k in range(PARITY_LONGS)]
#: Least shingles that describe a set: the first one after each of so many even steps through all hashes.
MARKS = 8
#: A proposed link is worth a look at the texts if at least so many marks agree.
ALIKE = 4
#: Each round links every group to the most similar one it finds.
ROUNDS = 2
#: A mark that more than one of so many nodes share is joined by broadcast; there are at most MARKS times as many.
CROWDED = 1000


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer than five words is one shingle."""
    words = word_hashes((text or b"").lower())
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words))))


def set_key(tokens: np.ndarray) -> int:
    """Key of a shingle set: equal for equal sets."""
    sums = mixed(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(tokens))
    return int(signed(mixed(np.array([sums], dtype=np.uint64)))[0])


def parity_bits(tokens: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of tokens falls into each of ``64 * PARITY_LONGS`` cells.

    Two sets differ in at least as many tokens as their bits differ.
    """
    cells = np.bincount((tokens % np.uint64(64 * PARITY_LONGS)).astype(np.int64), minlength=64 * PARITY_LONGS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def marks(tokens: np.ndarray) -> np.ndarray:
    """Least token in each of MARKS equal ranges, or the next one; similar sets agree in most of them."""
    steps = np.arange(MARKS, dtype=np.uint64) << np.uint64(64 - MARKS.bit_length() + 1)
    return tokens[np.searchsorted(tokens, steps) % len(tokens)] if len(tokens) else tokens


def _common_buckets(tallies: DataFrame) -> np.ndarray:
    """For each bucket of shingle hashes, the size class of its commonest shingles (0: rare).

    ``tallies`` has arrays ``common, times``. At most 2 ** SKETCH_BITS rows reach the driver, whatever the corpus size.
    """
    rows = (tallies.select(F.explode(F.arrays_zip("common", "times")).alias("found"))
            .groupBy("found.common").agg(F.sum("found.times").alias("times"))
            .groupBy(F.shiftrightunsigned("common", 64 - SKETCH_BITS).cast("int").alias("bucket")).agg(F.max("times").alias("times")).toArrow())
    classes = np.zeros(1 << SKETCH_BITS, dtype=np.uint8)
    classes[rows["bucket"].to_numpy()] = 1 + np.log2(rows["times"].to_numpy())
    return classes


def linked_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole shingle sets are similar enough, checked on ``texts(doc_id, text)``."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, left = None, None
        for batch in batches:
            good = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"], strict=True):
                if a != last:
                    last, left = a, shingles(text_a)
                right = shingles(text_b)
                both = len(np.intersect1d(left, right, assume_unique=True))
                good.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.loc[good, ["a", "b"]]

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(two, "b").join(one, "a").select("a", "text_a", "b", "text_b").mapInPandas(check, "a long, b long")


def proposals(nodes: DataFrame, turn: int, may_link: Column) -> DataFrame:
    """The likeliest link ``a, b`` from each group of ``nodes`` to another group.

    In every crowd of nodes that share a mark, one node leads, another one in each turn. A group's
    offer is the pair of a member and a leader in which most marks agree.
    """
    spots = nodes.select("node", "group", F.explode(F.array_distinct("marks")).alias("mark"))
    chosen = F.min(F.struct(F.xxhash64("node", "mark", F.lit(turn)).alias("rank"), "node")).alias("chosen")
    heads = (spots.groupBy("mark").agg(chosen, F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low < high").select("mark", "n", F.col("chosen.node").alias("lead"))
             .join(nodes.select(F.col("node").alias("lead"), F.col("group").alias("lead_group")), "lead"))
    crowded = heads.where(F.col("n") * CROWDED > nodes.count())
    rest = spots.join(F.broadcast(crowded.select("mark")), "mark", "left_anti")
    offers = spots.join(F.broadcast(crowded), "mark").unionByName(rest.join(heads, "mark"))
    offers = offers.where("group != lead_group").select("node", "lead").distinct()
    alike = F.size(F.filter(F.arrays_zip(F.col("l.marks").alias("x"), F.col("r.marks").alias("y")), lambda both: both["x"] == both["y"]))
    return (offers.join(nodes.alias("l"), "node").join(nodes.alias("r"), F.col("lead") == F.col("r.node")).where(may_link)
            .select(F.col("l.group").alias("group"), F.struct(alike.alias("alike"), F.col("lead").alias("a"), F.col("l.node").alias("b")).alias("offer"))
            .groupBy("group").agg(F.max("offer").alias("offer")).where(F.col("offer.alike") >= ALIKE).select("offer.a", "offer.b"))


def similar_documents(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Classes of documents linked by similar shingle sets, directly or through others.

    Takes ``doc_id, text`` and ignores other columns. Returns one row per input
    row: ``doc_id, n_shingles, component_id``, where ``component_id`` is the
    smallest ``doc_id`` of the class. A null or blank text has no shingles and
    is alone in its class. Repeated rows and equal texts share a class. An
    empty table gives an empty result. ``doc_id`` must not be null.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    tables, shift = SavedTables(), np.uint64(64 - SKETCH_BITS)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text) for text in batch["text"]]
            bits = np.array([parity_bits(s) for s in sets]).reshape(-1, PARITY_LONGS)
            values, times = np.unique(np.concatenate([*sets, np.empty(0, dtype=np.uint64)]), return_counts=True)
            often = times >= COMMON_IN_TASK
            # The tally of a whole batch stands in its first row.
            rest = [None] * (len(batch) - 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                                "key": [set_key(s) for s in sets], "marks": [signed(marks(s)) for s in sets], **dict(zip(PARITY, bits.T, strict=True)),
                                "common": [signed(values[often]), *rest][:len(batch)], "times": [times[often], *rest][:len(batch)]})

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens, keys, sizes, places = [], [], [], []
            for text in batch["text"]:
                found = shingles(text)
                if not len(found):
                    continue
                needed = math.ceil(len(found) * percent / 100)
                first = np.argsort(order.value[found >> shift], kind="stable")[:len(found) - needed + 1]
                tokens.append(signed(found[first]))
                keys.append(np.full(len(first), set_key(found)))
                sizes.append(np.full(len(first), len(found)))
                places.append(np.arange(len(first)))
            if tokens:
                yield pd.DataFrame({"token": np.concatenate(tokens), "key": np.concatenate(keys),
                                    "size": np.concatenate(sizes), "place": np.concatenate(places)})

    members = tables.save(documents.mapInPandas(describe, ", ".join([
        "doc_id long, n_shingles long, key long, marks array<long>", *(f"{c} long" for c in PARITY), "common array<long>, times array<long>"])))
    order = spark.sparkContext.broadcast(_common_buckets(members))
    nodes = tables.save(members.where("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("marks").alias("marks"),
        *(F.first(c).alias(c) for c in PARITY)))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs that are linked, as a saved table; what was needed to find them is released."""
        pairs = tables.save(pairs)
        held = spark.sparkContext.broadcast(bit_table(pairs.select(F.explode(F.array("a", "b")).alias("node")), F.col("node")))

        def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[may_hold(held.value, batch["doc_id"].to_numpy())]

        texts = documents.mapInPandas(possible, documents.schema).dropDuplicates(["doc_id"])
        found = tables.save(linked_pairs(pairs, texts, percent))
        held.destroy()
        tables.drop(pairs)
        return found

    def grouped(links: DataFrame) -> DataFrame:
        """All nodes with the group that ``links`` put them in."""
        joined = components(links).withColumnRenamed("component", "group")
        return tables.save(nodes.join(joined, "node", "left").withColumn("group", F.coalesce("group", "node")))

    apart = " + ".join(f"bit_count(l.{c} ^ r.{c})" for c in PARITY)
    may_link = F.expr(f"(l.size + r.size - ({apart})) * {100 + percent} >= 2 * (l.size + r.size) * {percent}")

    groups, found = nodes.withColumn("group", F.col("node")), []
    for turn in range(ROUNDS):
        found.append(linked(proposals(groups, turn, may_link)))
        groups = grouped(reduce(DataFrame.union, found))

    entries = tables.save(documents.select("text").mapInPandas(rarest, "token long, key long, size int, place int"))
    order.destroy()
    several = tables.save(entries.groupBy("token").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                          .where("low < high").select("token"))
    wanted = spark.sparkContext.broadcast(bit_table(several, F.col("token")))

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[may_hold(wanted.value, batch["token"].to_numpy())]

    opened = tables.save(entries.mapInPandas(shared, entries.schema).join(several, "token").distinct()
                         .join(groups.select("key", "node", "group"), "key").drop("key"))
    wanted.destroy()
    tables.drop(entries, several)

    def reachable(room_a: str, size_a: str, room_b: str, size_b: str) -> Column:
        """Whether sets of these sizes can be linked if so many shingles are left from the first common one on."""
        return F.expr(f"least({room_a}, {room_b}) * {100 + percent} >= ({size_a} + {size_b}) * {percent}")

    matrix = opened.groupBy("token", "group").agg(F.max(F.col("size") - F.col("place")).alias("room"), F.min("size").alias("size"))
    mine, other = matrix.alias("l"), matrix.alias("r")
    qualifying = (mine.join(other, (F.col("l.token") == F.col("r.token")) & (F.col("l.group") != F.col("r.group"))
                            & reachable("l.room", "l.size", "r.room", "r.size")).select("l.token", "l.group").distinct())
    sides = opened.join(qualifying, ["token", "group"]).join(groups.select("node", *PARITY), "node")
    left, right = sides.alias("l"), sides.alias("r")
    across = (left.join(right, (F.col("l.token") == F.col("r.token")) & (F.col("l.group") < F.col("r.group"))
                        & reachable("l.size - l.place", "l.size", "r.size - r.place", "r.size") & may_link)
              .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct())
    found.append(linked(across))
    tables.drop(opened)

    classes = grouped(reduce(DataFrame.union, found)).select("key", F.col("group").alias("component_id"))
    return members.join(classes, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return similar_documents(read_table(spark, folder, "documents"))
