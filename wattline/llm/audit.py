"""How the filters of a corpus overlap, for every order they could run in.

Each document gets the set of filters that it fails. Counts per set then tell
what any order of the filters removes at each step, so the corpus is read for
the sets alone, never per order.

Repeats are the one filter that compares documents. Every text first adds one
to a few counters, picked by its hash. The counters of all tasks are merged, and a text with a
counter that stayed at one is surely unique. Only the others are grouped, by their whole texts.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.cells import bit_table, may_hold
from wattline.llm.saved import SavedTables
from wattline.operators.once import evaluate_once
from wattline.sources.tables import read_table

#: Counters that each text adds to. More of them clear more unique texts, up to about one counter per text.
COUNTERS = 3

FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failed AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           concat(CASE WHEN len(words) < 50 THEN 'A' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
                  CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) THEN 'C' END,
                  CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
                  CASE WHEN texts.doc_id > min(texts.doc_id) OVER (PARTITION BY text) THEN 'E' END) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS letter, filter_order[1:step - 1] AS earlier
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (gone = 0 AND NOT here) AS kept,
           count(*) FILTER (gone = 0 AND here) AS removed,
           count(*) FILTER (gone > 0 AND here) AS redundant,
           count(*) FILTER (fails = letter) AS unique_fails,
           count(*) FILTER (gone = 0 AND here AND good) AS good_lost,
           count(*) FILTER (gone = 0 AND here AND toxic) AS toxic_lost
    FROM (SELECT *, contains(fails, letter) AS here, length(fails) - length(translate(fails, earlier, '')) AS gone
          FROM failed, steps)
    GROUP BY ALL
)
SELECT part, filter_order, step::INTEGER AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""


def _counters(text: Column) -> list[Column]:
    return [F.xxhash64(F.xxhash64(text), F.lit(k)) for k in range(COUNTERS)]


def first_of_repeats(documents: DataFrame) -> tuple[Column, DataFrame]:
    """Which texts of ``documents(doc_id, text)`` may repeat, and where those that may occur first.

    Returns a condition on ``text`` that is false only for texts that occur
    once, and rows ``doc_id, digest``: for each text that meets it, the smallest
    id and the text's hash. Copies of one text are reduced to one row per task before they are shuffled.
    """
    counted = documents.select(F.explode(F.array(*_counters(F.col("text")))).alias("counter"))
    shared = counted.groupBy(F.pmod("counter", F.lit(1 << 26)).alias("counter")).count().where("count > 1")
    table = bit_table(shared, F.col("counter"))

    @F.pandas_udf("boolean")
    def all_shared(first: pd.Series, *others: pd.Series) -> pd.Series:
        return pd.Series(reduce(np.logical_and, (may_hold(table, each.to_numpy()) for each in (first, *others))))

    may_repeat = all_shared(*_counters(F.col("text")))
    first = documents.where(may_repeat).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    return may_repeat, first.select("doc_id", F.xxhash64("text").alias("digest"))


def failed_filters(documents: DataFrame) -> DataFrame:
    """The filters that each document fails, as a text of their letters in ``fails``.

    A: under 50 words. B: fewer than 65% of the words are distinct. C: more
    than 5% of the characters are the capitals A to Z. D: holds one of ``#$%&*|``. E: a smaller ``doc_id``
    has the same text. Takes ``doc_id, text, source`` and ignores other columns; returns ``doc_id, source,
    fails``, one row per input row. A null text counts as empty, and all empty texts are the same text. Rows that
    share an id are no repeats of each other, and a row without one is no repeat.
    """
    documents = documents.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    may_repeat, first = first_of_repeats(documents)
    told = evaluate_once(documents.withColumn("may_repeat", may_repeat), {"words": F.array_remove(F.split("text", "[\\x20\\x09-\\x0D]+"), "")})
    alone = {
        "A": F.size("words") < 50,
        "B": 100 * F.size(F.array_distinct("words")) < 65 * F.size("words"),
        "C": 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 5 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    told = told.select("doc_id", "source", "may_repeat", F.xxhash64("text").alias("digest"),
                       F.concat(*(F.when(test, letter).otherwise("") for letter, test in alone.items())).alias("fails"))
    first = first.withColumn("is_first", F.lit(True))
    again = F.col("may_repeat") & F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return told.join(first, ["doc_id", "digest"], "left").select("doc_id", "source", F.concat("fails", F.when(again, "E").otherwise("")).alias("fails"))


def audit_orders(failed: DataFrame, filters: str) -> DataFrame:
    """What each step of every order of ``filters`` removes, per part.

    ``failed`` has one row per document: ``part, fails`` (letters of the filters
    that it fails) and the booleans ``good`` and ``toxic``. ``filters`` holds one letter per filter. Returns for
    each ``part``, ``filter_order`` and ``step`` how many documents are ``kept``
    after the step and ``removed`` by it, the ``redundant`` ones that fail its filter but were gone before, its
    ``unique_fails`` that no other filter finds, the good and toxic ones among the removed, and ``shapley``, what
    the filter removes in all orders together. An empty table gives an empty result.
    """
    sets = failed.groupBy("part", "fails").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # A part has one entry for each set of filters at most.
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("sets"))
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.lit(list(range(1, len(filters) + 1)))))
    letter, earlier = F.expr("substring(filter_order, step, 1)"), F.expr("substring(filter_order, 1, step - 1)")

    def total(count: str, test) -> Column:
        return F.aggregate(F.filter("sets", test), F.lit(0).cast("long"), lambda done, each: done + each[count])

    def here(each: Column) -> Column:
        return F.contains(each["fails"], letter)

    def gone(each: Column) -> Column:
        return F.call_function("translate", each["fails"], earlier, F.lit("")) != each["fails"]

    def removed(each: Column) -> Column:
        return here(each) & ~gone(each)

    # A document that fails k filters falls to each of them in one k-th of all orders.
    shapley = F.aggregate(F.filter("sets", here), F.lit(0).cast("long"), lambda done, each: done + each["n"] * (
        F.lit(math.factorial(len(filters))) / F.length(each["fails"])).cast("long"))
    return steps.select("part", "filter_order", "step", total("n", lambda each: ~here(each) & ~gone(each)).alias("kept"),
                        total("n", removed).alias("removed"), total("n", lambda each: here(each) & gone(each)).alias("redundant"),
                        total("n", lambda each: each["fails"] == letter).alias("unique_fails"),
                        total("good", removed).alias("good_lost"), total("toxic", removed).alias("toxic_lost"), shapley.alias("shapley"))


def audit_filters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, order of the five filters and step: what the step removes, and what that costs in labelled documents."""
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = failed_filters(read_table(spark, folder, "documents")).join(labels, "doc_id", "left")
    return audit_orders(failed.withColumn("part", F.coalesce("source", F.lit(""))), "ABCDE")
