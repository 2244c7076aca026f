"""Grouping of spelling variants: words that differ from a far commoner one by a single letter.

Every word walks two tries, one over all words and one over all words
reversed. Skipping a letter leaves a prefix and a suffix, so a node of each
trie. Two words that differ in one letter leave the same pair of nodes when both skip there; a word with one
letter more leaves the pair that splits the shorter word. Words that share a pair are thus exactly the
neighbours, and joining on two integers finds them all.

A node's number follows from its parent's and its letter by a 64-bit mix. Tasks therefore number the same
nodes alike without ever building a trie in one place. Only words with equal pairs count as neighbours, and
both numbers of a pair would have to agree by chance to join others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.saved import SavedTables
from wattline.llm.slices import row_slices
from wattline.llm.words import mixed, signed

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word is a variant of a neighbour that is this many times as common.
RATIO = 10
#: Words that a task counts before it hands them on.
HELD_WORDS = 1 << 17

LETTERS = "[A-Za-zÀ-ÿ]"
LOWER = {ord(letter): letter.lower() for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}

#: What a word leaves at a pair: all of itself, or all but one letter. Skipping any of several equal letters in a
#: row leaves the same word, so only the first of them stands for a shorter neighbour.
SPLIT, SKIP_FIRST, SKIP_NEXT = 0, 1, 2


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Count the runs of Latin letters in all texts, with A to Z in lower case.

    Takes ``text`` and ignores other columns. Returns ``word, n`` for runs of at
    least ``least_letters`` letters that occur at least ``least_count`` times. Null and empty texts have no words; repeated rows
    count each time. An empty table gives an empty result.
    """
    runs = re.compile(f"{LETTERS}{{{least_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([word.translate(LOWER) for word in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for rows in row_slices(batches):
            for text in rows["text"]:
                counts.update(runs.findall(text.as_py() or ""))
            if len(counts) > HELD_WORDS:
                yield counted()
                counts.clear()
        yield counted()

    counts = documents.select("text").mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def trie_nodes(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Numbers of the nodes that each word passes, the root included.

    ``letters`` holds the words end to end, ``sizes`` their lengths. The result
    has one more number than letters for each word.
    """
    starts = np.cumsum(sizes + 1) - sizes - 1
    nodes = np.empty(len(letters) + len(sizes), dtype=np.uint64)
    nodes[starts] = 1
    longest_first = np.argsort(-sizes, kind="stable")
    places, reach = starts[longest_first], -sizes[longest_first]
    told = mixed(letters.astype(np.uint64) + np.uint64(1))
    own = (starts - np.arange(len(sizes)))[longest_first]
    for depth in range(sizes.max(initial=0)):
        alive = np.searchsorted(reach, -depth)
        at = places[:alive] + depth
        nodes[at + 1] = mixed(nodes[at] * np.uint64(3) + told[own[:alive] + depth])
    return nodes


def _node_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = batch["word"].tolist()
        sizes = np.array([len(word) for word in words], dtype=np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        before = trie_nodes(letters, sizes)
        after = trie_nodes(letters[::-1], sizes[::-1])[::-1]  # per word, from the whole word down to its empty end
        first = np.cumsum(sizes + 1) - sizes - 1
        skips = np.ones(len(before), dtype=bool)
        skips[first + sizes] = False
        place = np.flatnonzero(skips)  # of the node before each letter
        again = np.append(False, letters[1:] == letters[:-1])[:len(letters)]
        again[(first - np.arange(len(sizes)))[sizes > 0]] = False
        own = batch["id"].to_numpy()
        yield pd.DataFrame({
            "prefix": signed(np.concatenate([before, before[place]])),
            "suffix": signed(np.concatenate([after, after[place + 1]])),
            "part": np.concatenate([np.full(len(before), SPLIT), np.where(again, SKIP_NEXT, SKIP_FIRST)]),
            "id": np.concatenate([np.repeat(own, sizes + 1), np.repeat(own, sizes)])})


def neighbours(words: DataFrame) -> DataFrame:
    """For each of ``words(id, word)`` with neighbours: ``id, n_near`` and ``nearest``, the smallest of their ids.

    A neighbour differs by one letter inserted, deleted or replaced. ``nearest`` is null unless it is below the word's own id.
    Words that share a pair differ in one letter only, so there are at most as many as letters.
    """
    pairs = words.select("id", "word").mapInPandas(_node_pairs, "prefix long, suffix long, part int, id long")
    # Dealt out first, so that no task sorts pairs before they meet.
    groups = pairs.repartition("prefix", "suffix").groupBy("prefix", "suffix").agg(F.collect_list(F.struct("id", "part")).alias("all")).where(F.size("all") > 1)

    def ids(test):
        return F.transform(F.filter("all", test), lambda each: each["id"])

    groups = groups.select("all", ids(lambda each: each["part"] == SPLIT).alias("whole"), ids(lambda each: each["part"] == SKIP_FIRST).alias("longer"),
                           ids(lambda each: each["part"] != SPLIT).alias("skipping"))
    near = groups.select(F.explode("all").alias("own"), "whole", "longer", "skipping").select("own.id", F.when(
        F.col("own.part") == SPLIT, F.col("longer")).when(F.col("own.part") == SKIP_FIRST, F.concat("skipping", "whole")).otherwise(F.col("skipping")).alias("near"))
    others = F.size("near") - F.when(F.array_contains("near", F.col("id")), 1).otherwise(0)
    least = F.array_min("near")
    return (near.select("id", others.alias("n"), F.when(least < F.col("id"), least).alias("nearest")).where("n > 0")
            .groupBy("id").agg(F.sum("n").alias("n_near"), F.min("nearest").alias("nearest")))


def last_forms(forms: DataFrame, tables: SavedTables) -> DataFrame:
    """Follow ``forms(id, form)`` from each id to the last; each step doubles how far every row has come."""
    roots = tables.save(forms.select("id", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = tables.save(roots.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Tell for every word which far commoner word it is a variant of.

    Takes ``word, n`` with distinct words, as :func:`count_words` returns them.
    Two words are near if one inserted, deleted or replaced letter turns one into the other. A
    word's ``form`` is its commonest near word (of equally common ones, the first in code-point order) if that
    occurs at least ``ratio`` times as often, else null. ``ratio`` must be above 1. ``root`` is where following forms ends, the
    word itself if it has none. Returns ``word, form, root, n, n_near, form_n``, one row per input row. An
    empty table gives an empty result.
    """
    tables = SavedTables()
    # Ids rise from the commonest word to the rarest, so the smallest id among neighbours is the commonest.
    words = tables.save(words.select("word", "n").orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()))
    common = words.select(F.col("id").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    near = tables.save(words.join(neighbours(words), "id", "left").join(common, F.col("nearest") == F.col("form"), "left")
                       .select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               *(F.when(F.col("form_n") >= ratio * F.col("n"), F.col(name)).alias(name) for name in ("form", "form_word", "form_n"))))
    roots = last_forms(near.where("form is not null"), tables)
    root_words = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    return (near.join(roots, "id", "left").join(root_words, "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"))
