"""Removal of long passages that repeat text of earlier documents.

Relative Lempel-Ziv parsing writes a document as factors copied from a
reference. Here the reference of a document is every document with a smaller
``doc_id``, and only factors of at least ``WINDOW`` words count, so the parse
comes down to one question per position: does an earlier document also have
the next ``WINDOW`` words? Runs of positive answers are the long factors. Since
every position is asked, a passage that straddles two greedy factors is found
as well.

The index is built in two steps, so that unique text, the bulk of a corpus,
never gets into it. Each document first marks anchors: of the 25-word runs in a
window, the one with the smallest hash. Equal windows mark equal anchors, so
only windows whose anchor occurs in several documents are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.saved import SavedTables
from wattline.llm.words import signed, window_hashes, word_bounds, word_hashes
from wattline.sources.tables import read_table

WINDOW = 50
ANCHOR = 25


def window_anchors(words: np.ndarray) -> np.ndarray:
    """For each window of ``WINDOW`` words, the hash of its anchor."""
    if len(words) < WINDOW:
        return np.empty(0, dtype=np.uint64)
    runs = window_hashes(words, ANCHOR)
    return np.lib.stride_tricks.sliding_window_view(runs, WINDOW - ANCHOR + 1).min(axis=1)


def covered_words(starts: np.ndarray, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window that begins at one of ``starts``."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return np.cumsum(change[:n_words]) > 0


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [np.unique(window_anchors(word_hashes(text or b""))) for text in batch["text"]]
        yield pd.DataFrame({"anchor": signed(np.concatenate(found)),
                            "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(x) for x in found])})


def _window_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for text, shared in zip(batch["text"], batch["anchors"], strict=True):
            words = word_hashes(text)
            found.append(np.unique(window_hashes(words, WINDOW)[np.isin(signed(window_anchors(words)), shared)]))
        yield pd.DataFrame({"window": signed(np.concatenate(found)),
                            "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(x) for x in found])})


def _without_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, repeated in zip(batch["text"], batch["windows"], strict=True):
            text = text or b""
            starts, ends = word_bounds(text)
            if repeated is None or not len(repeated):
                rows.append((len(starts), [], b" ".join(text.split())))
                continue
            gone = covered_words(np.flatnonzero(np.isin(signed(window_hashes(word_hashes(text), WINDOW)), repeated)), len(starts))
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            spans = [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]
            kept = b" ".join(text[a:b] for a, b in zip(starts[~gone], ends[~gone], strict=True))
            rows.append((len(starts), spans, kept))
        n_words, spans, kept = zip(*rows, strict=True) if rows else ((), (), ())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": n_words, "removed": spans, "kept": kept})


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Cut every word that lies in a 50-word passage also starting in an earlier document.

    Takes ``doc_id, text`` and ignores other columns. Windows are judged on the
    input, not on what other cuts leave. Returns one row per input row:
    ``doc_id, n_words``, ``removed`` (spans of word positions, end exclusive) and
    ``kept`` (UTF-8, the words left, joined by one space). A null text has no words. Texts
    of fewer than 50 words are never cut. Rows that share a ``doc_id`` are the
    same document and don't cut each other. An empty table gives an empty result.
    """
    documents = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    anchors = documents.mapInPandas(_anchor_rows, "anchor long, doc_id long")
    several = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
               .where("low < high").select("anchor"))
    shared = anchors.join(several, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    tables = SavedTables()
    windows = tables.save(documents.join(shared, "doc_id").mapInPandas(_window_rows, "window long, doc_id long"))
    first = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    repeated = tables.save(windows.join(first, "window").where("low < doc_id")
                           .groupBy("doc_id").agg(F.collect_set("window").alias("windows")))
    tables.drop(windows)
    return documents.join(repeated, "doc_id", "left").mapInPandas(
        _without_repeats, "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept binary")


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat earlier documents, and a digest of the words left."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
