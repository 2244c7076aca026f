"""Document quality from weak labels: no hand labels, only overlapping heuristics.

Several heuristic labellers vote good, bad or nothing on each document.
Expectation maximisation over the votes of all documents estimates how accurate
each labeller is, from how they agree, and so a probability for each pattern of
votes. Those probabilities train a linear scorer on hashed words and word forms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.words import word_bounds, word_hashes
from wattline.sources.tables import read_table

BAD, GOOD, NONE = 0, 1, 2
LABELLERS = 9
FEATURES = 1 << 16
BLOCK = 200
#: Documents that the linear scorer is fitted on at most; the vote statistics cover all.
TRAINING_DOCUMENTS = 5_000
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]=\\^~"))
CAPITALS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
SHOUTS = np.isin(np.arange(256), list(b"!?"))


def votes(text: bytes | None) -> list[int]:
    """One vote per labeller, on a share of each text.

    In order: symbols, words that end in a symbol or exclamation, capitals,
    exclamations, the commonest word, repeated words, words equal to the one before,
    repeated three-word runs and repeated lines. Repeated words are counted in each
    block of ``BLOCK`` words, since their share grows with length, and the worst block votes. Each
    kind of junk moves several of them, which is what their agreement is measured by.
    """
    text = text or b""
    raw = np.frombuffer(text, dtype=np.uint8)
    words = text.split()
    if not words:
        return [BAD] * LABELLERS
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = Counter(words)
    looks = [
        (SYMBOLS[raw].mean(), 0.005, 0.03),
        (sum(bool(SYMBOLS[word[-1]] or SHOUTS[word[-1]]) for word in words) / len(words), 0.05, 0.2),
        (CAPITALS[raw].mean(), 0.1, 0.3),
        (SHOUTS[raw].mean(), 0.005, 0.03),
        (max(counts.values()) / (len(words) + 10), 0.15, 0.3),
        (max(1 - len(set(block)) / len(block) for block in batched(words, BLOCK)), 0.45, 0.7),
        (sum(map(eq, words, words[1:])) / len(words), 0.03, 0.2),
        (1 - len(set(zip(words, words[1:], words[2:], strict=False))) / max(1, len(words) - 2) if len(words) > 2 else 0, 0.1, 0.4),
        (1 - len(set(lines)) / len(lines), 0.05, 0.3),
    ]
    return [GOOD if share <= good else BAD if share > bad else NONE for share, good, bad in looks]


def labeller_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[float, np.ndarray]:
    """Prior probability of good, and ``P(vote | class)`` per labeller, by expectation maximisation.

    ``patterns`` has one row of votes per distinct pattern. The start takes bad
    votes to be rare on good texts, and each kind of junk to move only some
    labellers; it settles which class is called good. Pseudo-counts keep every chance above zero.
    """
    seen = np.eye(3)[patterns]
    chance = np.tile([[0.25, 0.6, 0.15], [0.01, 0.85, 0.14]], (LABELLERS, 1, 1))
    prior = 0.8
    for _ in range(rounds):
        good = posterior(patterns, prior, chance)
        for label, share in enumerate((1 - good, good)):
            found = np.einsum("p,plv->lv", share * counts, seen) + [[2, 0.1, 0.5], [0.1, 2, 0.5]][label]
            chance[:, label] = found / found.sum(axis=1, keepdims=True)
        prior = float((good * counts).sum() + 1) / (counts.sum() + 2)
    return prior, chance


def posterior(patterns: np.ndarray, prior: float, chance: np.ndarray) -> np.ndarray:
    """Probability of good for each row of votes."""
    rows = np.arange(LABELLERS)
    odds = np.log(prior / (1 - prior)) + np.log(chance[rows, GOOD, patterns] / chance[rows, BAD, patterns]).sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def features(text: bytes | None, given: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Cells and values of a text's hashed features, with the votes ``given`` on it: word shares, first and last bytes of words, variety, length and votes."""
    text = text or b""
    hashes = word_hashes(text.lower())
    n = max(1, len(hashes))
    values, times = np.unique(hashes, return_counts=True)
    starts, ends = word_bounds(text)
    raw = np.frombuffer(text, dtype=np.uint8)
    firsts, first_times = np.unique(raw[starts] >> 4, return_counts=True)
    lasts, last_times = np.unique(raw[ends - 1], return_counts=True)
    marks = 3 * np.arange(LABELLERS) + given
    cells = [np.arange(3), 320 + marks, 16 + firsts, 64 + lasts.astype(np.int64), 512 + (values % np.uint64(FEATURES - 512)).astype(np.int64)]
    return np.concatenate(cells), np.concatenate([[1, len(values) / n, min(1, n / 50)], np.ones(LABELLERS), first_times / n, 2 * last_times / n,
                                                  np.sqrt(times / n) / 4])


def fit_scorer(texts: list[bytes], given: np.ndarray, labels: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of a logistic scorer fitted to soft labels, by gradient steps of adapted size."""
    weights, slopes = np.zeros(FEATURES), np.full(FEATURES, 1e-8)
    if not texts:
        return weights
    rows = list(map(features, texts, given))
    cells, values = (np.concatenate(part) for part in zip(*rows, strict=True))
    row = np.repeat(np.arange(len(rows)), [len(c) for c, _ in rows])
    for _ in range(rounds):
        scores = np.bincount(row, values * weights[cells], minlength=len(rows))
        error = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels
        slope = np.bincount(cells, values * error[row], minlength=FEATURES) / len(rows) + 1e-5 * weights
        slopes += slope * slope
        weights -= 0.3 * slope / np.sqrt(slopes)
    return weights


def _vote_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"pattern": [int("".join(map(str, votes(text))), 3) for text in batch["text"]]})


def score_quality(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Score every document: ``doc_id, weak_label, quality, good``.

    Takes ``doc_id, text`` and ignores other columns. ``weak_label`` is the
    probability of good by the labellers' votes, ``quality`` the fitted scorer's,
    and ``good`` says whether ``quality`` is at least 0.5. A null or blank text has
    quality 0. Repeated rows score alike. An empty table gives an empty
    result. The driver gets at most 3 ** 9 vote patterns, and about
    ``training_documents`` texts chosen by a hash of ``doc_id``.
    """
    documents = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    tally = documents.select("text").mapInPandas(_vote_rows, "pattern int").groupBy("pattern").count().toPandas()
    digits = 3 ** np.arange(LABELLERS - 1, -1, -1)
    patterns = tally["pattern"].to_numpy(dtype=np.int64)[:, None] // digits % 3
    counts = tally["count"].to_numpy(dtype=np.float64)
    prior, chance = labeller_model(patterns, counts)

    parts = 1 << 30
    share = min(1.0, training_documents / max(1.0, counts.sum()))
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < int(share * parts)).select("text").toArrow()
    texts = [text for text in sample["text"].to_pylist() if text]
    given = np.array([votes(text) for text in texts], dtype=np.int64).reshape(-1, LABELLERS)
    weights = documents.sparkSession.sparkContext.broadcast(fit_scorer(texts, given, posterior(given, prior, chance)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.array([votes(text) for text in batch["text"]], dtype=np.int64).reshape(-1, LABELLERS)
            found = posterior(own, prior, chance)
            sums = [float(weights.value[cells] @ values) for cells, values in map(features, batch["text"], own)]
            blank = np.array([not (text and text.strip()) for text in batch["text"]], dtype=bool)
            quality = np.where(blank, 0.0, 1 / (1 + np.exp(-np.clip(np.array(sums), -30, 30))))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "weak_label": found, "quality": quality, "good": quality >= 0.5})

    return documents.mapInPandas(score, "doc_id long, weak_label double, quality double, good boolean")


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the ``documents`` table."""
    return score_quality(read_table(spark, folder, "documents"))
