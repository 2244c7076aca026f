"""Toxic passages and document scores from labelled examples.

Each word gets the log-odds of toxic against other documents, under a Dirichlet
prior that follows the word's overall frequency, less its standard error, so
rare words count little. In a text these scores, each less a small toll, form a sequence
whose maximal-scoring segments are the toxic passages. How high the best
segment of a harmless text gets follows an extreme-value law in the text's
length; the excess over it, calibrated on labelled documents, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.words import word_hashes
from wattline.sources.tables import read_table

BUCKETS = 1 << 20
PRIOR_WORDS = 1000.0
TOLL = 0.2
#: A passage is reported when harmless text of that length reaches its score more rarely than this.
SIGNIFICANCE = 0.01
#: About as many different labelled texts as the calibration is fitted on; word counts cover all.
CALIBRATION_TEXTS = 50_000


def word_buckets(text: bytes | None) -> np.ndarray:
    return (word_hashes((text or b"").lower()) % np.uint64(BUCKETS)).astype(np.int64)


def word_scores(toxic: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Log-odds of toxic against other texts per word, moved towards 0 by two standard errors."""
    both = toxic + other
    prior = PRIOR_WORDS * (both + 0.01) / (both + 0.01).sum()
    a, b = toxic + prior, other + prior
    odds = np.log(a / (a.sum() - a + 1)) - np.log(b / (b.sum() - b + 1))
    return np.sign(odds) * np.maximum(0, np.abs(odds) - 2 * np.sqrt(1 / a + 1 / b))


def best_segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments ``(score, start, end)`` of a sequence, in linear time.

    A candidate keeps the sums before and after it. A new positive score joins
    the nearest candidate with a smaller sum before it, if the new sum is the
    larger one; everything between them then belongs to one segment.
    """
    total, last = 0.0, 0
    found: list[tuple[float, float, int, int]] = []
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    for at in np.flatnonzero(scores > 0):
        low, high, start = float(sums[at]), float(sums[at + 1]), int(at)
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= low:
                k -= 1
            if k < 0 or found[k][1] >= high:
                break
            low, start = found[k][0], found[k][2]
            del found[k:]
        found.append((low, high, start, int(at) + 1))
    return [(high - low, start, end) for low, high, start, end in found]


def excess(best: np.ndarray, n_words: np.ndarray, law: tuple[float, float]) -> np.ndarray:
    """How far the best segments lie above what harmless texts of that length reach, on the law's scale."""
    rate, height = law
    return rate * best - np.log(np.maximum(n_words, 1)) - height


def extreme_value_law(best: np.ndarray, n_words: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Rate and height of a Gumbel law for the best segments of harmless texts, by moments.

    ``times`` tells how often each text occurs.
    """
    if not len(best):
        return np.pi / np.sqrt(6), 0.0
    spread = np.sqrt(np.average((best - np.average(best, weights=times)) ** 2, weights=times))
    rate = np.pi / np.sqrt(6) / max(float(spread), 0.25)
    return rate, float(np.average(rate * best - np.log(np.maximum(n_words, 1)), weights=times)) - np.euler_gamma


def calibrate(values: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from excess to probability, by Newton steps."""
    slope, offset = 0.1, -2.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * values + offset, -30, 30)))
        spread, error = times * p * (1 - p), times * (toxic - p)
        grid = np.array([[spread @ (values * values) + 1e-3, spread @ values], [spread @ values, spread.sum() + 1e-3]])
        step = np.linalg.solve(grid, [error @ values - 1e-3 * slope, error.sum() - 1e-3 * offset])
        slope, offset = slope + float(np.clip(step[0], -1, 1)), offset + float(np.clip(step[1], -2, 2))
    return max(slope, 1e-6), offset


def packed_words(text: bytes | None) -> bytes:
    """The distinct word buckets of a text, as steps from one to the next, lowest bytes first.

    Most steps are small, so the higher bytes are runs of zeros that shuffles compress away.
    """
    steps = np.diff(np.unique(word_buckets(text)), prepend=0).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked_words(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, dtype=np.uint8).reshape(4, -1).T.copy().view("<u4")
    return np.cumsum(steps, dtype=np.int64)


def _pack_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "words": [packed_words(text) for text in batch["text"]]})


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for words, toxic in zip(batch["words"], batch["toxic"], strict=True):
            counts[int(toxic), unpacked_words(words)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"bucket": seen, "toxic": counts[1, seen], "other": counts[0, seen]})


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all ``documents(doc_id, text)``, learning from those that ``labels(doc_id, toxic)`` names.

    Other columns are ignored. Labels with a null ``toxic`` are left out.
    Returns one row per document: ``doc_id``, ``score`` (0 to 1) and ``passages``,
    the significant toxic ones as word positions with end exclusive, and their
    excess. A null or empty text has the score of a text without any toxic word.
    Repeated rows score alike. Without labels all scores are equal. The
    driver gets two counts for each of 2 ** 20 word buckets, and four numbers for
    each calibration text.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    # Labels grow with the corpus, so they are never broadcast.
    labels = labels.where("toxic is not null").select("doc_id", "toxic").hint("merge")
    rows = (documents.mapInPandas(_pack_words, "doc_id long, words binary").join(labels, "doc_id").select("words", "toxic").mapInPandas(_count_words, "bucket int, toxic long, other long")
            .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toArrow())
    counts = np.zeros((2, BUCKETS))
    counts[:, rows["bucket"].to_numpy()] = rows["toxic"].to_numpy(), rows["other"].to_numpy()
    scores = spark.sparkContext.broadcast(word_scores(counts[0], counts[1]).astype(np.float32))

    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [scores.value[word_buckets(text)] - TOLL for text in batch["text"]]
            yield pd.DataFrame({"best": [max((s for s, _, _ in best_segments(x)), default=0.0) for x in found],
                                "n_words": [len(x) for x in found], "toxic": batch["toxic"]})

    share = F.lit(max(1, -(-labels.count() // CALIBRATION_TEXTS)))
    chosen = documents.where(F.pmod(F.xxhash64("text"), share) == 0).join(labels, "doc_id")  # copies come back as one row
    known = (chosen.select("text", "toxic").mapInPandas(highest, "best double, n_words long, toxic int")
             .groupBy("best", "n_words", "toxic").agg(F.count("*").cast("double").alias("times")).toArrow().to_pandas())
    harmless = known[known["toxic"] == 0]
    law = extreme_value_law(*(harmless[name].to_numpy() for name in ("best", "n_words", "times")))
    slope, offset = calibrate(excess(known["best"].to_numpy(), known["n_words"].to_numpy(), law), known["toxic"].to_numpy(), known["times"].to_numpy())
    limit = -np.log(SIGNIFICANCE)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results, passages = [], []
            for text in batch["text"]:
                values = scores.value[word_buckets(text)] - TOLL
                segments = best_segments(values)
                above = excess(np.array([s for s, _, _ in segments] or [0.0]), np.array(len(values)), law)
                results.append(1 / (1 + np.exp(-np.clip(slope * above.max() + offset, -30, 30))))
                passages.append([{"start": start, "end": end, "excess": float(x)}
                                 for (_, start, end), x in zip(segments, above, strict=False) if x >= limit])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": results, "passages": passages})

    return documents.mapInPandas(
        score, "doc_id long, score double, passages array<struct<start: long, end: long, excess: double>>")


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by a checksum of ``doc_id``, is held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(documents, labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
