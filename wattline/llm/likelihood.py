"""Probability of a text under a unigram model over all its subword segmentations.

A word's probability is the sum over every way to put it together from
pieces. The pieces are those of an existing subword vocabulary, weighted by its
scores and by how words of the corpus use them, and the whole words seen in
training. Unseen words are therefore likely when they look like the corpus.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wattline.llm.words import signed, word_bounds, word_hashes
from wattline.sources.tables import read_table

#: Words whose counts every task holds; the counts of all others are joined.
FREQUENT_WORDS = 1 << 18
PIECE_ROUNDS = 6
#: Bytes of words that are spelled together.
PART_BYTES = 1 << 18
#: Marks of keys that only begin a piece, and of keys that don't.
PREFIX, NO_PIECE = -1, -2
#: Taken off the count of each seen word, for words never seen.
DISCOUNT = 0.75
START = "▁"
KEY_BASE = 0x9E3779B97F4A7C15
UNKNOWN = math.log(1e-5)
#: Token that ends each text. No word has this hash but by chance.
END = np.array([0x1234567890ABCDEF], dtype=np.uint64)


class Speller:
    """Log-probability of words, summed over all their segmentations, for many words at once.

    A word opens with a piece that carries the mark of a word start, or with
    the mark alone. A byte that is no piece counts as one of low probability.
    """

    def __init__(self, pieces: dict[str, float]) -> None:
        names = list(pieces)
        self.unknown = len(names)
        self.scores = np.array([*pieces.values(), UNKNOWN], dtype=np.float64)
        self.bare = names.index(START) if START in pieces else self.unknown
        self.least = np.full(len(names) + 1, -np.inf)
        self.tables = []
        for opening in (True, False):
            own: dict[int, int] = {}
            for k, name in enumerate(names):
                if name.startswith(START) == opening and name != START:
                    piece, key = name.removeprefix(START).encode(), 0
                    for byte in piece:
                        key = (key * KEY_BASE + byte + 1) % (1 << 64)
                        own.setdefault(key, PREFIX)
                    own[key] = k
                    if len(piece) == 1 and not opening:
                        self.least[k] = UNKNOWN
            keys = np.array([*own, 0], dtype=np.uint64)
            order = np.argsort(keys)
            self.tables.append((keys[order], np.array([*own.values(), NO_PIECE])[order]))

    def _find(self, opening: bool, keys: np.ndarray) -> np.ndarray:
        own, pieces = self.tables[0 if opening else 1]
        at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
        return np.where(own[at] == keys, pieces[at], NO_PIECE)

    def _ways(self, words: list[bytes]) -> tuple[np.ndarray, ...]:
        """Every place where a piece fits into the words, as an arc between two nodes.

        Words are taken from the longest to the shortest. Nodes are numbered by level: before the start mark,
        after it, and after each further byte. Returns the order of the words, their last nodes,
        the first node of each level, and start, end and piece of each arc, by end.
        """
        lengths = np.array([len(word) for word in words])
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        letters = np.frombuffer(b"".join(words[k] for k in order), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        ranks = np.arange(len(words))
        alive = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), side="right")
        levels = np.cumsum([0, len(words), *alive])
        word = np.repeat(ranks, lengths)
        firsts = np.cumsum(lengths) - lengths
        place = np.arange(len(letters)) - firsts[word]
        arcs = [(ranks, levels[1] + ranks, np.full(len(words), self.bare))]
        for opening in (True, False):
            at = firsts[lengths > 0] if opening else np.arange(len(letters))
            keys, size = np.zeros(len(at), dtype=np.uint64), 0
            while len(at):
                keys = keys * np.uint64(KEY_BASE) + letters[at + size]
                found, size = self._find(opening, keys), size + 1
                piece = np.where(found < 0, self.unknown, found) if size == 1 and not opening else found
                fits = piece >= 0
                own = word[at[fits]]
                arcs.append((own if opening else levels[place[at[fits]] + 1] + own, levels[place[at[fits]] + size + 1] + own, piece[fits]))
                more = (found != NO_PIECE) & (place[at] + size < lengths[word[at]])
                at, keys = at[more], keys[more]
        start, end, piece = (np.concatenate(part) for part in zip(*arcs, strict=True))
        by_end = np.argsort(end, kind="stable")
        return order, levels[lengths + 1] + ranks, levels, start[by_end], end[by_end], piece[by_end]

    def _reach(self, levels: np.ndarray, start: np.ndarray, end: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Log-probability of reaching each node, over all ways there."""
        reached = np.zeros(levels[-1])
        firsts = np.searchsorted(end, np.arange(levels[-1] + 1))
        for low, high in zip(levels[1:-1], levels[2:], strict=True):
            a, b = firsts[low], firsts[high]
            ways, begins = reached[start[a:b]] + weights[a:b], firsts[low:high] - a
            most = np.maximum.reduceat(ways, begins)
            reached[low:high] = most + np.log(np.add.reduceat(np.exp(ways - most[end[a:b] - low]), begins))
        return reached

    def __call__(self, words: list[bytes]) -> np.ndarray:
        results = np.zeros(len(words))
        for part in _parts(words):
            order, last, levels, start, end, piece = self._ways(words[part])
            results[part][order] = self._reach(levels, start, end, np.maximum(self.scores, self.least)[piece])[last]
        return results

    def expected(self, words: list[bytes], times: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How often each piece is used if every word is shared among its segmentations by their probability under ``scores``."""
        counts = np.zeros(len(scores))
        for part in _parts(words):
            order, last, levels, start, end, piece = self._ways(words[part])
            weights = np.maximum(scores, self.least)[piece]
            reached = self._reach(levels, start, end, weights)
            used, flow = np.exp(reached[start] + weights - reached[end]), np.zeros(levels[-1])
            flow[last] = times[part][order]
            bounds = np.searchsorted(end, levels)
            for a, b in zip(bounds[-2:0:-1], bounds[:1:-1], strict=True):
                used[a:b] *= flow[end[a:b]]
                np.add.at(flow, start[a:b], used[a:b])
            counts += np.bincount(piece, used, minlength=len(scores))
        return counts


def _parts(words: list[bytes]) -> list[slice]:
    """Slices of ``words`` with about ``PART_BYTES`` each."""
    parts = np.cumsum([len(word) for word in words]) // PART_BYTES
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(words)]
    return [slice(a, b) for a, b in zip(edges, edges[1:], strict=False) if a < b]


def fit_pieces(scores: dict[str, float], words: DataFrame) -> dict[str, float]:
    """Log-probabilities of the pieces: a Zipf law over the vocabulary's order, refined on all of ``words(word, times)``.

    Each round shares every word among its segmentations by their present
    probability, as often as it occurs. The driver gets one number per piece.
    """
    context = words.sparkSession.sparkContext
    ranks = {piece: rank for rank, piece in enumerate(sorted(scores, key=lambda piece: -scores[piece]))}
    start = np.array([1 / (10 + ranks[piece]) for piece in scores])
    start /= start.sum()
    speller, fitted = context.broadcast(Speller(scores)), np.log(start)
    for _ in range(PIECE_ROUNDS):
        present = context.broadcast(np.append(fitted, UNKNOWN))

        def count(batches: Iterator[pd.DataFrame], present: Broadcast = present) -> Iterator[pd.DataFrame]:
            counts = np.zeros(len(present.value))
            for batch in batches:
                counts += speller.value.expected(list(batch["word"]), batch["times"].to_numpy(dtype=np.float64), present.value)
            used = np.flatnonzero(counts[:-1])
            yield pd.DataFrame({"piece": used, "n": counts[used]})

        found = words.mapInPandas(count, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        counts = 10 * start
        counts[found["piece"].to_numpy()] += found["n"].to_numpy()
        fitted = np.log(counts / counts.sum())
    return dict(zip(scores, fitted.tolist(), strict=True))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a subword vocabulary file, without control and byte pieces."""
    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(k): model.get_score(k) for k in range(model.get_piece_size())
            if not (model.is_control(k) or model.is_byte(k) or model.is_unknown(k))}


def _word_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each distinct token of a batch, its count in training texts, and its spelling."""
    for batch in batches:
        texts = [(text or b"").lower() for text in batch["text"]]
        hashes = [np.append(word_hashes(text), END) for text in texts]
        sizes = np.array([len(x) for x in hashes])
        tokens, first, own = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        times = np.bincount(own, np.repeat(batch["training"].to_numpy(dtype=np.float64), sizes), minlength=len(tokens))
        ends = np.cumsum(sizes)
        order, words, held = np.argsort(first), [b""] * len(tokens), -1
        for k in order:
            text = int(np.searchsorted(ends, first[k], side="right"))
            if text != held:
                held, bounds = text, word_bounds(texts[text])
            place = first[k] - (ends[text] - sizes[text])
            if place < len(bounds[0]):
                words[k] = texts[text][bounds[0][place]:bounds[1][place]]
        yield pd.DataFrame({"token": signed(tokens), "times": times.astype(np.int64), "word": words})


def score_texts(documents: DataFrame, training: Column, vocabulary_path: str) -> DataFrame:
    """Log10 probability of each whole text, by a model of the rows where ``training`` holds.

    Takes ``doc_id, text`` and ignores other columns. Returns ``doc_id, n_tokens,
    n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (words alone, add-one
    smoothing) and ``score``. A null or empty text has just the end token.
    Rows that share a ``doc_id`` are scored as one document of several texts. An
    empty table gives an empty result. Without training rows every word rests on its pieces.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", F.col("text").cast("binary").alias("text"), training.alias("training"))
    counted = (documents.select("text", "training").mapInPandas(_word_rows, "token long, times long, word binary")
               .groupBy("token").agg(F.sum("times").alias("times"), F.min("word").alias("word")).checkpoint())
    pieces = fit_pieces(vocabulary(vocabulary_path), counted.where("times > 0 and length(word) > 0").select("word", "times"))
    speller = spark.sparkContext.broadcast(Speller(pieces))

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"token": batch["token"], "times": batch["times"],
                                "spelling": np.where(batch["token"] == signed(END)[0], UNKNOWN, speller.value(list(batch["word"])))})

    words = counted.mapInPandas(spell, "token long, times long, spelling double").checkpoint()
    distinct, total = words.agg(F.count_if(F.col("times") > 0), F.coalesce(F.sum("times"), F.lit(0))).first()
    unseen = DISCOUNT * distinct / total if total else 1.0
    per_token = math.log10(total + distinct + 1)
    own = F.when(F.col("times") > 0, F.ln((F.col("times") - DISCOUNT) / max(1, total)))
    spelled = F.col("spelling") + math.log(unseen)
    model = F.coalesce(F.greatest(own, spelled) + F.log1p(F.exp(-F.abs(own - spelled))), spelled) / math.log(10)
    words = words.select("token", F.when(F.col("times") > 0, 1).otherwise(0).alias("known"), (F.log10(F.col("times") + 1) - per_token).alias("base"),
                         model.alias("model"), "times")
    top = words.orderBy(F.desc("times"), "token").limit(FREQUENT_WORDS).toArrow().to_pandas().sort_values("token")
    frequent = spark.sparkContext.broadcast([top[name].to_numpy() for name in ("token", "known", "base", "model")])

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, known, base, model = frequent.value
        for batch in batches:
            totals, rare = [], []
            for text in batch["text"]:
                tokens, n = np.unique(np.append(signed(word_hashes((text or b"").lower())), signed(END)), return_counts=True)
                at = np.minimum(np.searchsorted(own, tokens), len(own) - 1)
                held = own[at] == tokens
                at, times = at[held], n[held]
                totals.append((n.sum(), times @ known[at], times @ base[at], times @ model[at]))
                rare.append((tokens[~held], n[~held]))
            yield pd.DataFrame(totals, columns=["n_tokens", "n_known", "base_score", "score"]).assign(doc_id=batch["doc_id"], token=batch["doc_id"], n=0)
            yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(t) for t, _ in rare]), "token": np.concatenate([t for t, _ in rare]),
                                "n": np.concatenate([n for _, n in rare]), "n_tokens": 0, "n_known": 0, "base_score": 0.0, "score": 0.0})

    scored = documents.select("doc_id", "text").mapInPandas(
        rows, "doc_id long, token long, n long, n_tokens long, n_known long, base_score double, score double")
    # Rows of totals carry n = 0, so whatever their token meets adds nothing to them.
    n, names = F.col("n"), ["n_tokens", "n_known", "base_score", "score"]
    joined = scored.join(words, "token", "left").select(
        "doc_id", "n_tokens", *((F.col(name) + n * F.coalesce(F.col(column), F.lit(0))).alias(name)
                                for name, column in zip(names[1:], ("known", "base", "model"), strict=True)))
    return joined.groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in names)).select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def score_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a seventh, by a checksum of ``doc_id``, is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out, path)
    return scored.withColumn("held_out", held_out)
