"""Byte-pair encoding of whole corpora, and its inverse.

The merges of the vocabulary are replayed over many words at once. A task
numbers the distinct words of its documents and lays them end to end. An index
from each pair of neighbouring tokens to its places then gives every merge, in
rank order, exactly the places it applies to; only the pairs beside a merged
one are looked up anew. A word is merged once per task however often it
occurs, and no document is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.packing import SPLIT_PATTERN
from wattline.llm.slices import SLICE_ROWS, row_slices
from wattline.sources.tables import read_table

#: A task forgets its words when it knows this many and starts to number them anew.
KNOWN_WORDS = 1 << 19
#: Bytes of words that one replay covers; a longer word has a replay of its own.
REPLAYED_BYTES = 1 << 20
NEVER = np.iinfo(np.int32).max


class Ranks:
    """The tokens of a vocabulary by rank, and the ranks that pairs of tokens merge into."""

    def __init__(self, tokens: dict[bytes, int]) -> None:
        self.rank = tokens
        self.token = {rank: token for token, rank in tokens.items()}
        self.byte = np.array([tokens[bytes([value])] for value in range(256)], dtype=np.int32)
        pairs = sorted((tokens[token[:cut]] << 32 | tokens[token[cut:]], rank) for token, rank in tokens.items()
                       for cut in range(1, len(token)) if token[:cut] in tokens and token[cut:] in tokens)
        self._pairs, self._merged = np.array([*pairs, (np.iinfo(np.int64).max, NEVER)], dtype=np.int64).T.copy()
        self.sizes = np.zeros(max(self.token) + 1, dtype=np.int64)
        self.sizes[list(self.token)] = [len(token) for token in self.token.values()]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(self.token[rank] for rank in sorted(self.token)), dtype=np.uint8)

    @classmethod
    def read(cls, path: str) -> Ranks:
        """Read a file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that neighbours make together, ``NEVER`` where they make none."""
        wanted = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self._pairs, wanted)
        return np.where(self._pairs[found] == wanted, self._merged[found], NEVER)


@lru_cache(maxsize=2)
def _read_ranks(path: str) -> Ranks:
    return Ranks.read(path)


def merge_alone(word: bytes, ranks: Ranks) -> list[int]:
    """The token ids of one word, by its lowest pair each time."""
    parts = [word[k:k + 1] for k in range(len(word))]
    while len(parts) > 1:
        rank, at = min((ranks.rank.get(parts[k] + parts[k + 1], NEVER), k) for k in range(len(parts) - 1))
        if rank == NEVER:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks.rank[part] for part in parts]


def _every_other(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of equal pairs that overlap, the first, third and so on of each run."""
    fresh = np.append(True, after[places[:-1]] != places[1:])
    if fresh.all():
        return places
    number = np.arange(len(places))
    return places[(number - np.maximum.accumulate(np.where(fresh, number, 0))) % 2 == 0]


def replay_merges(words: list[bytes], ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words end to end and the number of each word's, by one replay of all merges.

    The index is kept for one range of ranks at a time. Most pairs that a merge creates belong to a later range, so
    they are found when that range is indexed.
    """
    sizes = np.array([len(word) for word in words], dtype=np.int64)
    end = int(sizes.sum())  # stands for "no neighbour"
    token = np.append(ranks.byte[np.frombuffer(b"".join(words), dtype=np.uint8)], -1).astype(np.int32)
    after, before = np.arange(1, end + 2, dtype=np.int32), np.arange(-1, end, dtype=np.int32)
    word_ends = np.cumsum(sizes)
    starts = (word_ends - sizes)[sizes > 0]
    after[word_ends - 1] = after[end] = before[starts] = end
    pair = ranks.merged(token, token[after]).astype(np.int32)
    alive = np.ones(end, dtype=bool)
    for word, stop in zip(words, word_ends.tolist(), strict=True):
        if word in ranks.rank:  # a word that is a token is complete
            start = stop - len(word)
            token[start], pair[start:stop], alive[start + 1:stop] = ranks.rank[word], NEVER, False
    out_of_order = []  # places where a merge made a pair of lower rank, which no trained vocabulary does

    low = int(pair.min())
    while low < NEVER:
        high = low + low // 10 + 16
        held = np.flatnonzero(pair < high)
        held = held[np.argsort(pair[held], kind="stable")]
        at = np.flatnonzero(np.diff(pair[held], prepend=-1))
        places = {int(pair[group[0]]): [group] for group in np.split(held, at[1:])}
        ahead = list(places)
        while ahead:
            rank = heapq.heappop(ahead)
            found = places.pop(rank)
            waiting = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            waiting = waiting[pair[waiting] == rank]  # a neighbour of the others was merged since
            if not len(waiting):
                continue
            waiting = _every_other(waiting, after)
            gone = after[waiting]
            following = after[gone]
            token[waiting], pair[gone], alive[gone] = rank, NEVER, False
            after[waiting], before[following] = following, waiting
            touched = np.concatenate([waiting, before[waiting]])
            new = pair[touched] = ranks.merged(token[touched], token[after[touched]])
            pair[end], after[end] = NEVER, end
            soon = np.flatnonzero(new < high)
            for place, other in zip(touched[soon].tolist(), new[soon].tolist(), strict=True):
                if place == end:
                    continue
                if other < rank:
                    out_of_order.append(place)
                if other not in places:
                    places[other] = []
                    heapq.heappush(ahead, other)
                places[other].append(np.array([place]))
        low = int(pair.min())

    sizes[sizes > 0] = np.add.reduceat(alive, starts, dtype=np.int64) if end else []
    ids = token[:end][alive].astype("<u4")
    if out_of_order:
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        for word in np.unique(np.searchsorted(word_ends, out_of_order, side="right")):
            parts[word] = np.array(merge_alone(words[word], ranks), dtype="<u4")
        ids, sizes = np.concatenate(parts), np.array([len(part) for part in parts])
    return ids, sizes


class _Numbers(dict):
    """Numbers words in the order in which they first turn up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``size`` of them, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def encode_words(words: list[str], ranks: Ranks) -> list[tuple[np.ndarray, np.ndarray]]:
    """Token ids of all words end to end, and how many each has, in as many parts as there are replays."""
    parts, held, size = [], [], 0
    for word in map(str.encode, words):
        if held and size + len(word) > REPLAYED_BYTES:
            parts.append(replay_merges(held, ranks))
            held, size = [], 0
        held.append(word)
        size += len(word)
    return [*parts, replay_merges(held, ranks)] if held else parts


def encode(documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text by the byte-pair ranks of ``ranks_path``, a file that every executor can read.

    Takes ``doc_id, text`` and ignores other columns. Returns one row per input
    row: ``doc_id`` and ``ids``, the token ids as little-endian unsigned 32-bit
    integers. Each match of ``pattern`` is encoded separately; a match that is a token is that token. Text
    that looks like a special token is ordinary text. A null or empty text has no ids; repeated rows are each
    encoded. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, words = _read_ranks(ranks_path), regex.compile(pattern)
        numbers, flat, sizes = _Numbers(), np.empty(0, dtype="<u4"), np.empty(0, dtype=np.int64)
        for batch in batches:
            if len(numbers) > KNOWN_WORDS:
                numbers, flat, sizes = _Numbers(), flat[:0], sizes[:0]
            texts = [np.fromiter(map(numbers.__getitem__, words.findall(text.as_py() or "")), dtype=np.int32) for text in batch["text"]]
            new = encode_words(list(islice(numbers, len(sizes), None)), ranks)
            flat, sizes = (np.concatenate([known, *more]) for known, more in zip((flat, sizes), zip(*new), strict=True)) if new else (flat, sizes)
            starts = np.cumsum(sizes) - sizes
            for at in range(0, batch.num_rows, SLICE_ROWS):
                ids = [flat[_ranges(starts[text], sizes[text])].tobytes() for text in texts[at:at + SLICE_ROWS]]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, SLICE_ROWS), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``text``, the UTF-8 bytes that ``ids`` stand for, to rows as :func:`encode` returns them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _read_ranks(ranks_path)
        for rows in row_slices(batches):
            texts = []
            for ids in rows["ids"]:
                own = np.frombuffer(ids.as_buffer(), dtype="<u4")
                texts.append(ranks.bytes[_ranges(ranks.starts[own], ranks.sizes[own])].tobytes())
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], [*rows.schema.names, "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(run, f"doc_id {kind}, ids binary, text binary")


def multilingual_ranks() -> str:
    """The multilingual byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_and_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of tokens and digests of its ids and of the text they decode to."""
    decoded = decode(encode(read_table(spark, folder, "documents"), multilingual_ranks()), multilingual_ranks())
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
