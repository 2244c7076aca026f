"""Packing of tokenised documents into training sequences of equal length.

Every document becomes its token ids and an end id. Whole sequences are cut off
its front; the rests are packed by first-fit decreasing. The packing runs on its
own in each of many groups, into which documents fall at random, so no group
grows with the corpus and all groups have the same mix of lengths.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from wattline.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_ID = 1
#: Documents that are packed together, on average.
GROUP_DOCUMENTS = 4096

#: How the byte-pair vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class RoomTree:
    """Tournament tree over the free room of bins; its root holds the largest room."""

    def __init__(self, bins: int, room: int) -> None:
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.tree = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put ``size`` into the first bin with enough room; return the bin's number."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.tree[node] < size:
                node += 1
        self.tree[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            self.tree[node] = max(self.tree[2 * node], self.tree[2 * node + 1])
        return found


def first_fit_decreasing(sizes: list[int], room: int) -> list[tuple[int, int]]:
    """For each size, the bin it goes to and its offset there. No size exceeds ``room``."""
    tree, used, places = RoomTree(len(sizes), room), [0] * len(sizes), [(0, 0)] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        found = tree.place(sizes[k])
        places[k] = (found, used[found])
        used[found] += sizes[k]
    return places


@lru_cache(maxsize=2)
def _encoding(path: str) -> Encoding:
    """The byte-pair encoding of a file with a base64 token and its rank on each line.

    A file of the same name that ends in ``.json`` describes the tokens added to it, such as ``<|endoftext|>``.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as described:
        added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    return Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def pack(documents: DataFrame, ranks_path: str, length: int = SEQUENCE_LENGTH,
         group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``length`` tokens.

    Takes ``doc_id, text`` and ignores other columns. ``ranks_path`` is a file of byte-pair ranks,
    readable on every executor, as is the description of its added tokens beside it; where a text holds one of those, it is that token. Returns one row per piece: ``doc_id``, ``start``
    (tokens of the document before it), ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (of its document, with the end id), ``sequence_id`` and
    ``offset`` (tokens before it there, without gaps). Each token is in exactly
    one piece. A null or empty text is the end id alone; repeated rows are packed
    each time. An empty table gives an empty result. A task holds the unfinished
    rests of one group, at most ``length`` tokens for each of its documents.
    """

    def pack_group(group: int, rests: list[tuple], filled: int) -> pd.DataFrame:
        places = first_fit_decreasing([len(ids) for _, _, ids, _ in rests], length)
        return pd.DataFrame([(doc, start, ids.tobytes(), total, (group << 32) + filled + place, offset)
                             for (doc, start, ids, total), (place, offset) in zip(rests, places, strict=True)],
                            columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks_path)
        group, rests, filled = None, [], 0
        for batch in batches:
            whole = []
            for doc, own, text in zip(batch["doc_id"], batch["group"], batch["text"], strict=True):
                if own != group:
                    if rests:
                        yield pack_group(group, rests, filled)
                    group, rests, filled = own, [], 0
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), END_ID], dtype="<u4")
                cut = len(ids) // length * length
                for start in range(0, cut, length):
                    whole.append((doc, start, ids[start:start + length].tobytes(), len(ids), (group << 32) + filled, 0))
                    filled += 1
                if cut < len(ids):
                    rests.append((doc, cut, ids[cut:].copy(), len(ids)))
            yield pd.DataFrame(whole, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
        if rests:
            yield pack_group(group, rests, filled)

    groups = max(1, round(documents.count() / group_documents))
    # The order is fixed even among repeated ids, so that a task that runs again packs alike.
    return (documents.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"))
            .repartition("group").sortWithinPartitions("group", "doc_id", F.xxhash64("text"))
            .mapInPandas(run, PIECE_SCHEMA))


def byte_pair_file() -> str:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read_table(spark, folder, "documents"), byte_pair_file())
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
