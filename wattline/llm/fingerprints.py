"""I-Match fingerprints that still agree in part after an edit.

A fingerprint looks only at terms whose inverse document frequency lies in a
middle band. Such terms, distinct and sorted, are hashed once for each of many
randomised subsets of the lexicon. Small subsets hold few terms of a text, so an
edit leaves many of them unchanged, and the share of equal hashes says how much
two texts have in common. Subsets come in tiers, of the whole lexicon, an eighth,
a sixty-fourth and so on while a text has terms there, so that texts of any length
have subsets with few terms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.words import mixed, word_hashes
from wattline.sources.tables import read_table

BUCKETS = 1 << 20
SUBSETS = 64
#: As many as the bits of a hash allow, far more than any text fills.
MOST_TIERS = 19
#: Terms in more than this share of all texts are too common to tell texts apart.
COMMON = 0.1
#: A tier is precise enough when at most so many of its subsets have terms.
CROWDED = 48


def in_band(documents: DataFrame) -> np.ndarray:
    """Which hashed terms occur in two texts at least and in a share ``COMMON`` of all at most.

    Frequencies cover every text. The table has 2 ** 20 cells at any corpus size.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, texts = np.zeros(BUCKETS + 1, dtype=np.int64), 0
        for batch in batches:
            texts += len(batch)
            for text in batch["text"]:
                found[np.unique(word_hashes((text or b"").lower()) % np.uint64(BUCKETS)).astype(np.int64)] += 1
        found[BUCKETS] = texts
        seen = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": seen, "texts": found[seen]})

    rows = (documents.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket int, texts long")
            .groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow())
    texts = np.zeros(BUCKETS + 1, dtype=np.int64)
    texts[rows["bucket"].to_numpy()] = rows["texts"].to_numpy()
    return (texts[:BUCKETS] >= 2) & (texts[:BUCKETS] <= max(2, COMMON * texts[BUCKETS]))


def fingerprint(text: bytes, band: np.ndarray) -> bytes:
    """One byte per subset, 0 for a subset without terms, for each tier up to the last with terms.

    A text without terms in the band uses all its terms.
    """
    terms = np.unique(word_hashes(text.lower()))
    kept = terms[band[(terms % np.uint64(BUCKETS)).astype(np.int64)]]
    terms = kept if len(kept) else terms
    draw = mixed(terms ^ np.uint64(0x2545F4914F6CDD1D))
    tiers: list[np.ndarray] = []
    while len(terms) or not tiers:
        tiers.append(np.zeros(SUBSETS, dtype=np.uint64))
        np.add.at(tiers[-1], (draw >> np.uint64(58)).astype(np.int64), terms | np.uint64(1))
        sparser = (draw & np.uint64(8 ** len(tiers) - 1)) == 0 if len(tiers) < MOST_TIERS else np.zeros(len(terms), dtype=bool)
        terms, draw = terms[sparser], draw[sparser]
    cells = np.array(tiers)
    hashes = mixed(cells) % np.uint64(255) + np.uint64(1)
    return np.where(cells == 0, np.uint64(0), hashes).astype(np.uint8).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Share of equal hashes among subsets with terms, in the first tier that isn't crowded; 1 if neither has any."""
    size = max(len(one), len(other))
    a, b = (np.frombuffer(x.ljust(size, b"\0"), dtype=np.uint8).reshape(-1, SUBSETS) for x in (one, other))
    used = (a > 0) | (b > 0)
    if one == other:
        return 1.0
    tier = next((k for k in range(len(used)) if used[k].sum() <= CROWDED), len(used) - 1)
    return float(((a[tier] == b[tier]) & used[tier]).sum() / max(1, used[tier].sum()))


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint each text, and compare it with an edited copy and with the next text.

    Texts follow each other by descending ``doc_id``, and the first follows the
    last. The edit replaces the last half of the code points by as many from the
    start of the next text, or all it has. Takes ``doc_id, text`` and ignores
    other columns; a null text is empty. Repeated ids are neighbours, in order of
    their texts. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint`` (hexadecimal), ``near_edited`` and ``near_next``. An
    empty table gives an empty result. Rows are range-partitioned once; the last
    row of each partition is matched with the next partition's first row.
    """
    spark = documents.sparkSession
    band = spark.sparkContext.broadcast(in_band(documents))
    # Digests stay bytes until the end: as text they would take twice the space in the checkpoint.
    result = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
              "near_edited double, near_next double")

    def compared(doc_id: int, text: str, own: bytes, after: str, after_own: bytes) -> tuple:
        half = len(text) // 2
        edited = (text[:len(text) - half] + after[:half]).encode()
        changed = fingerprint(edited, band.value)
        return (doc_id, len(text), hashlib.sha256(edited).digest(), own, changed,
                likeness(own, changed), likeness(own, after_own))

    columns = [field.split()[0] for field in result.split(", ")]

    def edge(part: int, side: int, doc_id: int, text: str) -> tuple:
        """The first (side 0) or last (side 1) text of a partition, to be matched with its neighbour later."""
        return doc_id, 0, b"", b"", b"", 0.0, 0.0, part, side, text

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, part = None, TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                own = fingerprint(text.encode(), band.value)
                rows.append((*compared(*last, text, own), -1, -1, "") if last else edge(part, 0, doc_id, text))
                last = doc_id, text, own
            yield pd.DataFrame(rows, columns=[*columns, "part", "edge", "text"])
        if last:
            yield pd.DataFrame([edge(part, 1, last[0], last[1])], columns=[*columns, "part", "edge", "text"])

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([compared(doc_id, text, fingerprint(text.encode(), band.value), after, fingerprint(after.encode(), band.value))
                                for doc_id, text, after in zip(batch["doc_id"], batch["text"], batch["after"], strict=True)], columns=columns)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("doc_id"), F.asc("text")]
    done = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .repartitionByRange(parts, F.desc("doc_id")).sortWithinPartitions(*order)
            .mapInPandas(within, f"{result}, part int, edge int, text string").checkpoint())
    edges = done.where("edge >= 0").select("part", "edge", "doc_id", "text")
    # Two rows per partition, whatever the number of documents.
    follow = Window.orderBy("part", "edge")
    start = edges.orderBy("part", "edge").limit(1).select(F.col("text").alias("start"))
    met = (edges.withColumn("after", F.lead("text").over(follow)).where("edge = 1").join(F.broadcast(start))
           .select("doc_id", "text", F.coalesce("after", "start").alias("after")))
    digests = ("edited_sha256", "fingerprint", "edited_fingerprint")
    return (done.where("edge < 0").select(columns).union(met.mapInPandas(across, result))
            .withColumns({name: F.lower(F.hex(name)) for name in digests}))


def compare_with_next_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, and how they hold under an edit."""
    return compare_with_next(read_table(spark, folder, "documents"))
