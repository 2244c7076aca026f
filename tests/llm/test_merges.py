"""Byte-pair encoding against the tokenizer library, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tiktoken import Encoding

from wattline.llm import merges
from wattline.llm.packing import SPLIT_PATTERN

ODD = [None, "", " ", "\n\n  \t x", "a" * 5000, "ab" * 3000, "  lead", "trail  ", "<|endoftext|>", "don't we'll I'M", "é ü漢字漢字 ٣٤ ½", "\x1c\x85\u200b\ufeff", "🙂🙂 👩\u200d👩\u200d👧",
       "Donaudampfschifffahrtsgesellschaft " * 30, "https://example.org/a_b?c=%20d#e", "x\u0301\u0302", "\x00\x01"]


def library_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    encoding = Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=merges.Ranks.read(path).rank, special_tokens={})
    return [encoding.encode_ordinary(text or "") for text in texts]


def made_up(seed: int) -> str:
    draw = random.Random(seed)
    letters = "aaabcdefghijklmnoprstuvwxyzäöüßéñçабвгдежзи漢字   .,'-\n0123456789_"
    return "".join(draw.choice(letters) for _ in range(draw.randrange(800)))


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    rows = [*ODD, *map(made_up, range(60)), *ODD[:5]]
    path = merges.multilingual_ranks()
    got = {row.doc_id: row for row in merges.decode(merges.encode(texts(rows), path), path).collect()}
    assert [np.frombuffer(got[k].ids, dtype="<u4").tolist() for k in range(len(rows))] == library_ids(path, rows)
    assert [bytes(got[k].text) for k in range(len(rows))] == [(text or "").encode() for text in rows]


def test_words_are_numbered_anew_when_too_many_are_known(spark, texts, monkeypatch):
    monkeypatch.setattr(merges, "KNOWN_WORDS", 10)
    rows = [made_up(k) for k in range(30)]
    batches = [batch for k in range(0, 30, 3) for batch in texts(rows[k:k + 3]).toArrow().to_batches()]
    run = {}

    class Table:
        schema = texts([]).schema

        def select(self, *_):
            return self

        def mapInArrow(self, function, _):
            run["rows"] = [ids for batch in function(iter(batches)) for ids in batch["ids"].to_pylist()]

    merges.encode(Table(), merges.multilingual_ranks())
    order = [text for batch in batches for text in batch["text"].to_pylist()]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in run["rows"]] == library_ids(merges.multilingual_ranks(), order)


def test_a_merge_that_gives_a_lower_rank_makes_way_for_it():
    singles = {bytes([value]): value + 10 for value in range(256)}
    ranks = {**singles, b"ab": 300, b"abc": 5, b"bc": 400, b"abab": 301, b"cc": 302, b"xyz": 500}
    encoding = Encoding("low", pat_str=r"[^ ]+| ", mergeable_ranks=ranks, special_tokens={})
    words = ["abcab", "abababc", "xyz", "bcabcc", "ababcabcbc", "cabcabab", "abab"]
    ids, sizes = merges.replay_merges([word.encode() for word in words], merges.Ranks(ranks))
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [encoding.encode_ordinary(word) for word in words]


def test_many_replays_give_what_one_gives(monkeypatch):
    ranks = merges.Ranks.read(merges.multilingual_ranks())
    words = [word for seed in range(40) for word in made_up(seed).split()]
    whole = merges.encode_words(words, ranks)
    monkeypatch.setattr(merges, "REPLAYED_BYTES", 7)
    parts = merges.encode_words(words, ranks)
    assert len(whole) == 1 and len(parts) > 100
    assert all((np.concatenate(own) == whole[0][k]).all() for k, own in enumerate(zip(*parts, strict=True)))


def test_empty_table(texts):
    assert merges.encode(texts([]), merges.multilingual_ranks()).collect() == []


@pytest.mark.parametrize("words", [[], [b""], [b"", b"a", b""]])
def test_words_without_pairs(words):
    ids, sizes = merges.replay_merges(words, merges.Ranks.read(merges.multilingual_ranks()))
    assert len(ids) == sum(sizes) and sizes.tolist() == [len(word) for word in words]
