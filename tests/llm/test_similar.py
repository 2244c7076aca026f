"""Classes of near copies in crowds that take several rounds of grouping, against all pairs."""

from __future__ import annotations

import random

import pytest

from wattline.llm import similar


def edited(words: list[str], draw: random.Random, edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10 ** 6)}"
    return " ".join(words)


def classes(texts: list[str]) -> list[int]:
    """Smallest position that each text reaches by links, from every pair."""
    sets = [{tuple(words[k:k + 5]) for k in range(len(words) - 4)} for words in map(str.split, texts)]
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if 100 * len(x & y) >= 80 * len(x | y)]
    lowest, before = list(range(len(texts))), None
    while lowest != before:
        before = list(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


@pytest.mark.parametrize("crowded", [similar.CROWDED, 0])
def test_crowds_of_near_copies_match_all_pairs(texts, monkeypatch, crowded):
    monkeypatch.setattr(similar, "CROWDED", crowded)
    draw, rows = random.Random(11), []
    for crowd in range(4):
        base = [f"w{crowd}x{draw.randrange(400)}" for _ in range(200)]
        rows += [edited(base, draw, draw.randrange(9)) for _ in range(45)]
        # A chain: each text is close to the next one only.
        for _ in range(12):
            base = edited(base, draw, 4).split()
            rows.append(" ".join(base))
    draw.shuffle(rows)
    want = classes(rows)
    assert 4 < len(set(want)) < len(rows) / 2
    got = {row.doc_id: row.component_id for row in similar.similar_documents(texts(rows)).collect()}
    assert got == dict(enumerate(want))
