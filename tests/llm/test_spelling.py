"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from wattline.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def variants(counts: dict[str, int]) -> set[tuple]:
    form = {}
    found = {word: [other for other in counts if near(word, other)] for word in counts}
    for word, others in found.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(found[word]), counts.get(form[word])))
    return rows


def edited(word: str, draw: random.Random) -> str:
    at, letter = draw.randrange(len(word) + 1), draw.choice("abé")
    return draw.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:]])


def test_variants_match_all_pairs(spark):
    draw = random.Random(1)
    words = ["aaaaaaa", "aabbaabb", "ÿépicerie", "generation", "x" * 400, "x" * 401, "x" * 399 + "y", "x" * 200 + "z" + "x" * 199]
    for _ in range(350):
        words.append(edited(draw.choice(words[-40:] + words[:8]), draw))
    counts = {word: int(10 ** draw.uniform(0.3, 4)) for word in words}
    assert max(sum(near(a, b) for b in counts) for a in counts) > 8
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5))
    assert {tuple(row) for row in got.collect()} == variants(counts)


def test_forms_are_followed_to_the_last(spark):
    counts = {"abcdefg": 10 ** 5, "abcdefgh": 10 ** 4, "abcdefghi": 10 ** 3, "abcdefghij": 100, "abcdefghijk": 10, "abcdefghijkl": 1}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {row.root for row in got} == {"abcdefg"}
    assert {tuple(row) for row in got} == variants(counts)


def test_words_are_counted(texts, monkeypatch):
    rows = [None, "", "Straßen STRASSEN straßen", "ÀÉÎÕÜÿÿ àéîõüÿÿ", "short words only", "ABCDEFG-abcdefg_AbCdEfG1abcdefgh", "ŁABCDEFGŁ", "p" * 5000, "P" * 5000]
    want = Counter(run.translate(spelling.LOWER) for text in rows for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(run) >= 7)
    assert {row.word: row.n for row in spelling.count_words(texts(rows), least_count=1).collect()} == want
    assert {row.word: row.n for row in spelling.count_words(texts(rows)).collect()} == {word: n for word, n in want.items() if n > 1}


def test_empty_table(texts):
    assert spelling.spelling_variants(spelling.count_words(texts([]))).collect() == []
