"""The filter audit against plain Python and reference SQL."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from oracle import compare, duck_connection

from wattline.llm import audit

LONG = " ".join(f"word{k}" for k in range(60))
ROWS = [None, "", "", "\n \t", LONG, LONG, LONG + " ", LONG + " #", LONG.upper(), "a b " * 40, "a b " * 40, "A B & " * 40, "é ü 漢字", LONG + " $x", LONG]


def fails(rows: list[tuple]) -> list[str]:
    """Letters of the filters that each ``(id, text)`` fails."""
    found = []
    for own, text in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        tests = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search("[#$%&*|]", text)), own is not None and any(other is not None and other < own and (also or "") == text for other, also in rows)]
        found.append("".join(letter for letter, test in zip("ABCDE", tests, strict=True) if test))
    return found


def test_failed_filters(texts):
    got = {row.doc_id: row.fails for row in audit.failed_filters(texts(ROWS)).collect()}
    assert [got[k] for k in range(len(ROWS))] == fails(list(enumerate(ROWS)))


def test_repeated_and_missing_ids(spark):
    rows = [(3, "x", "s"), (3, "x", "s"), (5, "x", None), (None, "x", "s"), (None, "y", "s"), (None, "y", "s"), (4, "z", "s"), (4, "x", "s")]
    got = audit.failed_filters(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(row.fails for row in got) == sorted(fails([row[:2] for row in rows]))


def test_every_order_against_running_the_filters(spark):
    documents = [("p", found, k % 2 == 0, k % 3 == 0) for k, found in enumerate(["", "A", "AB", "ABC", "B", "C", "AC", "ABC", "", "C"])] + [("q", "", True, True)]
    want, fell = {}, defaultdict(int)
    for part in "pq":
        for order in map("".join, permutations("ABC")):
            left = [row for row in documents if row[0] == part]
            for step, letter in enumerate(order, 1):
                failing = [row for row in documents if row[0] == part and letter in row[1]]
                gone = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                fell[part, letter] += len(gone)
                want[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(row[1] == letter for row in failing),
                                           sum(row[2] for row in gone), sum(row[3] for row in gone)]
    got = audit.audit_orders(spark.createDataFrame(documents, "part string, fails string, good boolean, toxic boolean"), "ABC").collect()
    assert {tuple(row[:3]): [*row[3:]] for row in got} == {key: [*row, fell[key[0], key[1][key[2] - 1]]] for key, row in want.items()}


def test_against_reference_sql(spark, folder):
    only_job, only_sql = compare(audit.audit_filters_job(spark, folder), duck_connection(folder), audit.FILTER_AUDIT_SQL)
    assert not only_job and not only_sql


def test_empty_table(texts):
    assert audit.audit_orders(audit.failed_filters(texts([])).selectExpr("source part", "fails", "true good", "true toxic"), "ABCDE").collect() == []
