"""Corpus operators on small made-up texts, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random


import numpy as np
import pytest
from tokenizers import Tokenizer

from wattline.llm import fingerprints, likelihood, lines, mixing, packing, quality, repeats, rules, similar, toxicity
from wattline.llm.words import window_hashes, word_hashes

ODD = [None, "", " \n\t ", "one", "one", "é ü 漢字  x", "a b c d", "A B C D", "w " * 3000]


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice("sun moon river stone light road tree wind rain house".split()) + str(draw.randrange(50)) for _ in range(n)]


def test_window_hashes_are_equal_for_equal_windows_only():
    words = prose(1, 400) + prose(1, 60)
    hashes = window_hashes(word_hashes(" ".join(words).encode()), 3)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    assert len(hashes) == len(windows) and len(set(hashes.tolist())) == len(set(windows))


def test_similar_documents_match_all_pairs(texts):
    base = prose(2, 120)
    rows = [*ODD, " ".join(base), " ".join(base), *(" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 100, 9)),
            " ".join(base[:100]), " ".join(base[20:]), " ".join(prose(3, 80))]
    sets = []
    for text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in similar.similar_documents(texts(rows)).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in range(len(rows))}


def test_repeated_passages_are_cut(texts):
    shared = prose(4, 70)
    rows = [*ODD, " ".join(prose(5, 30) + shared + prose(6, 30)), " ".join(prose(7, 9) + shared), " ".join(shared[:49]), "\n".join(shared[5:])]
    first, want = {}, {}
    for k, text in enumerate(rows):
        words = (text or "").encode().split()
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at:at + 50]), k)
        gone = {w for at in range(len(words) - 49) if first[tuple(words[at:at + 50])] < k for w in range(at, at + 50)}
        want[k] = b" ".join(w for at, w in enumerate(words) if at not in gone)
    got = {row.doc_id: bytes(row.kept) for row in repeats.remove_repeats(texts(rows)).collect()}
    assert got == want


def test_packed_pieces_rebuild_every_document(texts):
    end = "<|endoftext|>"
    rows = [*ODD, *(" ".join(prose(k, 300 * k)) for k in range(12)), end, f"a{end}b", f"{end}{end} x {end}", f" {end} \n{end[:-1]}"]
    tokenizer = Tokenizer.from_file(packing.byte_pair_file().replace(".tiktoken", ".json"))
    pieces = sorted(packing.pack(texts(rows), packing.byte_pair_file(), group_documents=8).collect(), key=lambda p: (p.doc_id, p.start))
    for k, text in enumerate(rows):
        own = b"".join(bytes(p.ids) for p in pieces if p.doc_id == k)
        assert np.frombuffer(own, dtype="<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert filled.get(p.sequence_id, 0) == p.offset
        filled[p.sequence_id] = p.offset + len(p.ids) // 4
    assert max(filled.values()) <= 2048


def test_first_fit_decreasing():
    assert packing.first_fit_decreasing([3, 7, 5, 5], 10) == [(0, 7), (0, 0), (1, 0), (1, 5)]


def test_fingerprints_follow_the_edit(texts):
    rows = [*ODD, *(" ".join(prose(k, 150)) for k in range(30, 36))]
    got = {row.doc_id: row for row in fingerprints.compare_with_next(texts(rows)).collect()}
    for k, text in enumerate(rows):
        text, after = text or "", rows[k - 1] or ""
        half = len(text) // 2
        assert got[k].edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
        assert got[k].n_chars == len(text) and 0 <= got[k].near_next <= 1
    assert got[3].fingerprint == got[4].fingerprint


def test_digests_take_no_more_space_than_their_bytes(texts, monkeypatch):
    rows = texts(["one two three", "two three four", None])
    frame, saved = type(rows), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *eager: saved.append(dict(self.dtypes)) or checkpoint(self, *eager))
    got = fingerprints.compare_with_next(rows)
    for name in ("edited_sha256", "fingerprint", "edited_fingerprint"):
        assert dict(got.dtypes)[name] == "string" and [kinds[name] for kinds in saved] == ["binary"]
    assert {len(row.edited_sha256) for row in got.collect()} == {64}


def test_fingerprints_of_very_long_texts_follow_the_edit():
    band = np.ones(fingerprints.BUCKETS, dtype=bool)
    words = [f"w{k}" for k in range(450_000)]
    own, edited, other = (fingerprints.fingerprint(" ".join(part).encode(), band) for part in (
        words[:200_000], words[:190_000] + words[200_000:210_000], words[220_000:420_000]))
    assert fingerprints.likeness(own, edited) > 0.6 and fingerprints.likeness(own, other) < 0.1


def test_likelihood_sums_all_segmentations():
    pieces = {"▁": np.log(0.1), "▁a": np.log(0.2), "a": np.log(0.3), "b": np.log(0.1), "ab": np.log(0.05)}
    got = np.exp(likelihood.Speller(pieces)([b"ab", b"a"]))
    assert np.allclose(got, [0.2 * 0.1 + 0.1 * 0.3 * 0.1 + 0.1 * 0.05, 0.2 + 0.1 * 0.3])


def test_pieces_are_weighted_by_all_words(spark):
    scores = {"▁": -1.0, "▁a": -2.0, "a": -3.0, "b": -4.0, "ab": -5.0, "▁ab": -6.0, "ba": -7.0}
    words = {"ab": 500, "ba": 3, "abba": 40, "b": 7, "ab" * 50: 2}
    start = np.array([1 / (10 + k) for k in range(len(scores))])
    start /= start.sum()
    weights = dict(zip(scores, start, strict=True))
    for _ in range(likelihood.PIECE_ROUNDS):
        counts = dict(zip(scores, 10 * start, strict=True))
        for word, times in words.items():
            text = "▁" + word
            ahead, behind = [1.0] + [0.0] * len(text), [0.0] * len(text) + [1.0]
            fits = [(a, b) for b in range(1, len(text) + 1) for a in range(b) if text[a:b] in scores]
            for a, b in fits:
                ahead[b] += ahead[a] * weights[text[a:b]]
            for a, b in sorted(fits, reverse=True):
                behind[a] += behind[b] * weights[text[a:b]]
            for a, b in fits:
                counts[text[a:b]] += times * ahead[a] * weights[text[a:b]] * behind[b] / ahead[-1]
        weights = {piece: count / sum(counts.values()) for piece, count in counts.items()}
    table = spark.createDataFrame([(word.encode(), times) for word, times in words.items()], "word binary, times long").repartition(3)
    got = likelihood.fit_pieces(scores, table)
    assert got.keys() == scores.keys() and np.allclose([np.exp(got[piece]) for piece in scores], [weights[piece] for piece in scores], atol=1e-6)


def test_long_pieces_are_used():
    pieces = likelihood.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert {"▁international", "▁performance"} <= pieces.keys()


def test_likelihood_of_odd_texts(texts):
    from pyspark.sql import functions as F
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {row.doc_id: row for row in likelihood.score_texts(texts([*ODD, " ".join(prose(1, 200))]), F.col("doc_id") != 3, path).collect()}
    assert len(got) == len(ODD) + 1 and got[0].n_tokens == 1 and all(row.score < 0 for row in got.values())


def test_long_unseen_words_keep_their_own_likelihood(texts):
    from pyspark.sql import functions as F
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [" ".join(prose(1, 200)), "\u1200" * 100, "\u1200" * 200]
    got = {row.doc_id: row.score for row in likelihood.score_texts(texts(rows), F.col("doc_id") == 0, path).collect()}
    assert got[2] < 1.9 * got[1] < -1000


def test_mix_meets_targets(texts):
    rows = [*ODD, *(" ".join(prose(k, 10 + 7 * k)) for k in range(60))]
    got = mixing.mix(texts(rows)).toPandas()
    assert (got["size"] == [len((rows[k] or "").encode().split()) for k in got["doc_id"]]).all()
    assert (got["taken"] <= 2 * got["size"]).all()
    by_source = got.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source["taken"] - by_source["target"]) <= 1).all()
    assert abs(by_source["target"].sum() - 1.5 * got["size"].sum()) < 1e-6


def test_repeated_line_chunks_are_cut(texts):
    shared = [f"shared line {k} of a notice" for k in range(12)]
    rows = [*ODD, "\n".join(["first", *shared, "end"]), "\n".join(["other", "start", *shared]), "\n".join(shared), "shared line 3 of a notice"]
    got = {row.doc_id: row for row in lines.remove_repeated_chunks(texts(rows)).collect()}
    n = len(ODD)
    assert [got[k].kept for k in range(n + 1)] == rows[:n + 1]
    assert got[n + 1].n_removed >= 6 and got[n + 1].kept.startswith("other") and got[n + 2].n_removed >= 6 and got[n + 3].n_removed == 0


def test_short_repeated_line_passages_are_cut(texts):
    own = [[f"document {k} line {n}" for n in range(8)] for k in range(40)]
    rows = ["\n".join(f"notice {n}" for n in range(40)), "one\n\ntwo\nthree", "four\none\n\ntwo", "one\ntwo\n\nfive"]
    rows += ["\n".join([*lines[:k % 7 + 1], *(f"notice {n}" for n in range(k % 30, k % 30 + 2 + k % 4)), *lines[k % 7 + 1:]]) for k, lines in enumerate(own)]
    got = {row.doc_id: row for row in lines.remove_repeated_chunks(texts(rows)).collect()}
    assert [got[k].kept for k in range(4)] == [*rows[:2], "four", rows[3]]
    assert [(got[k + 4].n_removed, got[k + 4].kept) for k in range(40)] == [(2 + k % 4, "\n".join(lines)) for k, lines in enumerate(own)]


def test_rule_counts(texts):
    rows = [*ODD, "a b c d e f a b c d e g h # $\nsame line\nsame line"]
    got = {row.doc_id: row for row in rules.apply_rules(texts(rows)).collect()}
    last = got[len(ODD)]
    assert (last.n_words, last.n_symbols, last.n_dup_lines, last.n_repeat_words, last.base_failed) == (19, 2, 1, 10, True)
    assert got[0].n_words == 0 and not got[0].kept and got[8].n_repeat_words == 3000


def test_outliers_are_rejected(texts):
    rows = [" ".join(prose(k, 80)) for k in range(250)] + ["# $ % & " * 3 + " ".join(f"#{w}$%&" for w in prose(1, 60))]
    got = {row.doc_id: row.kept for row in rules.apply_rules(texts(rows)).collect()}
    assert not got[250] and sum(got.values()) == 250


def test_single_text_of_a_source_is_measured_by_its_language(spark):
    rows = [(k, " ".join(prose(k, 80)), "en", "large") for k in range(250)]
    rows += [(250, "# $ % & " * 3 + " ".join(f"#{w}$%&" for w in prose(1, 60)), "en", "small"), (251, " ".join(prose(251, 80)), "en", "other"),
             (252, rows[0][1], None, None), (253, "# $ % & " * 3 + " ".join(f"#{w}$%&" for w in prose(2, 60)), None, "small")]
    got = {row.doc_id: row.kept for row in rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {k for k, kept in got.items() if not kept} == {250, 253}


def test_junk_scores_low(texts):
    rows = [*(" ".join(prose(k, 80)) for k in range(400)), *(" ".join(f"{w}###" for w in prose(k, 60)) for k in range(40)), None]
    got = {row.doc_id: row.good for row in quality.score_quality(texts(rows)).collect()}
    assert all(got[k] for k in range(400)) and not any(got[k] for k in range(400, 441))


def test_repeated_words_are_found_after_a_clean_opening():
    opening, few = [f"word{k}" for k in range(600)], prose(1, 20)
    draw = random.Random(5)
    junk = [draw.choice(few) for _ in range(400)]
    assert quality.votes(" ".join(opening).encode())[5] == quality.GOOD
    assert quality.votes(" ".join(opening + junk).encode())[5] == quality.BAD


def test_segments_match_the_recursive_definition():
    def recursive(scores, low, high):
        sums = np.concatenate([[0], np.cumsum(scores)])
        best = max(((sums[b] - sums[a], a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0, 0, 0))
        return [] if best[0] <= 0 else [*recursive(scores, low, best[1]), best, *recursive(scores, best[2], high)]

    for seed in range(20):
        scores = np.random.default_rng(seed).normal(-0.2, 1, 30)
        got, want = toxicity.best_segments(scores), recursive(scores, 0, 30)
        assert [g[1:] for g in got] == [w[1:] for w in want] and np.allclose([g[0] for g in got], [w[0] for w in want])


def test_packed_words_come_back_in_order():
    for text in [*ODD, " ".join(prose(9, 400))]:
        text = (text or "").encode()
        assert toxicity.unpacked_words(toxicity.packed_words(text)).tolist() == np.unique(toxicity.word_buckets(text)).tolist()


def test_made_up_insults_are_told_from_harmless_texts(spark, texts):
    # "grrk" and "blorg" are made up to stand for toxic words.
    rows = [" ".join(prose(k, 60) + (["grrk", "blorg"] * 3 if k % 5 == 0 else []) + prose(k + 1000, 20)) for k in range(500)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(400)] + [(401, None)], "doc_id long, toxic int")
    got = {row.doc_id: row for row in toxicity.score_toxicity(texts([*rows, None, ""]), labels).collect()}
    assert len(got) == 502 and all((got[k].score >= 0.5) == (k % 5 == 0) for k in range(400, 500))
    assert all(60 <= passage.start < passage.end <= 67 for k in range(0, 500, 5) for passage in got[k].passages)
    assert got[500].score == got[501].score < 0.5


@pytest.mark.parametrize("operator", [
    similar.similar_documents, repeats.remove_repeats, fingerprints.compare_with_next, mixing.mix, lines.remove_repeated_chunks,
    rules.apply_rules, quality.score_quality, lambda docs: packing.pack(docs, packing.byte_pair_file()),
    lambda docs: toxicity.score_toxicity(docs, docs.selectExpr("doc_id", "0 as toxic"))])
def test_empty_tables(spark, operator):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert operator(empty).count() == 0


