"""Periodic runs against brute force over all stretches of small texts."""

from __future__ import annotations

import hashlib
import random
import time

import pyarrow as pa

from ordermart.llm import periodic_runs as P


def _brute(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, without those that a smaller period explains."""
    found = {}
    for q in range(1, len(words)):
        i = q
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            start, length = first - q, i - first + q
            if i > first and length >= max(12, 2 * q):
                found.setdefault((start, length), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def _texts() -> list[list[str]]:
    """Random words over small alphabets, with repeats of repeats, made up for the test."""
    rng, out = random.Random(11), []
    for _ in range(600):
        words: list[str] = []
        for _ in range(rng.randint(1, 4)):
            part = [rng.choice("abcdefghijkl"[: rng.choice([1, 2, 3, 12])]) for _ in range(rng.randint(1, 30))]
            if rng.random() < 0.5:
                part = (part[: rng.randint(1, 9)] * rng.randint(1, 8) + part[:3]) * rng.randint(1, 3)
            words += part
        out.append(words)
    return out


def test_runs_match_brute_force():
    texts = _texts()
    found = list(P.text_runs(pa.array([" ".join(t) for t in texts])))
    assert found == [_brute(t) for t in texts]
    assert sum(map(len, found)) > 500


def test_long_texts_of_few_words_take_little_time():
    began = time.time()
    rng = random.Random(1)
    one, some = "word " * 200_000, " ".join(rng.choice("ab") for _ in range(100_000))
    found = list(P.text_runs(pa.array([one, "x y " * 100_000, some])))
    assert found[:2] == [[(0, 200_000, 1)], [(0, 200_000, 2)]]
    assert time.time() - began < 30


def test_report_on_odd_rows(spark, odd_docs):
    rows = [(1, " ".join("abcde" * 4)), (2, None), (3, ""), (4, "Go go " * 9), (4, "Go go " * 9), (None, "x " * 12)]
    found = P.run_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[0]) == (1, 1, 0, 20, 5, 4000, sha("0,20,5\n"), sha("a b c d e"))
    assert tuple(found[1]) == (2, 0, None, None, None, None, sha(""), sha("")) and tuple(found[2])[1:] == tuple(found[1])[1:]
    assert found[3] == found[4] and found[3].collapsed_sha256 == sha("Go go")
    assert found[5].doc_id is None and found[5].length == 12
    assert P.periodic_runs(odd_docs).select("doc.*").columns == odd_docs.columns
    assert P.run_report(odd_docs.limit(0)).count() == 0
