"""Benchmark matches against brute force."""

from __future__ import annotations

import random
import re

import pytest

from ordermart.llm import decontamination

from .conftest import sentence

WINDOW = 5


def _words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _expected(text: str | None, items: list[tuple[str, str]]) -> tuple[int, int, list[str]]:
    words, hit, names = _words(text), set(), set()
    for name, item in items:
        own = _words(item)
        size = min(WINDOW, len(own))
        for i in range(len(own) - size + 1) if own else ():
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[i : i + size]:
                    hit.update(range(at, at + size))
                    names.add(name)
    return len(words), len(hit), sorted(names)


@pytest.fixture(scope="module")
def items() -> list[tuple[str, str]]:
    rng = random.Random(2)
    long = [sentence(rng, rng.randint(5, 25), "abc") for _ in range(8)]
    return [(str(i), t) for i, t in enumerate([*long, long[0], "ab c", "", "!?", "zz"])]


@pytest.fixture(scope="module")
def rows(items) -> list[tuple[int, str | None]]:
    rng = random.Random(4)
    texts = [None, "", "...", "ab", "ab c", "zz zz, ZZ."]
    for _ in range(50):
        words = sentence(rng, rng.randint(1, 60), "abc").split()
        passage = rng.choice(items)[1].split()
        start = rng.randrange(len(passage) + 1)
        at = rng.randrange(len(words) + 1)
        texts.append(", ".join(words[:at] + passage[start : start + rng.randint(3, 20)] + words[at:]))
    return list(enumerate(texts))


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_matches_equal_brute_force(spark, items, rows, block_bytes):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*items, ("none", None)], "item_id string, text string")
    found = decontamination.find_passages(docs, benchmark, WINDOW, block_bytes).select("doc.*", "found.*").collect()
    assert len(found) == len(rows)
    for r in found:
        n_words, n_hit, names = _expected(r.text, items)
        assert (r.n_words, r.n_hit, r.items) == (n_words, n_hit, names), r.text
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
        if r.longest:
            words, own = _words(r.text), _words(dict(items)[r.longest["item"]])
            match = words[r.longest["at"] : r.longest["at"] + r.longest["words"]]
            assert any(own[i : i + len(match)] == match for i in range(len(own)))
            longer = _expected_longest(words, items)
            assert len(match) == longer
        else:
            assert n_hit == 0


def _expected_longest(words: list[bytes], items: list[tuple[str, str]]) -> int:
    best = 0
    for _, item in items:
        own = _words(item)
        for i in range(len(own)):
            for at in range(len(words)):
                n = 0
                while at + n < len(words) and i + n < len(own) and words[at + n] == own[i + n]:
                    n += 1
                if n >= min(WINDOW, len(own)):
                    best = max(best, n)
    return best


def test_odd_rows_and_an_empty_benchmark(spark, odd_docs):
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.decontaminate(odd_docs, none).count() == odd_docs.count()
    item = spark.createDataFrame([(None, "lone text without an id")], "item_id string, text string")
    kept = decontamination.decontaminate(odd_docs, item)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 1
    assert decontamination.decontaminate(odd_docs.limit(0), item).count() == 0
