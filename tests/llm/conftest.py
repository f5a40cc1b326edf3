"""Small corpora that the tests make up, with the odd rows every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, n: int, words: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(words) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """Random texts with copies, near copies, shared lines, odd white space and NULLs."""
    rng = random.Random(7)
    shared = [sentence(rng, 6) for _ in range(5)]
    texts: list[str | None] = [None, "", "\n\n", "x", "Ünïcode WORDS and ÀÉ spaces", " \t\v\f\r", "a" * 70_000, sentence(rng, 4000)]
    for _ in range(60):
        lines = [sentence(rng, rng.randint(1, 30)) for _ in range(rng.randint(1, 6))]
        lines.insert(rng.randrange(len(lines) + 1), rng.choice(shared).upper() + "  ")
        texts.append("\n".join(lines))
    texts += texts[10:20] + [t + " b" for t in texts[60:68]]
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["web", "books", "Äther", None]), len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark, corpus):
    """The corpus with a repeated row, rows without an id, and columns named like results."""
    rows = [*corpus[:12], corpus[3], (None, "lone text without an id", None, None, None), (None, None, None, None, None)]
    names = ["doc", "found", "lines", "mix", "score", "key", "component_id"]
    return spark.createDataFrame([(*r, *[1] * len(names)) for r in rows], SCHEMA + "".join(f", {n} int" for n in names))
