"""Groups of overlapping documents against all pairs, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ordermart.llm import setsketch as S


def _pairs(text: str | None) -> set:
    words = [w.decode() for w in (text or "").encode().lower().split()]
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def _groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: _pairs(t) for i, t in texts.items()}
    near = {i: [j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])] for i in sets}
    reached, changed = {i: i for i in sets}, True
    while changed:
        changed = False
        for i in sets:
            least = min([reached[i], *(reached[j] for j in near[i])])
            changed, reached[i] = changed or least != reached[i], least
    return reached


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Families of edited copies, some just above and some just below the limit."""
    rng = random.Random(8)
    out: list[str | None] = [None, "", " \n ", "word", "Word", "word word", "word word word", "a b", "b a"]
    for _ in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([12, 40, 200]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 8))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            out.append(" ".join(copy))
            base = copy if rng.random() < 0.3 else base
    page = [f"p{i}" for i in range(70)]
    for _ in range(150):  # one large family whose edits recur, a third of it apart from the rest
        copy = list(page)
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(len(copy))] = f"y{rng.randrange(12)}"
        out.append(" ".join(copy))
    rng.shuffle(out)
    return dict(enumerate(out))


def test_groups_match_all_pairs(spark, texts):
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)
    found = {r.doc_id: r for r in S.near_duplicates(frame).collect()}
    expected = _groups(texts)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(_pairs(t)) for i, t in texts.items()}
    assert 20 < len(set(expected.values())) < len(expected) - 50


def test_small_bands_are_settled_without_rare_pairs(spark, monkeypatch):
    """Families of six texts made up for the test share bands, but only two texts of each are linked."""
    rng, out = random.Random(3), []
    for family in range(12):
        page = [f"f{family}w{i}" for i in range(100)]
        for copy in range(5):
            at = rng.randrange(80)
            out.append(" ".join(page[:at] + [f"f{family}c{copy}x{i}" for i in range(16)] + page[at + 16 :]))
        out.append(out[-1] + " end")
    split, rare = [], S._with_rare_pairs

    def counted(members, *others):
        split.append(members.count())
        return rare(members, *others)

    monkeypatch.setattr(S, "_with_rare_pairs", counted)
    frame = spark.createDataFrame(list(enumerate(out)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in S.near_duplicates(frame).collect()}
    assert found == _groups(dict(enumerate(out)))
    assert split == [0]


def test_sketches_tell_similar_sets_from_others():
    rng = np.random.default_rng(6)
    draw = lambda n: rng.integers(0, 2**64, n, np.uint64)
    for size in (20, 1000):
        both, a, b = draw(size * 8 // 10), draw(size // 10), draw(size // 10)
        near = S.sketches([np.concatenate([both, a]), np.concatenate([both, b]), draw(size)])
        n = np.array([len(both) + len(a)])
        assert S.can_be_similar(near[:1], near[1:2], n, n, 80)[0]
        assert not S.can_be_similar(near[:1], near[2:], n, n, 80)[0]
        assert abs((near[0] == near[1]).mean() - 0.8) < 0.15


def test_odd_rows(spark, odd_docs):
    found = S.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(r.component_id is None for r in found if r.doc_id is None)
    assert [r.component_id for r in found if r.doc_id == 3] == [3, 3]
    assert S.near_duplicates(odd_docs.limit(0)).count() == 0
