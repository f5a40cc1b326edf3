"""Array helpers against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import text as texts

PATTERNS = [(texts.NOT_SPACE, rb"[^ \t-\r]+"), (texts.ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+")]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB9 .\né ", max_size=12)), max_size=8), st.integers(0, 1))
def test_words_match_a_regular_expression(column, kind):
    table, pattern = PATTERNS[kind]
    hashes, bounds = texts.words(pa.array(column, pa.string()), table)
    expected = [re.findall(pattern, (t or "").encode().lower()) for t in column]
    assert [int(n) for n in np.diff(bounds)] == [len(w) for w in expected]
    flat = [w for own in expected for w in own]
    assert len(set(flat)) == len(set(hashes.tolist()))
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat))


def test_slices_keep_every_text_and_hashes_do_not_depend_on_them():
    column = pa.array(["one two", None, "", "x" * 300_000, "two"], pa.string())
    parts = list(texts.slices(column, 8))
    assert pa.concat_arrays(parts).equals(column) and len(parts) > 1
    whole = texts.words(column, texts.NOT_SPACE)[0]
    assert np.array_equal(whole, np.concatenate([texts.words(p, texts.NOT_SPACE)[0] for p in parts]))


def test_unmix_reverts_mix():
    values = np.random.default_rng(1).integers(0, 2**63, 1000).astype(np.uint64)
    assert np.array_equal(texts.unmix(texts.mix(values)), values)


def test_slices_of_an_empty_column():
    assert list(texts.slices(pa.array([], pa.string()))) == []
    with pytest.raises(StopIteration):
        next(texts.slices(pa.array([], pa.string())))
