"""Texts as numpy arrays: words, word hashes and document bounds of Arrow columns.

Workers receive texts as Arrow columns, whose UTF-8 bytes lie back to back.
The helpers here find and hash all words of such a column with array operations,
so no Python object is made per word. A-Z are the only letters lower-cased, and
every byte of a character outside ASCII is 0x80 or higher, so byte tables are
enough to tell words from separators.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, to bound memory.
SLICE_BYTES = 4 << 20
#: Words are hashed over stretches of about this many bytes, which fit the cache.
STRETCH = 1 << 17

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Words set off by white space: everything but the blank and 0x09 to 0x0D.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words of letters and digits: 0-9, a-z and every character outside ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)

_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one to one, so nothing collides that did not before."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def unmix(x: np.ndarray) -> np.ndarray:
    """The values that ``mix`` spread."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    x ^= (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    return x


_BYTE_VALUES = mix(mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_STEP)))
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < size:
        for name, base in (("up", _STEP), ("down", _UNSTEP)):
            factors = np.full(max(size, STRETCH) + 1, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def slices(batch: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column of texts into runs of whole texts of about ``size`` bytes."""
    if not len(batch):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each text; NULL has none."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, wide)
    offsets = offsets.astype(np.int64)
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never runs from one text into the next."""
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    between = np.unique(offsets[1:-1])
    between = between[inside[between] & inside[between + 1]]  # a word's last and first byte meet here
    if len(between):
        starts = np.sort(np.concatenate([starts, between]))
        ends = np.sort(np.concatenate([ends, between]))
    return starts, ends


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ascending, non-overlapping span of bytes."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + STRETCH, "right")))
        length = int(ends[to - 1] - first)
        up, down = _power_tables(length + 1)
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[first : first + length]] * up[:length], out=sums[1:])
        begin = starts[at:to] - first
        out[at:to] = (sums[ends[at:to] - first] - sums[begin]) * down[begin]
        at = to
    return mix(out)


def words(column: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and the index of each text's first word.

    The second array has one entry more than there are texts: text ``i`` has the
    words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, word_bytes)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def runs(bounds: np.ndarray) -> np.ndarray:
    """For each word the index of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
