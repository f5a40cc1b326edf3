"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Comparing every pair of fingerprints is out of the question, so pairs meet at
anchors: the words of a covering code. The code is the product of the Hamming
code over bits 0 to 62 and the free bit 63. Every 64-bit value has exactly one
anchor at distance 0 or 1 (covering radius 1). Two fingerprints that differ in at
most 2 bits have a value halfway, 1 bit or less from each, and so both lie within
2 bits of that value's anchor. Sending each fingerprint to its anchors within 2
bits therefore loses no pair: radius 1 plus half the threshold from either side
does the work of radius plus threshold from one side, with 33 copies of each
fingerprint in place of about 650.

An anchor has only 2,081 different values within 2 bits, so no group can grow with
the data, whatever its skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.frames import packed, stage
from ordermart.operators.components import connected
from ordermart.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 without a word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    ones, total = np.zeros(64, np.int64), 0
    while len(block := np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, 1 << 15)), np.uint64)):
        bits = np.unpackbits(block.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
        total += len(block)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def _fingerprints(shingle: int):
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of


def _anchor_masks() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome the bits to flip to reach every anchor within 2 bits."""
    bit = lambda i: 1 << (i - 1)  # position i of the Hamming code, from 1, is bit i - 1
    rows, sizes = np.zeros((64, 33), np.uint64), np.zeros(64, np.int64)
    for s in range(64):
        near = bit(s) if s else 0
        masks = [near, near | 1 << 63]
        if s:
            masks += [bit(i) | bit(i ^ s) for i in range(1, 64) if i < i ^ s]
        rows[s, : len(masks)], sizes[s] = masks, len(masks)
    return rows, sizes


_MASKS, _COUNTS = _anchor_masks()
#: For each of the six syndrome bits the positions that take part in it.
_CHECKS = np.array([sum(1 << (i - 1) for i in range(1, 64) if i >> k & 1) for k in range(6)], np.uint64)


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within 2 bits of each fingerprint, and the fingerprint's index."""
    syndrome = np.zeros(len(prints), np.int64)
    for k, check in enumerate(_CHECKS):
        syndrome |= (np.bitwise_count(prints & check).astype(np.int64) & 1) << k
    used = np.arange(_MASKS.shape[1]) < _COUNTS[syndrome][:, None]
    return (prints[:, None] ^ _MASKS[syndrome])[used], np.nonzero(used)[0]


def _replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        at, index = anchors(prints)
        yield pa.record_batch([pa.array(at.view(np.int64)), *(c.take(pa.array(index)) for c in batch.columns)], ["anchor", "print", "first_id"])


def _groups(bits: int):
    """Links within each anchor's group: every member to the smallest id it reaches there."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            prints = lists.flatten().field("print").to_numpy().view(np.uint64)
            ids = lists.flatten().field("first_id").to_numpy()
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            pairs = np.diff(bounds) == 2
            at = bounds[:-1][pairs]
            near = np.bitwise_count(prints[at] ^ prints[at + 1]) <= bits
            out = [np.stack([ids[at[near] + 1], ids[at[near]]])]
            for i in np.flatnonzero(~pairs):
                own, label = prints[bounds[i] : bounds[i + 1]], ids[bounds[i] : bounds[i + 1]]
                linked = np.bitwise_count(own[:, None] ^ own) <= bits
                while True:
                    least = np.where(linked, label, np.iinfo(np.int64).max).min(1)
                    if (least == label).all():
                        break
                    label = least
                start = ids[bounds[i] : bounds[i + 1]]
                out.append(np.stack([start[start != label], label[start != label]]))
            found = np.unique(np.concatenate(out, axis=1), axis=1)
            yield pa.record_batch([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    return links


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    ``docs`` needs the columns doc_id (an integer) and text. Returns doc_id, print
    (the fingerprint as a signed 64-bit number) and component_id, the smallest doc_id
    that links of at most ``max_bits`` differing bits reach; ``max_bits`` is 2 or less.

    NULL and empty texts have the fingerprint 0 and link like any other. Copies share
    one fingerprint and are compared once. A row without a doc_id takes the group of
    its fingerprint and links nothing itself; its component_id is NULL if no other row
    has that fingerprint. Repeated rows are all returned.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"anchors are spaced for at most {MAX_BITS} differing bits")
    prints = stage(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _fingerprints(shingle)("text").alias("print")), "fingerprints")
    classes = prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("first_id"))
    met = (
        classes.mapInArrow(_replicate, "anchor bigint, print bigint, first_id bigint")
        .groupBy("anchor")
        .agg(F.collect_list(F.struct("print", "first_id")).alias("members"))
        .where("size(members) > 1")
    )
    links = met.select("members").mapInArrow(_groups(max_bits), "a bigint, b bigint").distinct()
    reached = connected(links)
    labels = classes.join(reached, classes.first_id == reached.node, "left").select("print", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(labels, "print", "left").select("doc_id", "print", "component_id")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest doc_id; columns as in ``docs``.

    Rows without a doc_id stay, and so do rows that repeat the doc_id kept.
    """
    repeats = near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("repeat"))
    kept = packed(docs, "doc_id").join(repeats, F.col("key_doc_id") == F.col("repeat"), "left_anti")
    return kept.select("doc.*")


def run_simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
