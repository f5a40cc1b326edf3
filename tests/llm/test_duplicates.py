"""Line dedup and SimHash near-dedup against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from ordermart.llm import line_dedup, simhash
from ordermart.operators.components import connected
from ordermart.session import scratch_dir


def _key(line: str) -> bytes:
    return line.encode().strip(b" \t\n\v\f\r").lower()


def _expected_lines(corpus) -> dict[int, tuple[int, int, str]]:
    first: dict[bytes, int] = {}
    for doc_id, text, *_ in sorted(corpus):
        for line in (text or "").split("\n"):
            first.setdefault(_key(line), doc_id)
    out = {}
    for doc_id, text, *_ in corpus:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x).decode()) < 10 or first[_key(x)] == doc_id]
        out[doc_id] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def test_lines_stay_only_in_the_first_document(docs, corpus):
    found = line_dedup.dedup_lines(docs, batches=3).select("doc.doc_id", "lines.*").collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in found} == _expected_lines(corpus)
    assert sum(r.n_dropped for r in found) > 40


def test_runs_are_merged_by_level_and_remember_earlier_corpora(spark, docs, corpus):
    runs = line_dedup.LineRuns(spark, scratch_dir(spark, "test-runs"), fan_in=2)
    line_dedup.dedup_lines(docs, runs, batches=3)
    assert [level for level, _ in runs.live] == [1, 0]
    again = docs.withColumn("doc_id", docs.doc_id + 1000)
    left = {r.text for r in line_dedup.dedup_lines(again, runs, batches=1).select("lines.text").collect()}
    assert all(len(_key(line).decode()) < 10 for text in left for line in (text or "").split("\n"))


def test_earlier_runs_are_merged_without_a_shuffle(spark):
    keys = lambda low, high: spark.range(low, high).selectExpr("id as doc_id", "unhex(sha1(string(id % 700))) as key")
    runs = line_dedup.LineRuns(spark, scratch_dir(spark, "test-runs"), fan_in=3)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        brought = [runs.add(keys(100 * i, 100 * i + 150)).count() for i in range(8)]
        assert brought == [150, 100, 100, 100, 100, 100, 50, 0]
        assert sorted(level for level, _ in runs.live) == [0, 0, 1, 1]
        new = runs.unseen(keys(0, 900))
        assert new.count() == 0
        plan = new._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
        assert plan.count("Exchange hashpartitioning") == 1 and plan.count("LeftAnti") == 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        runs.forget()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith(runs.name)]


def test_odd_rows_of_line_dedup(odd_docs):
    found = line_dedup.dedup_lines(odd_docs).select("doc.doc_id", "doc.lines", "lines.text", "lines.n_lines").collect()
    assert len(found) == odd_docs.count()
    assert [r.text for r in found if r.doc_id == 3] == ["x", "x"]
    assert sorted(str(r.text) for r in found if r.doc_id is None) == ["None", "lone text without an id"]
    assert line_dedup.dedup_lines(odd_docs.limit(0)).count() == 0


def _fingerprint(text: str | None) -> int:
    words = [w.decode() for w in (text or "").encode().lower().split()]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints: dict[int, int]) -> dict[int, int]:
    reached = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(reached[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed |= least != reached[i]
            reached[i] = least
    return reached


def test_groups_match_all_pairs(docs, corpus):
    prints = {doc_id: _fingerprint(text) for doc_id, text, *_ in corpus}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.print % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == _components(prints)


def test_any_two_values_within_two_bits_share_an_anchor():
    rng = random.Random(3)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 2)):
            b ^= 1 << bit
        at = [set(simhash.anchors(np.array([x], np.uint64))[0].tolist()) for x in (a, b)]
        assert at[0] & at[1] and max(map(len, at)) <= 33


def test_links_between_different_fingerprints_form_groups(spark):
    """A chain of fingerprints, each two bits from the next, is one group."""
    chain = [0, 0b11, 0b1111, 0b111111, (1 << 63) | 0b1111111]
    members = [[(p if p < 1 << 63 else p - (1 << 64), 10 + i) for i, p in enumerate(chain)]]
    rows = spark.createDataFrame([(m,) for m in members], "members array<struct<print: bigint, first_id: bigint>>")
    links = rows.mapInArrow(simhash._groups(2), "a bigint, b bigint")
    assert {(r.node, r.component) for r in connected(links).collect()} == {(i, 10) for i in range(11, 15)}


def test_odd_rows_of_near_dedup(odd_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.component_id for r in found if r.print == 0 and r.doc_id is None} == {0}
    kept = simhash.distinct_documents(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id is null").count() == 2
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_connected_follows_long_chains(spark):
    order = list(range(60))
    random.Random(5).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (101, 102), (200, 200)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected(links).collect()}
    assert found == {i: 0 for i in range(1, 60)} | {101: 100, 102: 100}
