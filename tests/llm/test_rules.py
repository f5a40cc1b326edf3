"""Quality rules, licences, source mixing and the pipeline as a whole."""

from __future__ import annotations

import collections
import random

import pytest

import corpus_pipeline
from ordermart.llm import licenses, mixing, quality_rules

from .conftest import sentence


def _traits(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_traits_match_plain_counts(spark, docs, corpus):
    rng = random.Random(11)
    loop = sentence(rng, 9)
    rows = [(1000, f"{loop} {loop} x {loop}"), (1001, " ".join(["a"] * 30)), (1002, "| # a\n\n| # a\n b"), (1003, " ".join(["a"] * 8)), (1004, " ".join(["a"] * 9))]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    texts = {doc_id: text for doc_id, text, *_ in corpus} | dict(rows)
    found = quality_rules.judge(both).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == {i: _traits(t) for i, t in texts.items()}
    assert not any(r.kept for r in found if r.n_words < 20)


def test_accuracies_are_recovered_from_votes_alone():
    rng = random.Random(12)
    truth, right, patterns, quality = 0.85, [(0.97, 0.9), (0.95, 0.8), (0.98, 0.7)], collections.Counter(), []
    for _ in range(20_000):
        good = rng.random() < truth
        votes = tuple(None if rng.random() < 0.1 else int((rng.random() < r[not good]) == good) for r in right)
        patterns[votes] += 1
        quality.append((votes, good))
    share, learned = quality_rules.learn_accuracies(patterns)
    assert share == pytest.approx(truth, abs=0.03)
    assert all(a == pytest.approx(b, abs=0.06) for p, q in zip(right, learned) for a, b in zip(p, q))
    assert sum((quality_rules.log_odds(v, share, learned) > 0) == g for v, g in quality) / len(quality) > 0.95


def test_odd_rows_of_the_rules(odd_docs):
    assert quality_rules.judge(odd_docs).count() == odd_docs.count()
    assert quality_rules.judge(odd_docs.limit(0)).count() == 0


def test_licences_are_found_by_the_order_of_their_sentences(spark):
    s = licenses.SENTENCES
    bsd2 = ". ".join(s[x] for x in ("bsd_grant", "bsd_source", "bsd_binary"))
    cases = {
        f"Some words.\n{s['apache_notice']}.": ["Apache-2.0"],
        f"no stop before it\n{s['cc_by_nc_notice']}\nnor behind": ["CC-BY-NC-4.0"],
        s["mit_grant"].upper().replace(" a ", "\n a ") + ":\n\n" + s["mit_condition"] + ".": ["MIT"],
        bsd2 + ".": ["BSD-2-Clause"],
        bsd2 + ". Other words. " + s["bsd_names"] + ".": ["BSD-3-Clause"],
        s["bsd_binary"] + ". " + s["bsd_source"] + ". " + s["bsd_grant"] + ".": [],
        f"{s['mit_notice']}. {s['gpl3_notice']}.": ["MIT", "GPL-3.0"],
        "This text was licensed to nobody.": [],
        "": [],
    }
    docs = spark.createDataFrame([*enumerate(cases), (99, None), (None, None)], "doc_id int, text string")
    found = licenses.find_licenses(docs).collect()
    assert [r.licenses for r in found] == [*cases.values(), [], []]
    assert licenses.find_licenses(docs.limit(0)).count() == 0


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
GPL3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
MPL2 = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""


def _licences(spark, texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string").coalesce(1)
    return [r.licenses for r in licenses.find_licenses(docs).collect()]


def test_standard_notices_are_found_as_they_are_wrapped(spark):
    found = _licences(spark, [APACHE, GPL2, GPL3, MPL2, f"Some words. {GPL3} More words.", APACHE.replace("\n", "\r\n")])
    assert found == [["Apache-2.0"], ["GPL-2.0-or-later"], ["GPL-3.0-or-later"], ["MPL-2.0"], ["GPL-3.0-or-later"], ["Apache-2.0"]]


def test_licences_are_found_inside_comment_blocks(spark):
    mit = f"Copyright (c) 2020 Some Author\n\n{licenses.SENTENCES['mit_grant']}:\n\n{licenses.SENTENCES['mit_condition']}.".replace(" copies", "\ncopies")
    marked = lambda text, mark: "\n".join(mark + line for line in text.split("\n"))
    found = _licences(spark, [mit, marked(mit, "# "), marked(mit, "#"), f"/*\n{marked(mit, ' * ')}\n */\nint x;", marked(APACHE, "// ")])
    assert found == [["MIT"]] * 4 + [["Apache-2.0"]]


def test_a_named_holder_counts_as_any_holder(spark):
    own = lambda holder: ".\n".join(licenses.SENTENCES[x] for x in ("bsd_grant", "bsd_source", "bsd_binary", "bsd_names")).replace("the copyright holder", holder)
    found = _licences(spark, [own("the University nor the names\n of its staff"), own("Example & Sons, Inc."), own("the copyright holder")])
    assert found == [["BSD-3-Clause"]] * 3


def test_tags_name_licences(spark):
    tag = "SPDX-License-Identifier:"
    cases = {
        f"// {tag} MIT\nint x;": ["MIT"],
        f"/* {tag} (MIT OR Apache-2.0) AND BSL-1.0 */": ["MIT", "Apache-2.0", "BSL-1.0"],
        f"# {tag} GPL-2.0-only WITH Classpath-exception-2.0\n# {tag}\tMIT": ["GPL-2.0-only", "MIT"],
        f"Released under the MIT License.\n{tag} MIT": ["MIT"],
        f"{tag}\nMIT": [],
    }
    assert _licences(spark, list(cases)) == list(cases.values())


def test_each_grant_names_its_licence(spark):
    grants = {ids[0]: name for name, ids in licenses.RULES if len(ids) == 1}
    assert _licences(spark, [f"A file.\n{licenses.SENTENCES[x]}.\nMore text." for x in grants]) == [[name] for name in grants.values()]


def test_every_licence_of_a_collection_is_found(spark):
    text = lambda *names: ".\n".join(licenses.SENTENCES[x] for x in names) + ".\n\n"
    bsd2, mit = text("bsd_grant", "bsd_source", "bsd_binary"), text("mit_grant", "mit_condition")
    bsd3 = bsd2 + text("bsd_names")
    between = text("bsd_grant", "bsd_source") + mit + text("bsd_binary")
    docs = spark.createDataFrame([*enumerate([bsd2 + bsd3, bsd3 + bsd2, bsd2 + mit + bsd3 + mit, between, bsd2 * 3000 + bsd3])], "doc_id int, text string").coalesce(1)
    found = licenses.find_licenses(docs).collect()
    both = ["BSD-3-Clause", "BSD-2-Clause"]
    assert [r.licenses for r in found] == [both, both, [*both, "MIT"], ["BSD-2-Clause", "MIT"], both]
    assert found[0].sentence_ids == ["bsd_grant", "bsd_source", "bsd_binary"] * 2 + ["bsd_names"]


def test_targets_pass_on_what_a_source_cannot_give():
    assert mixing.targets({"b": 100, "a": 100, None: 100}) == {"a": 50, "b": 100, None: 150}
    shared = mixing.targets({"a": 1000, "b": 10, "c": 100, "d": 0})
    assert shared["b"] == 30 and shared["c"] == 300 and shared["d"] == 0 and shared["a"] == pytest.approx(780)
    assert mixing.targets({}) == {}


def test_sources_come_near_their_targets(spark):
    rng = random.Random(13)
    rows = [(i, sentence(rng, int(rng.paretovariate(1.2) * 5)), rng.choice(["a", "b", "b", "b", None])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = [r.asDict() for r in mixing.mix(docs).select("doc.*", "mix.*").collect()]
    taken = collections.Counter()
    for r in found:
        assert r["size"] == len(r["text"].split()) and 0 <= r["times"] <= 3
        taken[r["source"]] += r["size"] * r["times"]
    for r in found:
        assert taken[r["source"]] == pytest.approx(r["target"], rel=0.01)
    again = mixing.mix(docs.repartition(5)).select("doc.doc_id", "mix.times").collect()
    assert {r.doc_id: r.times for r in again} == {r["doc_id"]: r["times"] for r in found}


def test_odd_rows_of_the_mix(odd_docs):
    assert mixing.mix(odd_docs).count() == odd_docs.count()
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix(odd_docs.limit(0)).count() == 0


def test_every_stage_takes_odd_rows_and_returns_documents(spark, odd_docs, docs, small_dir):
    for table in (odd_docs, docs.limit(0)):
        for name, apply in corpus_pipeline.STAGES:
            found = apply(spark, table, small_dir)
            assert found.columns == table.columns, name
            assert (found.count() > 0) == (table is odd_docs), name


def test_the_pipeline_drops_copies(spark, small_dir):
    before = spark.read.parquet(f"{small_dir}/documents.parquet")
    after = corpus_pipeline.run(spark, small_dir)
    assert after.columns == before.columns
    assert 0 < after.select("doc_id").distinct().count() < before.count()
