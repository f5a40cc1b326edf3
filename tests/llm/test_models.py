"""Learned operators on made-up texts: exact probabilities, held-out accuracy, odd rows."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm import language_id, ngram_model, quality_classifier, toxicity
from ordermart.llm.frames import held_out

from .conftest import sentence


def _tokens(text: str | None) -> list[str | None]:
    return [w.decode() for w in (text or "").encode().lower().split()] + [None]


@pytest.fixture(scope="module")
def trained(docs):
    return ngram_model.train(docs.where("doc_id % 3 > 0"))


def test_probabilities_follow_the_smoothing_formula(docs, corpus, trained):
    learned = [_tokens(text) for doc_id, text, *_ in corpus if doc_id % 3]
    counts = collections.Counter(t for own in learned for t in own)
    pairs = collections.Counter(p for own in learned for p in zip(["^"] + own[:-1], own))
    before = collections.Counter(b for _, b in pairs)
    seen = lambda c: np.array([sum(v == k for v in c.values()) for k in (1, 2, 3, 4)])
    pair_off, word_off = ngram_model._discounts(seen(pairs)), ngram_model._discounts(seen(before))
    unseen = sum(word_off[min(v, 3)] for v in before.values()) / len(pairs) / (len(counts) + 1)
    context, off = collections.Counter(), collections.Counter()
    for (a, _), n in pairs.items():
        context[a] += n
        off[a] += pair_off[min(n, 3)]

    def p(a, b):
        lower = (before[b] - word_off[min(before[b], 3)]) / len(pairs) + unseen
        n = pairs[a, b]
        return (n - pair_off[min(n, 3)] + off[a] * lower) / context[a] if a in context else lower

    assert sum(p("^", b) for b in counts) + off["^"] / context["^"] * unseen == pytest.approx(1)
    total, vocabulary = sum(counts.values()), len(counts)
    assert (trained.tokens, trained.words) == (total, vocabulary)
    for r in ngram_model.score_texts(docs, trained).select("doc.text", "scored.*").collect():
        own = _tokens(r.text)
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[t] > 0 for t in own))
        assert r.base == pytest.approx(sum(math.log10((counts[t] + 1) / (total + vocabulary + 1)) for t in own))
        assert r.log10 == pytest.approx(sum(math.log10(p(a, b)) for a, b in zip(["^"] + own[:-1], own)), rel=1e-6)


def test_a_model_of_nothing_is_certain_of_everything(odd_docs):
    model = ngram_model.train(odd_docs.limit(0))
    found = ngram_model.score_texts(odd_docs, model).select("scored.*").collect()
    assert len(found) == odd_docs.count()
    assert {(r.n_known, r.base, r.log10) for r in found} == {(0, 0.0, 0.0)}


def test_a_model_needs_a_folder_that_can_be_mapped():
    with pytest.raises(ValueError, match="mounted"):
        ngram_model.shared_folder("hdfs://store/models")


@pytest.fixture(scope="module")
def insults(spark):
    """Texts made up for the test: one in four holds some of three invented insults."""
    rng = random.Random(9)
    rows = []
    for i in range(600):
        words, toxic = sentence(rng, rng.randint(20, 80)).split(), int(rng.random() < 0.25)
        if toxic:
            for _ in range(len(words) // 10):
                words[rng.randrange(len(words))] = rng.choice(["zorkface", "zorkhead", "glimp"])
        rows.append((i, " ".join(words), toxic, int(rng.random() < 0.8)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, quality int")


def test_pairs_seen_billions_of_times_keep_their_counts():
    key = ngram_model._pair_keys(np.array([1]), np.array([0, 1]), 5)
    often = np.uint32(3 << 30)  # as each of two tasks counts the same pair
    pack = [0, ngram_model._planes(key), often.tobytes()]
    merged = ngram_model._merged_pairs(pa.table([[x, x] for x in pack], ["part", "keys", "counts"]))
    assert ngram_model._values(merged["counts"][0].as_py()).tolist() == [6 << 30]
    assert ngram_model._values(merged["follows"][0].as_py()).tolist() == [6 << 30, 0, 0, 1]



def test_toxic_texts_stand_out_among_those_held_out(insults):
    model = toxicity.fit(insults, insults)
    scored = toxicity.score_toxicity(insults, model).select("doc.*", "score").where(held_out("doc_id", 4)).collect()
    right = [(r.score >= toxicity.THRESHOLD) == r.toxic for r in scored]
    assert len(right) > 100 and sum(right) / len(right) > 0.95


def test_toxic_phrases_of_ordinary_words_are_learned(spark):
    """Texts made up for the test: only the order of two common words tells the classes apart."""
    rng, rows = random.Random(5), []
    for i in range(800):
        words, toxic = sentence(rng, 30).split(), int(rng.random() < 0.3)
        for at in (3, 13, 23):
            words[at : at + 2] = ["rotten", "egg"] if toxic else ["egg", "rotten"]
        rows.append((i, " ".join(words), toxic))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scored = toxicity.score_toxicity(frame, toxicity.fit(frame, frame)).select("doc.*", "score").where(held_out("doc_id", 4)).collect()
    assert sum((r.score >= toxicity.THRESHOLD) == r.toxic for r in scored) / len(scored) > 0.95


def test_toxicity_without_labels_or_texts(odd_docs, insults):
    model = toxicity.fit(odd_docs, insults.limit(0))
    assert {r.score for r in toxicity.score_toxicity(odd_docs, model).collect()} == {0.0}
    kept = toxicity.remove_toxic(odd_docs, insults.selectExpr("doc_id", "0 as toxic"))
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert toxicity.score_toxicity(odd_docs.limit(0), model).count() == 0


def test_no_text_is_removed_if_nothing_was_learned(odd_docs, insults):
    for labels in (insults.limit(0), insults.selectExpr("doc_id", "cast(null as int) as toxic"), insults.selectExpr("doc_id", "1 as toxic")):
        assert toxicity.remove_toxic(odd_docs, labels).count() == odd_docs.count()


def test_quality_is_learned_without_bad_labels(spark):
    """Made-up texts: good ones are sentences, bad ones are full of symbols."""
    rng = random.Random(6)
    rows = []
    for i in range(800):
        words, good = sentence(rng, rng.randint(10, 60)).split(), int(rng.random() < 0.7)
        rows.append((i, " ".join(words) + "." if good else " ".join(w + "***" for w in words), good))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality_classifier.fit(docs, docs)
    assert model.prior == pytest.approx(0.7, abs=0.06)
    scored = quality_classifier.score_quality(docs, model).select("doc.*", "score").where(held_out("doc_id", 4)).collect()
    assert sum((r.score >= quality_classifier.THRESHOLD) == r.quality for r in scored) / len(scored) > 0.97


def test_quality_of_odd_rows(odd_docs, insults):
    model = quality_classifier.fit(odd_docs, insults.limit(0))
    scores = [r.score for r in quality_classifier.score_quality(odd_docs, model).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert not quality_classifier.fit(odd_docs.limit(0), insults).weights[1:].any()


ENGLISH = "the quick brown fox jumps over the lazy dog while the other animals of the forest watch with great interest"
GERMAN = "der schnelle braune fuchs springt über den faulen hund und die anderen tiere des waldes schauen dabei zu"
GREEK = "η γρήγορη καφέ αλεπού πηδάει πάνω από το τεμπέλικο σκυλί"


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(i, t, lang) for i in range(3) for t, lang in ((ENGLISH, "en"), (GERMAN, "de"), (GREEK, "el"), (None, "en"), (ENGLISH, None))]
    return language_id.fit(spark.createDataFrame(rows, "doc_id int, text string, lang string"))


def test_spans_follow_the_language_of_a_mixed_text(spark, languages):
    mixed = "the other animals watch with interest. der hund und die anderen tiere schauen zu. σκυλί αλεπού"
    cases = [(mixed, "de"), ("the dog", "en"), ("123 456", "und"), ("", "und"), (None, "und"), ("σκυλί", "el")]
    docs = spark.createDataFrame([(t,) for t, _ in cases], "text string")
    found = language_id.identify(docs, languages).select("language.*").collect()
    assert [r.lang for r in found] == [lang for _, lang in cases]
    assert [(s["first"], s["last"], s["lang"]) for s in found[0].spans] == [(0, 5, "en"), (6, 13, "de"), (14, 15, "el")]


def test_viterbi_finds_the_best_of_all_paths():
    rng = np.random.default_rng(8)
    bounds = np.array([0, 5, 5, 6, 10])
    scores = rng.normal(size=(10, 3)) * 3
    path = language_id.viterbi(scores, bounds, 2.0)
    value = lambda own, at: sum(scores[at + k, s] for k, s in enumerate(own)) - 2.0 * sum(a != b for a, b in zip(own, own[1:]))
    for a, b in zip(bounds, bounds[1:]):
        every = np.stack(np.meshgrid(*[range(3)] * (b - a), indexing="ij"), -1).reshape(-1, b - a) if b > a else [[]]
        assert value(path[a:b], a) == pytest.approx(max(value(own, a) for own in every))


def test_language_of_odd_rows(odd_docs, languages):
    assert language_id.identify(odd_docs, languages).count() == odd_docs.count()
    nothing = language_id.fit(odd_docs.limit(0))
    assert {r.lang for r in language_id.identify(odd_docs, nothing).select("language.lang").collect()} == {"und"}
