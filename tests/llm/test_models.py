"""Classifiers, rules and the language model on made-up texts, measured on rows kept out of training."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from anemolog.llm import language_model, quality_classifier, quality_rules, toxicity
from anemolog.llm.word_codes import word_codes

DOCS = "doc_id bigint, text string, score string"
WORDS = ["stone", "river", "walks", "over", "the", "green", "hill", "and", "sings", "of", "rain", "when", "night", "falls", "softly"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def graded():
    """(id, text, quality, toxic): junk has marks glued to its words, toxic texts an insult somewhere."""
    rng = random.Random(7)
    rows = []
    for k in range(700):
        text, poor, toxic = sentence(rng, rng.randint(30, 120)), k % 5 == 0, k % 4 == 1
        if toxic:
            text = text.replace(" ", f" {rng.choice(['blockhead', 'numskull'])} ", 1)
        if poor:
            text = text.replace(" ", rng.choice(["$$$ ", " | ", "%%% "]))
        rows.append((k, text, int(not poor), int(toxic)))
    return rows


def tables(spark, graded):
    docs = [(k, t, "clash") for k, t, _, _ in graded] + [(9001, None, None), (9002, "", None), (9003, "word " * 50_000, None)]
    labels = [(k, q, x) for k, _, q, x in graded if k % 2] + [(1, 1, 0), (None, 1, 1), (3, None, None)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def accuracy(rows, graded, column):
    want = {r[0]: r[column] for r in graded if not r[0] % 2}
    return np.mean([r.predicted == want[r.doc_id] for r in rows if r.doc_id in want])


def test_quality_classifier_on_unseen_rows(spark, graded):
    docs, labels = tables(spark, graded)
    rows = quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, labels)).collect()
    assert len(rows) == len(graded) + 3 and all(0 <= r.score <= 1 for r in rows)
    assert accuracy(rows, graded, 2) > 0.95
    kept = quality_classifier.keep_good_documents(docs, labels.limit(0))
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_the_quality_filter_removes_junk_and_keeps_whole_rows(spark, graded):
    docs, labels = tables(spark, graded)
    docs = docs.withColumnsRenamed({"score": "doc"}).selectExpr("*", "doc_id AS id", "'clash' AS predicted")
    kept = quality_classifier.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    rows = [r for r in kept.collect() if r.doc_id < 9000]
    good = {k for k, _, quality, _ in graded if quality}
    assert len({r.doc_id for r in rows} & good) > 0.97 * len(good)
    assert sum(r.doc_id not in good for r in rows) < 0.1 * (len(graded) - len(good))
    texts = {k: t for k, t, _, _ in graded}
    assert all(r.text == texts[r.doc_id] and r.predicted == r.doc == "clash" and r.id == r.doc_id for r in rows)


def test_prior_is_the_share_of_positives_in_the_mixture():
    rng = np.random.default_rng(0)
    positive, mixture = rng.normal(2, 1, 5000), np.concatenate([rng.normal(2, 1, 3500), rng.normal(-3, 1, 1500)])
    assert quality_classifier.estimate_prior(positive, mixture) == pytest.approx(0.7, abs=0.04)


def test_toxicity_on_unseen_rows(spark, graded):
    docs, labels = tables(spark, graded)
    rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(rows) == len(graded) + 3 and all(0 <= r.score <= 1 for r in rows)
    assert accuracy(rows, graded, 3) > 0.97
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score(b"anything") == 0.5


def brute_counts(text):
    words = text.split()
    runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    repeated = {k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if line.split()]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_brute_force(spark):
    rng = random.Random(2)
    texts = ["", "a", "é | b\n\na\na \na", " ".join("abcd"[k % 4] for k in range(30)), *(sentence(rng, 40) + "\n" + sentence(rng, 9) for _ in range(20))]
    texts.append("\n".join(texts[5:9] + texts[6:8]))
    rows = quality_rules.text_counts(spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], DOCS)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {k: brute_counts(t) for k, t in enumerate(texts)}


def test_rules_find_poor_texts_and_spare_good_ones(spark, graded):
    docs, labels = tables(spark, graded)
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    assert np.mean([rows[k].kept == bool(q) for k, _, q, _ in graded if not k % 2]) > 0.97
    assert rows[9001].base_failed and rows[9002].base_failed and rows[9003].base_failed
    no_labels = quality_rules.apply_quality_rules(docs, labels.limit(0)).where("kept = base_failed").count()
    assert no_labels == 0


def test_language_model_counts_and_beats_them(spark):
    rng = random.Random(4)
    # Made-up texts in which every word depends on the one before.
    def text():
        k, out = rng.randrange(15), []
        for _ in range(rng.randint(20, 60)):
            k = (k * 2 + rng.choice([0, 0, 0, 1])) % 15
            out.append(WORDS[k].upper() if rng.random() < 0.1 else WORDS[k])
        return " ".join(out)
    rows = [(k, text(), None) for k in range(600)] + [(600, None, None), (601, "unheard", None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.where("doc_id < 400")).collect()}
    tokens = {k: [*(t or "").lower().split(), None] for k, t, _ in rows}
    seen = Counter(w for k in range(400) for w in tokens[k])
    total, distinct = sum(seen.values()), len(seen)
    for k, words in tokens.items():
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert got[k].base_score == pytest.approx(sum(log10((seen[w] + 1) / (total + distinct + 1)) for w in words))
    unseen = range(400, 600)
    assert sum(got[k].score for k in unseen) > 0.8 * sum(got[k].base_score for k in unseen)


def test_next_token_probabilities_add_up_to_one():
    codes = np.random.default_rng(0).integers(0, 2**63, 50).astype(np.uint64) * np.uint64(2)
    counts = np.sort(np.random.default_rng(1).integers(1, 90, 50))[::-1]
    model = language_model.make_table(codes, counts, int(counts.sum()) + 7, 53)
    weights = model.weights + np.random.default_rng(2).normal(0, 1, model.weights.shape).astype(np.float32)
    classes, log_counts, held = language_model.look_up(model, codes)
    likely = language_model.class_probabilities(weights, language_model.features(codes[:1], np.array([0]), len(weights) // 3))[0]
    inside = 10 ** (log_counts - model.log_sizes[classes]) * likely[classes]
    rest = 10 ** model.log_sizes[-1] - (3 + 7 + 1)  # three rare words seen seven times, and the unknown one
    assert held.all() and inside.sum() + likely[-1] == pytest.approx(1, abs=1e-5) and rest == pytest.approx(0, abs=1e-6)


def test_language_model_tells_words_of_one_class_apart(spark):
    rng = random.Random(5)
    # Made-up words, all about equally frequent and far more than there are classes; each is followed by one of two others.
    def text():
        k, out = rng.randrange(640), []
        for _ in range(100):
            k = (k * 2 + rng.randrange(2)) % 640
            out.append(f"w{k}")
        return out
    texts = [text() for _ in range(1500)]
    # The same words in random order: as frequent, but none is likely after the one before.
    mixed = [rng.sample(t, len(t)) for t in texts[1400:]]
    docs = spark.createDataFrame([(k, " ".join(t), None) for k, t in enumerate(texts + mixed)], DOCS)
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.where("doc_id < 1400")).collect()}
    tokens = sum(got[k].n_tokens for k in range(1400, 1500))
    gain = sum(got[k].score - got[k].base_score for k in range(1400, 1500)) / tokens
    # Knowing the class of the next word for certain gains log10(32) at most.
    assert gain > log10(language_model.CLASSES) + 0.2
    assert sum(got[k].score for k in range(1400, 1500)) > sum(got[k].score for k in range(1500, 1600)) + tokens


def test_word_probabilities_add_up_to_one_after_any_history():
    codes = np.random.default_rng(3).integers(0, 2**63, 3000).astype(np.uint64) * np.uint64(2)
    counts = np.sort(np.random.default_rng(4).integers(1, 900, 3000))[::-1]
    by_leaf = np.bincount(language_model._rare_leaf(codes, language_model.RARE_LEAVES), counts + 1, minlength=language_model.RARE_LEAVES)
    model = language_model.make_table(codes[:2000], counts[:2000], int(counts.sum()), 3000, by_leaf)
    model.inner[:] = np.random.default_rng(5).normal(0, 1, len(model.inner))
    model.weights[:] += np.random.default_rng(6).normal(0, 1, model.weights.shape)
    # Each word alone in its text, so that all have the same history.
    starts = np.arange(len(codes))
    classes, _, _ = language_model.look_up(model, codes)
    likely = language_model.class_probabilities(model.weights, language_model.features(codes, starts, len(model.weights) // 3))[starts, classes]
    lengths, *_, gains = language_model.decisions(model, codes, starts)
    within = np.bincount(np.repeat(starts, lengths), gains, minlength=len(codes))
    words = likely * (counts + 1) * 10 ** (within - model.log_sizes[classes])
    assert len(model.ends) - 1 - model.first_rare > 1 and words.sum() == pytest.approx(1, abs=1e-3)


def test_long_words_of_the_same_stretches_differ():
    a, b = b"a" * 4096, b"b" * 4096
    codes = [word_codes(word)[0] for word in (a + b, b + a, a + a, a + b + a, b + a + a)]
    assert len(set(codes)) == len(codes)
    assert (word_codes(b" " + a + b + b" x") == word_codes(a + b + b" X")).all()


def test_tables_and_tasks_grow_with_the_corpus():
    rows = [language_model.feature_rows(total) for total in (0, 10**6, 10**8, 10**10)]
    assert rows == [language_model.LEAST_ROWS, 1000, 10_000, 100_000]
