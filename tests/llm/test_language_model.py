"""The recurrent language model: gradients, exact word statistics, and what it gains on held-out documents."""

import os
import re
from collections import Counter
from math import log10

import numpy as np
import pytest

from candela.llm import language_model as lm
from candela.llm.common import read, remainder


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    net = lm.Network(np.ones(100))
    net.weights = {k: rng.normal(0, 0.3, v.shape) for k, v in net.weights.items()}
    before, targets = rng.integers(0, 6, (5, 4)), rng.integers(0, 60, (5, 4))
    state = rng.normal(0, 1, (4, lm.HIDDEN))
    _, gradients, _ = net.gradients(state, before, targets)
    for name, weights in net.weights.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), weights.shape)
        losses = []
        for step in (1e-3, -2e-3):
            weights[at] += step
            losses.append(net.gradients(state, before, targets)[0])
        weights[at] += 1e-3
        assert gradients[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=1e-2)


def test_scores_of_stored_documents(spark):
    docs = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").select("doc_id", "text")
    found = lm.score(docs, docs.where(remainder("doc_id", 10) != 0)).toPandas().set_index("doc_id")
    texts = docs.withColumn("held_out", remainder("doc_id", 10) == 0).toPandas().set_index("doc_id")
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text)) + ["\n"]
    counts = Counter(word for text in texts.text[~texts.held_out] for word in split(text))
    n, v = counts.total(), len(counts)
    for i in texts.index[texts.held_out][:30]:
        words = split(texts.text[i])
        assert found.n_tokens[i] == len(words) and found.train_tokens[i] == n
        assert found.n_known[i] == sum(word in counts for word in words)
        assert found.base_score[i] == pytest.approx(sum(log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
    held_out = found[texts.held_out.reindex(found.index)]
    assert held_out.score.sum() > held_out.base_score.sum()


def test_probabilities_add_up_and_odd_rows(spark):
    training = spark.createDataFrame([(1, "a b a", "x"), (2, None, "x"), (3, "A c", "x")], "doc_id long, text string, score string")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(["a", "b", "c", None, "", "zz", "zz"])], "doc_id long, text string, n_tokens string")
    found = {r.doc_id: r for r in lm.score(docs, training).collect()}
    assert len(found) == 7 and found[5].score == found[6].score and found[3].score == found[4].score
    assert [found[i].n_tokens for i in range(7)] == [2, 2, 2, 1, 1, 2, 2]
    assert 10 ** found[3].score + sum(10 ** found[i].score for i in (0, 1, 2, 5)) <= 1
    assert lm.score(docs.limit(0), training).count() == 0
    assert lm.score(docs, training.limit(0)).count() == 7


def test_every_text_and_word_is_learned_from(spark):
    docs = spark.createDataFrame([(i, "tick tock " * 1000) for i in range(30)], "doc_id long, text string")
    found = lm.score(docs, docs).first()
    assert found.score > 0.9 * found.base_score  # only the network knows that the words take turns

    words = lm.Network(np.ones(100)).train([np.zeros(1, np.uint16), np.arange(50, dtype=np.uint16), np.arange(5000, dtype=np.uint16) % 90])
    assert words == 49 + 4999


def test_texts_score_the_same_alone_and_in_groups(monkeypatch):
    monkeypatch.setattr(lm, "TOGETHER", 3)
    rng = np.random.default_rng(2)
    net = lm.Network(np.ones(100))
    net.weights = {k: rng.normal(0, 0.3, v.shape).astype(np.float32) for k, v in net.weights.items()}
    texts = [rng.integers(0, 100, n).astype(np.int32) for n in (5, 1, 40, 7, 7, 2, 19)]
    assert net.score(texts) == pytest.approx([net.score([text])[0] for text in texts], rel=1e-5)
    assert len(net.score([])) == 0
