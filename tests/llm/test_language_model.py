"""Counts and base scores against plain sums, slopes against differences, and the total probability."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from releaselab.llm import language_model as lm


def test_counts_and_base_scores_equal_plain_sums(make_docs, odd_texts):
    docs = make_docs(odd_texts)
    words = [[*(t or "").encode().lower().split(), None] for t in odd_texts]
    counts = Counter(w for i, x in enumerate(words) if i % 4 for w in x)
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in lm.score_documents(docs, docs.where("doc_id % 4 != 0")).collect()}
    for i, x in enumerate(words):
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in x)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(x), sum(counts[w] > 0 for w in x), total)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert got[i].score < 0


def test_rare_words_are_joined(make_docs, odd_texts, monkeypatch):
    docs = make_docs(odd_texts)
    whole = {r.doc_id: r for r in lm.score_documents(docs, docs).collect()}
    monkeypatch.setattr(lm, "AT_HAND", 100)
    joined = {r.doc_id: r for r in lm.score_documents(docs, docs).collect()}
    for i in whole:
        assert joined[i].n_known == whole[i].n_known
        assert joined[i].base_score == pytest.approx(whole[i].base_score, rel=1e-9)


@pytest.fixture(scope="module")
def known():
    counts = np.arange(lm.FREQUENT, 0, -1)
    return lm.Vocabulary(np.arange(lm.FREQUENT, dtype=np.uint64), counts, np.arange(lm.FREQUENT), np.full(lm.ENDINGS, 500.0),
                         counts + lm.SMOOTHING, int(counts.sum()) + 500 * lm.ENDINGS, lm.FREQUENT + 900)


def test_slopes_equal_differences(known):
    pick = np.random.default_rng(1)
    net = lm.Network(lm.Network.begin(known).flat.astype(np.float64))
    net.to_class[:], net.to_word[:] = pick.normal(0, 0.3, net.to_class.shape), pick.normal(0, 0.3, net.to_word.shape)
    words = np.hstack([np.full((6, 1), lm.INPUTS), pick.integers(0, lm.INPUTS, (6, 5))])

    def loss():
        bounds = np.arange(7) * 5
        return -lm.read_through(net, words[:, 1:].ravel(), bounds).mean()

    slopes = net.slopes(words)
    for at in pick.choice(np.flatnonzero(np.abs(slopes) > 1e-4), 40):
        old = net.flat[at]
        net.flat[at] = old + 1e-3
        high = loss()
        net.flat[at] = old - 1e-3
        assert slopes[at] == pytest.approx((high - loss()) / 2e-3, rel=0.05, abs=2e-5)
        net.flat[at] = old


def test_probabilities_of_all_next_words_sum_to_one(known):
    net = lm.Network.begin(known)
    state = np.random.default_rng(2).normal(0, 1, (1, lm.STATE)).astype(np.float32)
    total = np.exp(net.likelihood(np.repeat(state, lm.INPUTS, 0), np.arange(lm.INPUTS))).sum()
    assert total == pytest.approx(1, abs=1e-4)


def test_the_state_is_carried_over_windows(known):
    net = lm.Network.begin(known)
    net.to_class[:] = np.random.default_rng(3).normal(0, 0.5, net.to_class.shape)
    words = np.random.default_rng(4).integers(0, lm.INPUTS, 3 * lm.WINDOW + 5)
    both = lm.read_through(net, np.concatenate([words[:7], words]), np.array([0, 7, 7 + len(words)]))
    changed = words.copy()
    changed[0] = (changed[0] + 1) % lm.INPUTS
    other = lm.read_through(net, changed, np.array([0, len(words)]))
    assert both[7:] == pytest.approx(lm.read_through(net, words, np.array([0, len(words)])), rel=1e-4)
    assert not np.allclose(other[1:lm.WINDOW], both[8:7 + lm.WINDOW])


def test_tokens_end_every_text():
    hashes, _, bounds = lm.tokens(pa.array(["a b", None, "", "B"]))
    assert bounds.tolist() == [0, 3, 4, 5, 7] and hashes[1] == hashes[5] and (hashes[[2, 3, 4, 6]] == lm.END).all()


def windows_by_round(texts, known):
    class Held:
        value = known
    read = [b for b in lm._as_read(Held)([pa.RecordBatch.from_arrays([texts], ["t"])])]
    return [[r for b in lm._windows(turn)(read) for r in b.column(1).to_pylist()] for turn in range(lm.ROUNDS)]


def test_every_window_trains_in_one_round(known):
    texts = pa.array([" ".join(f"x{i}" for i in range(n)) for n in (0, 5, lm.WINDOW - 1, lm.WINDOW, 5000)])
    rounds = windows_by_round(texts, known)
    _, endings, bounds = lm.tokens(texts)
    want = []
    for low, high in zip(bounds, bounds[1:], strict=False):
        whole = np.concatenate([[lm.INPUTS], lm.FREQUENT + endings[low:high], [lm.PADDING] * (-(high - low) % lm.WINDOW)]).astype(np.int16)
        want += [whole[k:k + lm.WINDOW + 1].tobytes() for k in range(0, len(whole) - 1, lm.WINDOW)]
    assert sorted(sum(rounds, [])) == sorted(want)
    assert max(map(len, rounds)) - min(map(len, rounds)) <= 3


def test_padding_changes_no_slope(known):
    net = lm.Network.begin(known)
    net.to_class[:] = np.random.default_rng(5).normal(0, 0.3, net.to_class.shape)
    words = np.random.default_rng(6).integers(0, lm.INPUTS, (4, 8))
    padded = np.hstack([words, np.full((4, 5), lm.PADDING)])
    assert net.slopes(padded) == pytest.approx(net.slopes(words), abs=1e-6)


def test_short_texts_train_the_network(make_docs):
    docs = make_docs(["one two three"] * 40)
    known = lm.vocabulary(lm.count_words(docs.select("text")))
    assert not np.array_equal(lm.train_network(docs.select("text"), known).flat, lm.Network.begin(known).flat)


@pytest.mark.parametrize("size", [1, 300])
def test_likelihood_holds_for_scores_of_any_size(size):
    pick = np.random.default_rng(5)
    net = lm.Network(pick.normal(0, size, sum(int(np.prod(s)) for s in lm.Network.shapes)).astype(np.float32))
    states, targets = pick.uniform(-1, 1, (50, lm.STATE)).astype(np.float32), pick.integers(0, lm.INPUTS, 50)
    for state, target, found in zip(states, targets, net.likelihood(states, targets), strict=True):
        frequent = target < lm.FREQUENT
        scores = state.astype(float) @ net.to_class + net.class_bias
        expected = scores[target // lm.GROUP if frequent else target - lm.FREQUENT + lm.FREQUENT // lm.GROUP] - np.logaddexp.reduce(scores)
        if frequent:
            low = target // lm.GROUP * lm.GROUP
            scores = net.to_word[low:low + lm.GROUP] @ state.astype(float) + net.word_bias[low:low + lm.GROUP]
            expected += scores[target % lm.GROUP] - np.logaddexp.reduce(scores)
        assert found == pytest.approx(expected, rel=1e-4, abs=1e-3)
