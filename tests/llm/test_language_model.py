"""The window network: windows and sums against a plain computation, and its scores against damaged texts."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tejado.llm import language_model as lm
from tejado.llm.tables import documents


@pytest.fixture(scope="module")
def network(spark, folder_of):
    return lm.fit(documents(spark, folder_of("sf0.01")).where("doc_id % 4 <> 0"))


def plain_windows(text):
    padded = [0] * lm.SIDE + [b + 1 for b in text.encode()] + [0] * lm.SIDE
    return [padded[i:i + 2 * lm.SIDE + 1] for i in range(len(text.encode()))]


def test_windows_stay_within_their_text():
    texts = ["abc", None, "", "aé", "c"]
    window, ends = lm.windows(pa.array(texts))
    assert window.tolist() == [sum(x << 9 * k for k, x in enumerate(reversed(w))) for t in texts for w in plain_windows(t or "")]
    assert ends.tolist() == [0, 3, 3, 3, 6, 7]


def test_scores_are_sums_of_log_probabilities(docs_of, network):
    texts = ["The end.", "x", "añb ñ"]
    inputs, outputs = network.inputs.astype(float), network.outputs.astype(float)
    want = {}
    for i, t in enumerate(texts):
        total = 0
        for w in plain_windows(t):
            masked = w.pop(lm.SIDE)
            hidden = np.tanh(sum(inputs[k * lm.TOKENS + x] for k, x in enumerate(w)) + network.shift)
            p = np.exp(hidden @ outputs + network.level)
            total += math.log(p[masked] / p.sum())
        want[i] = total
    got = {r.doc_id: r.log_likelihood for r in lm.score(docs_of(list(enumerate(texts))), network).collect()}
    assert got == pytest.approx(want, rel=1e-3)


def test_held_out_texts_beat_damaged_ones(spark, folder_of, docs_of, network):
    held = documents(spark, folder_of("sf0.01")).where("doc_id % 4 = 0 AND length(text) > 200").collect()
    rng = random.Random(1)
    # Damaged on purpose for the test: characters or words in random order.
    letters = [(r.doc_id, "".join(rng.sample(r.text, len(r.text)))) for r in held]
    words = [(r.doc_id, " ".join(rng.sample(r.text.split(" "), len(r.text.split(" "))))) for r in held]
    plain, mixed, reordered = ({r.doc_id: r for r in lm.score(docs_of(rows), network).collect()} for rows in (
        [(r.doc_id, r.text) for r in held], letters, words))
    better = [plain[i].mean_log_likelihood > mixed[i].mean_log_likelihood for i in plain]
    assert sum(better) > 0.97 * len(better)
    assert sum(plain[i].mean_log_likelihood > reordered[i].mean_log_likelihood for i in plain) > 0.8 * len(plain)
    data = "".join(r.text for r in held).encode()
    entropy = sum(n / len(data) * math.log(n / len(data)) for n in np.bincount(np.frombuffer(data, np.uint8)).tolist() if n)
    assert sum(r.log_likelihood for r in plain.values()) / len(data) > 0.75 * entropy


def test_junk_scores_below_sentences(docs_of, network):
    # Made-up rows: a sentence, then rare scripts and repeated signs.
    texts = ["That was the rest of the end, and there is nothing in it.", "日本語の文章です。これは試験です。" * 3, "§" * 80, "ab" * 40, "~|~|" * 20, "7f3#k9$Qz!" * 8]
    first, *junk = lm.score(docs_of(list(enumerate(texts))), network).orderBy("doc_id").collect()
    assert all(r.mean_log_likelihood < first.mean_log_likelihood for r in junk), [first, *junk]


def test_odd_rows(docs_of, odd_rows):
    docs = docs_of(odd_rows)
    rows = lm.score(docs, lm.fit(docs)).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(len((t or "").encode()) for _, t in odd_rows)
    assert all((r.mean_log_likelihood is None) == (r.n_tokens == 0) and np.isfinite(r.log_likelihood) for r in rows)
    empty = docs_of([])
    assert lm.score(empty, lm.fit(empty)).collect() == []
