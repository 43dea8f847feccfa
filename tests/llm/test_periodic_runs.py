"""Periodic runs against a plain search over all starts and periods."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tejado.llm import periodic_runs


def plain_runs(words):
    """(start, length, period) of all runs, by start and period."""
    out, n = {}, len(words)
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p):
                out.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((s, n, p) for (s, n), p in out.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 9)), max_size=6), min_size=1, max_size=5))
def test_runs_of_several_texts(parts):
    texts = [[w for block, times in text for w in block * times] for text in parts]
    codes = np.array([w for t in texts for w in t], np.int64)
    found = list(zip(*(x.tolist() for x in periodic_runs.find_runs(codes, np.array([len(t) for t in texts])))))
    assert found == [(i, *r) for i, t in enumerate(texts) for r in plain_runs(t)]


def test_extensions():
    rng = np.random.default_rng(1)
    codes = np.concatenate([rng.integers(0, 2, 200), np.tile([0, 1, 1], 60), np.zeros(90, int)])
    a, b = (x.ravel() for x in np.meshgrid(*[np.arange(len(codes))] * 2))
    a, b = a[a != b], b[a != b]
    got = periodic_runs.Extensions(codes).common(a, b)
    text = codes.tolist()
    for i, j, n in list(zip(a.tolist(), b.tolist(), got.tolist()))[::7]:
        assert text[i:i + n] == text[j:j + n] and (max(i, j) + n == len(text) or text[i + n] != text[j + n])


def test_documents(spark, docs_of, odd_rows):
    # Made up for the test: repeated words and groups of words.
    rows = [*odd_rows, (20, "a b c " * 5 + "end"), (21, "x x x x x"), (22, "so  so\tso\nso so so it is"), (23, "\x0b1 2 1 2 1 2 1 2\x0c")]
    got = {(r.doc_id, r.collapsed, r.n_words, tuple(map(tuple, r.runs))) for r in periodic_runs.find_repeats(docs_of(rows)).collect()}
    expected = set()
    for i, t in rows:
        words = [w.decode() for w in (t or "").encode().split()]
        runs = [(0, len(words), 1)] if i == 6 else plain_runs(words)
        expected.add((i, collapsed(words, runs), len(words), tuple(runs)))
    assert got == expected
    assert periodic_runs.find_repeats(docs_of([])).count() == 0


def test_a_long_text_of_one_word_takes_little_time():
    runs = periodic_runs.find_runs(np.zeros(300_000, np.int64), np.array([300_000]))
    assert [x.tolist() for x in runs] == [[0], [0], [300_000], [1]]
