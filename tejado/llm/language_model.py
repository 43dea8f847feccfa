"""Pseudo-likelihood of texts under a bidirectional window network.

Tokens are the bytes of a text, so that no character stands for another, and one token
beyond both ends. A small network predicts each byte from its neighbours on both sides,
the byte itself being masked. The score of a text is the sum of the logarithms of these
conditional probabilities.

The network is trained in numpy on every window of every document. Each distinct window
is counted over the corpus first; the counted windows are dealt out by hash, each task
trains on its part, and the tasks' weights are averaged, in several rounds. What is
counted and shuffled grows with the corpus; the driver only sees the network's weights.

Defined results: a missing or empty text has no tokens, a log-likelihood of 0 and no
mean; repeated rows count as often as they occur and each get a row; an empty table
gives no rows; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.llm.tables import documents, whole_text
from tejado.llm.word_tokens import slices
from tejado.session import run_dir

#: Tokens: 0 beyond the text, then the bytes. A window is one number, with so many bits for each token in it.
TOKENS, BITS = 257, 9
#: Neighbours on each side that the network sees.
SIDE = 3
HIDDEN = 48
#: Bytes of text handled at once: each takes some dozens of bytes on the way to its window.
SLICE_BYTES = 2_000_000
#: Windows whose probabilities a worker keeps; beyond it the store starts anew. It changes speed, never scores.
STORE_WINDOWS = 3_000_000
ROUNDS, PASSES, BATCH, RATE = 3, 1, 1024, 4e-3


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values and how often each occurs."""
    coded = pa.array(values).dictionary_encode()
    return coded.dictionary.to_numpy(), np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The window around every byte of all texts, and the offsets of each text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    # Texts are set apart by SIDE zeros, so no window reaches into another text.
    at = np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes) * SIDE + SIDE
    spread = np.zeros(len(data) + (len(sizes) + 1) * SIDE, np.int64)
    spread[at] = data
    spread[at] += 1
    window = np.zeros(len(data), np.int64)
    for step in range(-SIDE, SIDE + 1):
        window <<= BITS
        window |= spread[at + step]
    return window, np.concatenate([[0], np.cumsum(sizes)])


class Network:
    """One hidden layer over the tokens on both sides of a masked one; all weights in one array."""

    SHAPES = ((2 * SIDE * TOKENS, HIDDEN), (HIDDEN,), (HIDDEN, TOKENS), (TOKENS,))

    def __init__(self, weights: np.ndarray | None = None):
        sizes = [int(np.prod(s)) for s in self.SHAPES]
        if weights is None:
            weights = np.random.default_rng(3).normal(0, 0.1, sum(sizes))
        self.weights = np.array(weights, np.float32)
        parts = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.inputs, self.shift, self.outputs, self.level = (p.reshape(s) for p, s in zip(parts, self.SHAPES))

    @staticmethod
    def split(window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of ``inputs`` that belong to the neighbours, and the masked token."""
        tokens = [(window >> BITS * k) & (1 << BITS) - 1 for k in range(2 * SIDE, -1, -1)]
        masked = tokens.pop(SIDE)
        return np.stack([t + TOKENS * i for i, t in enumerate(tokens)], axis=1), masked

    def hidden(self, rows: np.ndarray) -> np.ndarray:
        return np.tanh(sum(self.inputs[rows[:, i]] for i in range(rows.shape[1])) + self.shift)

    def forward(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = self.hidden(rows)
        scores = hidden @ self.outputs + self.level
        scores -= scores.max(1, keepdims=True)
        return hidden, scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def log_probability(self, window: np.ndarray) -> np.ndarray:
        """Of each window's masked token, given its neighbours."""
        out = np.zeros(len(window), np.float32)
        # Hidden values lie within 1, which bounds all scores; below 80 none of their exponentials overflows.
        level = self.level - max(0, (np.abs(self.outputs).sum(0) + self.level).max() - 80)
        for i in range(0, len(window), 2048):
            rows, masked = self.split(window[i:i + 2048])
            scores = self.hidden(rows) @ self.outputs
            scores += level
            chosen = scores[np.arange(len(masked)), masked]
            out[i:i + 2048] = chosen - np.log(np.exp(scores, out=scores).sum(1))
        return out

    def train(self, window: np.ndarray, weight: np.ndarray, seed: int) -> None:
        """Adam steps on the weighted cross-entropy, PASSES times over the windows."""
        rng, step = np.random.default_rng(seed), 0
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for _ in range(PASSES):
            order = rng.permutation(len(window))
            for i in range(0, len(order), BATCH):
                rows, masked = self.split(window[order[i:i + BATCH]])
                share = weight[order[i:i + BATCH]].astype(np.float32)
                share = (share / share.sum())[:, None]
                hidden, log_p = self.forward(rows)
                wrong = np.exp(log_p)
                wrong[np.arange(len(masked)), masked] -= 1
                wrong *= share
                back = (wrong @ self.outputs.T) * (1 - hidden ** 2)
                given = np.zeros((len(rows), self.inputs.shape[0]), np.float32)
                given[np.arange(len(rows))[:, None], rows] = 1
                slope = np.concatenate([(given.T @ back).ravel(), back.sum(0), (hidden.T @ wrong).ravel(), wrong.sum(0)])
                step += 1
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                self.weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)


class KnownWindows:
    """Log-probabilities of the windows that this Python worker has met, kept across tasks of one network."""

    _last: KnownWindows | None = None

    def __init__(self, network: Network):
        self.network = network
        self.windows, self.values = np.zeros(0, np.int64), np.zeros(0, np.float32)

    @classmethod
    def of(cls, network: Network) -> KnownWindows:
        if cls._last is None or not np.array_equal(cls._last.network.weights, network.weights):
            cls._last = cls(network)
        return cls._last

    def log_probability(self, window: np.ndarray) -> np.ndarray:
        """Of different windows in ascending order."""
        place = np.searchsorted(self.windows, window)
        known = place < len(self.windows)
        known[known] = self.windows[place[known]] == window[known]
        out = np.empty(len(window), np.float32)
        out[known] = self.values[place[known]]
        new, out[~known] = window[~known], self.network.log_probability(window[~known])
        if len(self.windows) + len(new) > STORE_WINDOWS:
            self.windows, self.values = new, out[~known]
        else:
            self.windows = np.insert(self.windows, place[~known], new)
            self.values = np.insert(self.values, place[~known], out[~known])
        return out


def count_windows(docs: DataFrame) -> DataFrame:
    """Every distinct window of all documents with the number of its occurrences."""

    def count(batches):
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                window, n = counted(windows(part.column("text"))[0])
                yield pa.RecordBatch.from_arrays([pa.array(window), pa.array(n)], names=["window", "n"])

    return (docs.select(whole_text().alias("text")).mapInArrow(count, "window bigint, n bigint")
            .groupBy("window").agg(F.sum("n").alias("n")))


def train(counts: DataFrame) -> Network:
    """The network after ROUNDS of training on all parts of ``counts`` and averaging.

    A part's weights count by the root of its windows' occurrences, which keeps frequent
    windows from drowning the others.
    """
    network = Network()
    for round_no in range(ROUNDS):
        start = network.weights

        def improve(batches, start=start, round_no=round_no):
            parts = [(b.column("window").to_numpy(), b.column("n").to_numpy()) for b in batches if b.num_rows]
            if parts:
                window, n = (np.concatenate(x) for x in zip(*parts))
                own, weight = Network(start), np.sqrt(n)
                own.train(window, weight, round_no)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(own.weights), dtype=np.int32)), pa.array(own.weights * weight.sum()),
                     pa.array(np.full(len(own.weights), weight.sum()))], names=["place", "value", "weight"])

        rows = (counts.mapInArrow(improve, "place int, value double, weight double")
                .groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toArrow())
        if not rows.num_rows:
            break
        weights = np.zeros(len(start), np.float32)
        weights[rows["place"].to_numpy()] = rows["value"].to_numpy()
        network = Network(weights)
    return network


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id``, the number of tokens, their summed log-probability and its mean."""

    def measure(batches):
        known = KnownWindows.of(network)
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                window, ends = windows(part.column("text"))
                coded = pa.array(window).dictionary_encode()
                different = coded.dictionary.to_numpy()
                order = np.argsort(different)
                values = np.empty(len(different))
                values[order] = known.log_probability(different[order])
                values = values[coded.indices.to_numpy()]
                sums = np.diff(np.concatenate([[0.0], np.cumsum(values)])[ends])
                n = np.diff(ends)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), pa.array(sums), pa.array(sums / np.maximum(n, 1), mask=n == 0)],
                    names=["doc_id", "n_tokens", "log_likelihood", "mean_log_likelihood"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        measure, "doc_id bigint, n_tokens bigint, log_likelihood double, mean_log_likelihood double")


def fit(docs: DataFrame) -> Network:
    """The network of a corpus."""
    path = run_dir(docs.sparkSession, "windows")
    count_windows(docs).write.parquet(path)
    return train(docs.sparkSession.read.parquet(path))


def scored_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents scored by a network trained on all of them."""
    docs = documents(spark, table_dir)
    return score(docs, fit(docs))
