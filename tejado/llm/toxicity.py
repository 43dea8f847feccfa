"""Toxicity of texts by a support vector machine on a string kernel.

Two words are alike as far as they share subsequences of three letters. A
subsequence may skip letters, at a lower weight for each one skipped, so insults
with inserted or left-out characters stay close to the plain word. The kernel of a
text and a landmark word adds up the (sharpened) likeness of its words. The Nyström
method turns these values into coordinates, in which a linear support vector machine
is trained; a logistic curve makes its margin a probability.

Landmarks are the words and word beginnings that set toxic training texts apart most. Training uses a
sample of at most SAMPLE labelled documents, chosen by a hash of their ids; scoring
covers every word of every text. Labels, the language, the source and the id never
enter a score.

Defined results: a missing or empty text has no words and gets the score of such a
text; documents without a label or whose label is missing do not take part in the
training; repeated documents each get a row; without training texts of both classes
every score is the share of toxic labels (0 if there are none); an empty table gives
no rows. Columns other than those named are kept by ``filter_documents`` and ignored
by the rest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejado.llm.tables import documents, free_name, in_fold, labels, schema_with, whole_text
from tejado.llm.word_tokens import slices
from tejado.session import run_dir

THRESHOLD = 0.7
#: Held-out documents: remainder 1 of the id's checksum modulo 3.
FOLDS, HELD_OUT = 3, 1
#: Labelled documents used for training, at most, and landmark words.
SAMPLE, LANDMARKS = 20_000, 96
#: Lengths of word beginnings that may be landmarks.
STEMS = (5, 7)
#: Distances between the letters of a subsequence, and the weight of each letter skipped.
STEPS, SKIP = ((1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1)), 0.5
#: The likeness of two words is raised to this power; values below LEAST count as none.
SHARPNESS, LEAST = 4, 0.01
#: Words compared with the landmarks at once: each takes about a kilobyte for its subsequences.
WORDS_AT_ONCE = 8192
SPACED = r"(^|\s)\w \w \w(\s|$)"
#: Signs that end a word or stand between two, and words that hold one or are spelled letter by letter.
SIGNS = r"[.,;:!?]"
SIGNED = SIGNS + r"|^[\pL\pN]([^\pL\pN\s][\pL\pN]){2,}$"
SPACED_LETTERS = re.compile(r"(?<!\S)(?:\w ){2,}\w(?!\S)")


def subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, code, weight) of every three-letter subsequence of the words, grouped by word.

    Characters are told apart by the last five bits of their code point. The weights
    of a word have a square sum of 1.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int32) & 31
    word = np.repeat(np.arange(len(words), dtype=np.int32), size)
    found = []
    for a, b in STEPS:
        n = len(word) - a - b
        if n <= 0:
            continue
        inside = np.flatnonzero(word[:n] == word[a + b:])
        code = (letters[inside] << 10) | (letters[inside + a] << 5) | letters[inside + a + b]
        found.append((word[inside], code, np.full(len(inside), SKIP ** (a + b - 2), np.float32)))
    if not found:
        return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32)
    word, code, weight = map(np.concatenate, zip(*found))
    norm = np.sqrt(np.bincount(word, weight ** 2, len(words)))
    return word, code, (weight / norm[word]).astype(np.float32)


class Kernel:
    """Values of the string kernel between texts and landmark words."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        word, code, weight = subsequences(landmarks)
        codes = np.unique(code)
        self.row = np.zeros(1 << 15, np.int32)  # row 0: codes that no landmark has
        self.row[codes] = np.arange(1, len(codes) + 1)
        self.table = np.zeros((len(codes) + 1, len(landmarks)), np.float32)
        np.add.at(self.table, (self.row[code], word), weight)
        self.table /= np.maximum(np.sqrt((self.table ** 2).sum(0)), 1e-9)

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words with any likeness to a landmark, and their sharpened likeness to each."""
        parts = [(i, *self._some_words(words[i:i + WORDS_AT_ONCE])) for i in range(0, max(len(words), 1), WORDS_AT_ONCE)]
        return np.concatenate([i + near for i, near, _ in parts]), np.concatenate([values for *_, values in parts])

    def _some_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        word, code, weight = subsequences(words)
        row = self.row[code]
        known = np.flatnonzero(row)
        known = known[np.argsort(word[known], kind="stable")]
        near, values = [], []
        # A word can only be near a landmark if it has enough of its letters' subsequences.
        share = np.bincount(word[known], weight[known] ** 2, len(words))
        known = known[share[word[known]] >= LEAST ** (2 / SHARPNESS)]
        cuts = np.flatnonzero(np.diff(word[known], prepend=-1))
        for i in range(0, len(cuts), 1024):
            part = slice(cuts[i], cuts[i + 1024] if i + 1024 < len(cuts) else len(known))
            rows = known[part]
            like = np.add.reduceat(self.table[row[rows]] * weight[rows, None], cuts[i:i + 1024] - cuts[i], axis=0)
            like = np.minimum(like, 1) ** SHARPNESS
            keep = like.max(1) >= LEAST
            near.append(word[known][cuts[i:i + 1024]][keep])
            values.append(like[keep])
        if not near:
            return np.zeros(0, np.int64), np.zeros((0, len(self.landmarks)), np.float32)
        return np.concatenate(near), np.concatenate(values)

    def signed_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``words``, for words that may have signs inside.

        Such signs are either inserted into a word or stand between two without a space, so the
        larger likeness counts: that of the word without its signs or that of its parts together.
        """
        plain, parts, owner = words.to_pylist(), [], []
        for i in np.flatnonzero(pc.match_substring_regex(words, SIGNED).to_numpy(zero_copy_only=False)).tolist():
            apart = re.split(SIGNS, plain[i])
            parts += apart
            owner += [i] * len(apart)
            plain[i] = re.sub(r"[\W_]", "", plain[i])
        near, values = self.words(plain + parts)
        whole = near < len(plain)
        if whole.all():
            return near, values
        found, place = np.unique(np.concatenate([np.arange(len(plain)), owner]).astype(np.int64)[near], return_inverse=True)
        joined, apart = np.zeros((2, len(found), values.shape[1]), np.float32)
        joined[place[whole]] = values[whole]
        np.add.at(apart, place[~whole], values[~whole])
        return found, np.maximum(joined, apart)

    def texts(self, texts: pa.Array) -> np.ndarray:
        """One row for each text: the logarithm of 1 plus its words' likeness to each landmark, added up."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        spaced = pc.match_substring_regex(texts, SPACED)
        if pc.any(spaced).as_py():
            texts = pc.replace_with_mask(texts, spaced, pa.array(
                [SPACED_LETTERS.sub(lambda m: m.group().replace(" ", ""), t) for t in texts.filter(spaced).to_pylist()], pa.large_string()))
        texts = pc.utf8_trim(pc.replace_substring_regex(texts, SIGNS + r"*\s[\s.,;:!?]*", " "), " .,;:!?")
        lists = pc.split_pattern(pc.utf8_lower(texts), " ")
        coded = lists.flatten().dictionary_encode()
        near, values = self.signed_words(coded.dictionary)
        place = np.zeros(len(coded.dictionary), np.int32)
        place[near] = np.arange(1, len(near) + 1)
        at = place[coded.indices.to_numpy()]
        offsets = lists.offsets.to_numpy().astype(np.int64)
        text = np.searchsorted(offsets - offsets[0], np.flatnonzero(at), side="right") - 1
        at = at[at > 0] - 1
        out = np.zeros((len(texts), len(self.landmarks)), np.float32)
        if len(at):
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(at)]):
                out[text[a]] = values[at[a:b]].sum(0)
        return np.log1p(out)


@dataclass
class Machine:
    """A trained machine: margin = values @ weights + bias, probability = logistic(slope * margin + offset)."""

    kernel: Kernel
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        margin = self.kernel.texts(texts) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500)))


def support_vector_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights (the last is the bias) of the least squared hinge loss, by Newton's method. ``y`` is -1 or 1."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(50):
        active = y * (x @ w) < 1
        a = x[active]
        new = np.linalg.solve(a.T @ a + ridge, a.T @ y[active])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def logistic_curve(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of class 1 given the margin, by Newton's method on smoothed targets."""
    target = np.where(y > 0, (np.sum(y > 0) + 1) / (np.sum(y > 0) + 2), 1 / (np.sum(y < 0) + 2))
    x, w = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def train(kernel: Kernel, values: np.ndarray, toxic: np.ndarray) -> Machine:
    """The machine for kernel values of labelled texts; ``toxic`` is 0 or 1."""
    y = np.where(toxic == 1, 1.0, -1.0)
    among, near = np.eye(len(kernel.landmarks)), kernel.words(kernel.landmarks)
    among[near[0]] = near[1]
    size, axes = np.linalg.eigh((among + among.T) / 2)
    root = axes / np.sqrt(np.maximum(size, 1e-2))  # Nyström coordinates: values @ root
    w = support_vector_machine(values @ root, y)
    weights = root @ w[:-1]
    return Machine(kernel, weights, float(w[-1]), *logistic_curve(values @ weights + w[-1], y))


def fit(docs: DataFrame, labelled: DataFrame) -> Machine:
    """The machine trained on labelled documents that aren't held out."""
    spark = docs.sparkSession
    known = labelled.where(F.col("toxic").isin(0, 1) & ~in_fold(FOLDS, HELD_OUT)).select("doc_id", "toxic")
    path = run_dir(spark, "toxicity_sample")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE)
    # At most SAMPLE ids and labels, so they go to the texts and not the texts to them.
    docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic").write.parquet(path)
    sample = spark.read.parquet(path)
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        p = min(max(n.get(1, 0) / max(sum(n.values()), 1), 1e-9), 1 - 1e-9)
        return Machine(Kernel(["none"]), np.zeros(1), 0.0, 0.0, float(np.log(p / (1 - p))))
    # Inflected words share their beginnings, which even a small sample shows often.
    forms = F.transform(F.array_distinct(F.split(F.lower("text"), r"[\s.,;:!?]+")),
                        lambda w: F.array(w, *[F.substring(w, 1, n) for n in STEMS]))
    words = F.explode(F.array_distinct(F.flatten(forms))).alias("word")
    counts = sample.select("toxic", words).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
    lift = F.log(((F.col("toxic") + 0.5) / n[1]) / ((F.col("clean") + 0.5) / n[0]))
    top = counts.where(F.length("word") >= 3).orderBy((F.col("toxic") * lift).desc(), "word").limit(LANDMARKS)
    kernel = Kernel([r["word"] for r in top.collect()])

    def measure(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(kernel.texts(part.column("text"))), pa.list_(pa.float32())), part.column("toxic")],
                    names=["values", "toxic"])

    rows = sample.mapInArrow(measure, "values array<float>, toxic int").toArrow()  # SAMPLE rows at most
    values = rows["values"].combine_chunks().flatten().to_numpy().reshape(-1, len(kernel.landmarks))
    return train(kernel, values.astype(float), rows["toxic"].to_numpy())


def with_scores(docs: DataFrame, machine: Machine, name: str = "toxicity_score") -> DataFrame:
    """The documents with their score as column ``name``, which replaces one of that name."""
    columns = [c for c in docs.columns if c != name]

    def score(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in columns], pa.array(machine.score(part.column("text")), pa.float64())],
                    names=[*columns, name])

    given = docs.select(*columns)
    return given.mapInArrow(score, schema_with(given, name, T.DoubleType()))


def filter_documents(docs: DataFrame, labelled: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score stays below ``threshold``, with their columns."""
    name = free_name(docs, "toxicity_score")
    scored = with_scores(docs, fit(docs, labelled), name)
    return scored.where(F.col(name) < threshold).drop(name)


def scored_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents with their toxicity score; those held out took no part in the training."""
    docs = documents(spark, table_dir)
    scored = with_scores(docs.select("doc_id", "text"), fit(docs, labels(spark, table_dir)))
    score = F.col("toxicity_score")
    return scored.select("doc_id", in_fold(FOLDS, HELD_OUT).alias("held_out"), score.alias("score"),
                         (score >= THRESHOLD).cast("int").alias("predicted"))
