"""Quality of documents by a regularised quadratic discriminant.

A document becomes a short vector of transformed statistics: shares of character
classes, length, word length and how well the text compresses. For each class the
labelled documents give a mean and a covariance, shrunk towards its diagonal. The
score is the posterior probability of the good class: the difference of the two log
densities, each from a squared Mahalanobis distance under the class's Cholesky
factor, which is computed once.

The fit needs only counts, sums and sums of products, added up over all labelled
documents in Spark; the driver receives one small row for each class. Labels, the
language, the source and the id never enter a score.

Defined results: a missing or empty text is scored as a text of length 0; documents
without a label or whose label is missing do not take part in the fit; a repeated
label row counts as often as it stands there; repeated documents each get a row;
without labels of both classes every score is the share of good labels (1 if there
are none); an empty table gives no rows. Columns other than those named are kept by
``filter_documents`` and ignored by the rest.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejado.llm.tables import documents, free_name, in_fold, labels, schema_with, whole_text
from tejado.llm.word_tokens import slices

THRESHOLD = 0.7
#: Held-out documents: remainder 2 of the id's checksum modulo 4.
FOLDS, HELD_OUT = 4, 2
#: Share of each class covariance that is replaced by its diagonal, and the variance added to every statistic.
SHRINKAGE, FLOOR = 0.1, 0.02

#: Character classes, and the share of each that is assumed of a text before it is seen.
CLASSES = {
    "upper": (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.02),
    "digit": (b"0123456789", 0.003),
    "space": (b" \t\r\x0b\x0c", 0.15),
    "line": (b"\n", 0.005),
    "stop": (b".,;:?", 0.03),
    "mark": (b"!", 0.0005),
    "symbol": (b"#*$%&|<>", 0.0005),
}
#: Bytes that the assumed shares weigh, and the assumed share of a text left by compression.
PRIOR_BYTES, PRIOR_PACKED = 60, 0.5
FEATURES = (*CLASSES, "packed", "length")


def _class_of_byte() -> np.ndarray:
    table = np.full(256, len(CLASSES), np.uint8)
    for i, characters in enumerate(c for c, _ in CLASSES.values()):
        table[list(characters)] = i
    return table


CLASS_OF_BYTE = _class_of_byte()


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text.

    Shares are on a square-root scale, which evens out the variance of counts. The
    assumed shares keep texts of a few characters from being outliers.
    """
    data = [t.encode() for t in pc.fill_null(texts, "").to_pylist()]
    sizes = np.array([len(t) for t in data]) + PRIOR_BYTES
    counts = np.array([np.bincount(CLASS_OF_BYTE[np.frombuffer(t, np.uint8)], minlength=len(CLASSES) + 1) for t in data])
    assumed = PRIOR_BYTES * np.array([share for _, share in CLASSES.values()])
    packed = np.array([len(zlib.compress(t, 1)) - 8 for t in data]) + PRIOR_BYTES * PRIOR_PACKED
    return np.column_stack([np.sqrt((counts[:, :-1] + assumed) / sizes[:, None]), packed / sizes, np.log(sizes) / 10])


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and log weights; index 1 is the good class."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row."""
        logs = [w - 0.5 * np.sum(((x - m) @ f.T) ** 2, axis=1) for m, f, w in zip(self.means, self.factors, self.weights)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
    """The discriminant of two classes from their counts, sums and sums of products."""
    k = sums.shape[1]
    if not counts.all():
        good = float(np.clip((counts[1] + 1e-9) / (counts.sum() + 1e-9), 1e-9, 1 - 1e-9))
        return Discriminant(np.zeros((2, k)), np.zeros((2, k, k)), np.log([1 - good, good]))
    means = sums / counts[:, None]
    factors, weights = [], []
    for n, mean, product in zip(counts, means, products):
        covariance = product / n - np.outer(mean, mean)
        diagonal = np.diag(np.diag(covariance) + FLOOR ** 2)
        root = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * diagonal + FLOOR ** 2 * np.eye(k))
        factors.append(np.linalg.inv(root))
        weights.append(np.log(n / counts.sum()) - np.log(np.diag(root)).sum())
    return Discriminant(means, np.array(factors), np.array(weights))


def fit(docs: DataFrame, labelled: DataFrame) -> Discriminant:
    """The discriminant of all documents that have a label and aren't held out."""
    k = len(FEATURES)

    def measure(batches):
        for batch in batches:
            for part in slices(batch):
                x = statistics(part.column("text")).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.FixedSizeListArray.from_arrays(x.ravel(), k).cast(pa.list_(pa.float32()))], names=["doc_id", "x"])

    def add_up(batches):
        totals = np.zeros((2, 1 + k + k * k))
        for batch in batches:
            x, y = batch.column("x").flatten().to_numpy().reshape(-1, k).astype(float), batch.column("quality").to_numpy()
            for c in (0, 1):
                z = x[y == c]
                totals[c] += np.concatenate([[len(z)], z.sum(0), (z.T @ z).ravel()])
        yield pa.RecordBatch.from_pydict({"class": np.repeat([0, 1], totals.shape[1]), "place": np.tile(np.arange(totals.shape[1]), 2),
                                          "value": totals.ravel()})

    known = labelled.where(F.col("quality").isin(0, 1) & ~in_fold(FOLDS, HELD_OUT)).select("doc_id", "quality")
    # The join with the labels moves a few numbers for each document, not its text.
    measured = docs.select("doc_id", whole_text().alias("text")).mapInArrow(measure, "doc_id bigint, x array<float>")
    rows = (measured.join(known, "doc_id").select("x", "quality").mapInArrow(add_up, "class bigint, place bigint, value double")
            .groupBy("class", "place").agg(F.sum("value").alias("value")).collect())
    totals = np.zeros((2, 1 + k + k * k))
    for r in rows:
        totals[r["class"], r["place"]] = r["value"]
    return discriminant(totals[:, 0], totals[:, 1:k + 1], totals[:, k + 1:].reshape(2, k, k))


def with_scores(docs: DataFrame, model: Discriminant, name: str = "quality_score") -> DataFrame:
    """The documents with their score as column ``name``, which replaces one of that name."""
    columns = [c for c in docs.columns if c != name]

    def score(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in columns], pa.array(model.score(statistics(part.column("text"))))],
                    names=[*columns, name])

    given = docs.select(*columns)
    return given.mapInArrow(score, schema_with(given, name, T.DoubleType()))


def filter_documents(docs: DataFrame, labelled: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score reaches ``threshold``, with their columns."""
    name = free_name(docs, "quality_score")
    scored = with_scores(docs, fit(docs, labelled), name)
    return scored.where(F.col(name) >= threshold).drop(name)


def scored_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents with their quality score; those held out took no part in the fit."""
    docs = documents(spark, table_dir)
    scored = with_scores(docs.select("doc_id", "text"), fit(docs, labels(spark, table_dir)))
    score = F.col("quality_score")
    return scored.select("doc_id", in_fold(FOLDS, HELD_OUT).alias("held_out"), score.alias("score"),
                         (score >= THRESHOLD).cast("int").alias("predicted"))
