"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

A score is an inner product. For each anchor the best rows of its own label are its
positives. For each of these, the best rows of other labels are wanted whose score lies in
a window below that of the positive.

1. Rows are dealt into blocks of some thousand. Each block becomes a cover tree and is
   stored as one row. Vectors get one more component, which makes them equally long; an
   inner product then depends only on the angle to the anchor. A node covers rows within an
   angle of its centre, and its children's centres lie further apart than half that angle.
2. Anchors are packed into rows too, and each pack meets each block by its number.
3. A search takes the node with the highest possible score first. Angles bound all scores
   below a node, so nodes outside an anchor's window, or below what was found already, are
   skipped. Rows that are left are scored exactly.
4. The best rows of all blocks are merged, with a first choice made before the shuffle.

Results are exact. The work for the anchors grows with anchors times blocks, less what the
trees skip: much in clustered data, little among random directions.

Defined results: rows without an id, label or vector, or with a component that is missing
or not finite, take no part; of rows with the same id the least one does; equal scores are
ordered by id; an anchor without positives gives no rows, nor does an empty table. Other
columns are ignored. All vectors must have the same length.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejado.session import run_dir

#: Rows of a tree, anchors of a pack, and rows from which a node is divided further.
BLOCK, PACK, LEAF = 4096, 512, 128
#: Angles are taken to be this much wider, for rounding.
SLACK = 1e-6

ROWS = ("ids", "bigint"), ("labels", "int"), ("vectors", "double")
NODES = ("first", "int"), ("own", "int"), ("end", "int"), ("after", "int"), ("centre", "int"), ("angle", "double")
TREE = ", ".join(f"{n} array<{t}>" for n, t in (*ROWS, *NODES))
QUERIES = "query bigint, anchor_id bigint, label int, vector array<double>, low double, high double"
PACKED = "queries array<bigint>, anchors array<bigint>, anchor_labels array<int>, anchor_vectors array<double>, lows array<double>, highs array<double>"


def usable(rows: DataFrame, vector: str, row_id: str, label: str) -> DataFrame:
    """(id, label, vector) of the rows that take part."""
    rows = rows.select(F.col(row_id).cast("bigint").alias("id"), F.col(label).cast("int").alias("label"),
                       F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.label", "r.vector")


class CoverTree:
    """A cover tree over the rows of a block. A node's own rows come first, then those of its children."""

    def __init__(self, ids, labels, vectors, first, own, end, after, centre, angle):
        self.ids, self.labels, self.vectors = ids, labels, vectors.reshape(len(ids), -1)
        self.first, self.own, self.end, self.after, self.centre, self.angle = first, own, end, after, centre, angle
        self.length = float(np.sqrt((self.vectors ** 2).sum(1).max(initial=0)))

    @classmethod
    def over(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        squares = (vectors ** 2).sum(1)
        longest = squares.max(initial=0) or 1.0
        unit = np.column_stack([vectors, np.sqrt(np.maximum(longest - squares, 0))]) / math.sqrt(longest)
        order, nodes = [], []

        def grow(rows: np.ndarray, begin: int) -> None:
            """Add the node whose centre is the first of ``rows``."""
            angle = float(np.arccos(np.clip((unit[rows] @ unit[rows[0]]).min(), -1, 1))) + SLACK
            own, children, left = [rows], [], rows[:0]
            if len(rows) > LEAF and angle > 4 * SLACK:
                own, left = [], rows
            while len(left):
                near = unit[left] @ unit[left[0]] >= math.cos(angle / 2)
                near[0] = True
                (children if near.sum() > LEAF else own).append(left[near])
                left = left[~near]
            at, own_rows = len(nodes), np.concatenate([*own, rows[:0]])
            nodes.append([begin, len(own_rows), begin + len(rows), 0, 0, angle])
            order.append(own_rows)
            place = begin + len(own_rows)
            centres = []
            for child in children:
                centres.append((len(nodes), child[0]))
                grow(child, place)
                place += len(child)
            nodes[at][3] = len(nodes)
            nodes[at][4] = rows[0]

        grow(np.arange(len(ids)), 0)
        order = np.concatenate(order)
        first, own, end, after, centre, angle = (np.array(x) for x in zip(*nodes))
        return cls(ids[order], labels[order], vectors[order].ravel(), first, own, end, after, np.argsort(order)[centre], angle)

    def bounds(self, node: np.ndarray, queries: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and highest score that a row below each node can have, by query and node."""
        scale = np.maximum(lengths * self.length, 1e-300)[:, None]
        turn = np.arccos(np.clip(queries @ self.vectors[self.centre[node]].T / scale, -1, 1))
        slack = scale * 1e-9
        return (scale * np.cos(np.minimum(turn + self.angle[node], math.pi)) - slack,
                scale * np.cos(np.maximum(turn - self.angle[node], 0)) + slack)

    def best(self, vectors, labels, anchors, low, high, *, same: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, score, id) of the ``k`` best rows of each query, within its window and of its label or not."""
        lengths = np.sqrt((vectors ** 2).sum(1))
        found = np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64)
        least = np.full(len(vectors), -math.inf)  # the k-th best score so far
        everyone = np.arange(len(vectors))
        heap = [(-math.inf, 0, everyone, np.full(len(vectors), math.inf))]
        while heap:
            _, node, who, top = heapq.heappop(heap)
            who = who[top >= np.maximum(low, least)[who]]
            if not len(who):
                continue
            rows = slice(self.first[node], self.first[node] + self.own[node])
            if self.own[node]:
                scores = vectors[who] @ self.vectors[rows].T
                fits = (scores >= low[who, None]) & (scores <= high[who, None]) & (self.ids[rows] != anchors[who, None])
                fits &= (self.labels[rows] == labels[who, None]) == same
                scores[~fits] = -math.inf
                bar = least[who]
                if scores.shape[1] > k:
                    bar = np.maximum(bar, np.partition(scores, -k, axis=1)[:, -k])
                q, r = np.nonzero(fits & (scores >= bar[:, None]))
                found = tuple(np.concatenate(x) for x in zip(found, (who[q], scores[q, r], self.ids[rows][r])))
                order = np.lexsort((found[2], -found[1], found[0]))
                query = found[0][order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                found = tuple(x[order[place < k]] for x in found)
                full = place[place < k] == k - 1
                least[found[0][full]] = found[1][full]
            child = node + 1
            children = []
            while child < self.after[node]:
                children.append(child)
                child = self.after[child]
            if children:
                bottom, top = self.bounds(np.array(children), vectors[who], lengths[who])
                for j, child in enumerate(children):
                    inside = (top[:, j] >= np.maximum(low, least)[who]) & (bottom[:, j] <= high[who])
                    if inside.any():
                        heapq.heappush(heap, (-float(top[inside, j].max()), child, who[inside], top[inside, j]))
        return found


def _parts(batches, size: int):
    """The rows of all batches in parts of ``size``."""
    held, n = [], 0
    for batch in batches:
        while batch.num_rows:
            held.append(batch.slice(0, size - n))
            n += held[-1].num_rows
            batch = batch.slice(held[-1].num_rows)
            if n == size:
                yield pa.Table.from_batches(held).combine_chunks()
                held, n = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _column(table: pa.Table, name: str) -> np.ndarray:
    column = table.column(name).chunk(0)
    return (column.flatten() if pa.types.is_list(column.type) else column).to_numpy(zero_copy_only=False)


def _as_row(columns: dict[str, tuple[np.ndarray, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, t))
                                       for x, t in columns.values()], names=list(columns))


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}


def trees(rows: DataFrame) -> DataFrame:
    """The rows (id, label, vector) as cover trees, one for each row of the result."""
    def build(batches):
        for part in _parts(batches, 2 * BLOCK):
            t = CoverTree.over(_column(part, "id"), _column(part, "label"), _column(part, "vector").reshape(part.num_rows, -1))
            yield _as_row({n: (getattr(t, n).ravel(), _ARROW[kind]) for n, kind in (*ROWS, *NODES)})

    return rows.mapInArrow(build, TREE)


def packs(queries: DataFrame) -> DataFrame:
    """Queries in packs, one for each row of the result."""
    names = [c.split()[0] for c in QUERIES.split(", ")]
    kinds = [c.split("<")[1][:-1] for c in PACKED.split(", ")]

    def pack(batches):
        for part in _parts(batches, PACK):
            yield _as_row({out.split()[0]: (_column(part, n), _ARROW[kind]) for out, n, kind in zip(PACKED.split(", "), names, kinds)})

    return queries.select(*names).repartition(max(1, -(-queries.count() // PACK))).mapInArrow(pack, PACKED)


def search(queries: DataFrame, blocks: DataFrame, n_blocks: int, *, same: bool, k: int) -> DataFrame:
    """(query, place, id, score): the ``k`` best rows of each query over all blocks, places from 1.

    ``blocks`` are trees with a number ``block`` from 0 to ``n_blocks`` - 1. ``same`` asks for rows of the
    anchor's label, else for others.
    """
    def look(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].values.to_numpy(zero_copy_only=False) for n in batch.schema.names if n != "block"}
                tree = CoverTree(*(row[n] for n, _ in (*ROWS, *NODES)))
                query, score, found = tree.best(
                    row["anchor_vectors"].reshape(len(row["anchors"]), -1), row["anchor_labels"], row["anchors"], row["lows"], row["highs"], same=same, k=k)
                yield pa.RecordBatch.from_arrays([pa.array(row["queries"][query]), pa.array(found), pa.array(score)], names=["query", "id", "score"])

    packed = packs(queries).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    met = packed.repartition(n_blocks, "block").join(blocks.repartition(n_blocks, "block"), "block")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return met.mapInArrow(look, "query bigint, id bigint, score double").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


def mine(rows: DataFrame, is_anchor: Column, *, vector: str = "embedding", row_id: str = "vec_id", label: str = "label",
         positives: int = 5, negatives: int = 5, window: tuple[float, float] = (80, 100)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of all anchors.

    ``is_anchor`` is a condition on ``id``. ``window`` gives the least and highest score of a negative in
    per cent of the positive's score; a positive with a negative score has no such window.
    """
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "hard_negatives")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    rows = saved(usable(rows, vector, row_id, label), "rows")
    n_blocks = max(1, -(-rows.count() // BLOCK))
    blocks = saved(trees(rows.repartition(n_blocks)).withColumn("block", F.spark_partition_id()), "trees")

    anchors = rows.where(is_anchor)
    wanted = saved(anchors.select(F.col("id").alias("query"), F.col("id").alias("anchor_id"), "label", "vector",
                                  F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")), "anchors")
    best = search(wanted, blocks, n_blocks, same=True, k=positives).select(
        F.col("query").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    best = saved(best.where(F.col("positive_score") >= 0).withColumn("query", F.monotonically_increasing_id()), "positives")
    low, high = (F.col("positive_score") * w / 100 for w in window)
    near = saved(best.join(wanted.select("anchor_id", "label", "vector"), "anchor_id").select(
        "query", "anchor_id", "label", "vector", low.alias("low"), high.alias("high")), "windows")
    found = search(near, blocks, n_blocks, same=False, k=negatives)
    return found.join(best, "query").select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
