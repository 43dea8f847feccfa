"""Pack documents into training sequences of a fixed length, keeping their order.

The ids of the documents of one input partition form a stream. Dynamic
programming picks the cuts: a sequence holds at most ``length`` ids and ends at a
document's end, at a sentence's end, or, in runs without either, between any
two ids. The cost of a sequence is its padding plus a penalty for a cut within
a document or sentence. With ``cost[j]`` the least cost up to boundary ``p[j]``,

    cost[j] = penalty[j] + length - p[j] + min(cost[i] + p[i] for p[j] - p[i] <= length)

so the best earlier cut is a sliding-window minimum, kept in a monotone queue:
linear time in the number of boundaries.

A sequence is padded to ``length``, except one whose length is a power of two.
What is left at the end of a partition is therefore split into powers of two
and needs no padding.

Defined results: a missing or empty text is its end id alone; rows with equal
ids are packed as separate documents; an empty table gives no pieces; other
columns are ignored. Each partition is packed by one task that holds one
stretch of the stream at a time, so memory does not grow with the partition.
"""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tejado.llm.tables import documents, whole_text
from tejado.llm.word_tokens import WordTokens, slices, tokenizer_path

LENGTH = 4096
END_ID = 2
#: Cost, in padding ids, of a cut at a sentence's end and of one within a sentence.
SENTENCE_CUT, INNER_CUT = 8, 64
#: Cuts within a sentence are considered every so many ids of a longer run without a boundary.
INNER_STEP = 512
PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def choose_cuts(ends: np.ndarray, penalties: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For increasing boundaries ``ends`` (the stream starts at 0), the least cost and best previous boundary of each.

    Index 0 of both results is the start of the stream. Boundaries must lie at
    most ``length`` apart.
    """
    at = [0, *ends.tolist()]
    added = [0, *penalties.tolist()]
    cost, previous = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0)])  # (cost + place, index), both increasing
    for j in range(1, len(at)):
        p = at[j]
        while p - at[queue[0][1]] > length:
            queue.popleft()
        least, previous[j] = queue[0]
        cost[j] = least + length - p + added[j]
        value = cost[j] + p
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    return np.array(cost), np.array(previous)


def boundaries(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, with the penalty of each."""
    penalty = np.full(len(ids) + 1, -1, np.int32)
    penalty[1:][sentence_end[ids]] = SENTENCE_CUT
    penalty[doc_ends] = 0
    penalty[0] = 0
    places = np.flatnonzero(penalty >= 0)
    gaps = np.diff(np.append(places, len(ids)))
    for i in np.flatnonzero(gaps > INNER_STEP):
        inner = np.arange(places[i] + INNER_STEP, places[i] + gaps[i], INNER_STEP)
        penalty[inner] = INNER_CUT
    places = np.flatnonzero(penalty >= 0)[1:]
    return places, penalty[places]


def sentence_ends(tokenizer) -> np.ndarray:
    """For each token id, whether it closes a sentence: signs that end with a full stop, exclamation or question mark."""
    ends = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    for token, i in tokenizer.get_vocab().items():
        ends[i] = token.endswith((".</w>", "!</w>", "?</w>"))
    return ends


class _Stream:
    """Documents waiting to be packed: their ids, in order, and where each one lies."""

    def __init__(self, sentence_end: np.ndarray, first_sequence: int):
        self.sentence_end, self.sequence = sentence_end, first_sequence
        self.ids = np.zeros(0, np.int32)
        self.docs: list[tuple] = []  # (doc_id, place of its first id, ids before it in its document, all its ids)

    def add(self, doc_ids: list, ids: np.ndarray, offsets: np.ndarray) -> None:
        base = len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        self.docs += zip(doc_ids, (base + offsets[:-1]).tolist(), [0] * len(doc_ids), np.diff(offsets).tolist())

    def pack(self, last: bool):
        """Pieces of the sequences that are settled; the rest stays, unless this is the ``last`` call."""
        if not len(self.ids):
            return []
        doc_ends = np.array([p + n - s for _, p, s, n in self.docs])
        places, penalty = boundaries(self.ids, doc_ends, self.sentence_end)
        cost, previous = choose_cuts(places, penalty)
        places = np.concatenate([[0], places])
        late = np.searchsorted(places, places[-1] - LENGTH)
        j = late + int(np.argmin(cost[late:]))
        cuts = []
        while j > 0:
            cuts.append(int(places[j]))
            j = int(previous[j])
        cuts = [0, *cuts[::-1]]
        if last:
            at, end = cuts[-1], len(self.ids)
            while at < end:
                at += min(LENGTH, 1 << ((end - at).bit_length() - 1))
                cuts.append(at)
        return self._emit(cuts)

    def _emit(self, cuts: list[int]):
        out, d, data = [], 0, self.ids.astype("<u4")
        for a, b in zip(cuts[:-1], cuts[1:]):
            at = a
            while at < b:
                doc_id, place, before, total = self.docs[d]
                stop = min(b, place + total - before)
                out.append((doc_id, before + at - place, stop - at, zlib.crc32(data[at:stop]), total, self.sequence, at - a))
                at = stop
                d += stop == place + total - before
            self.sequence += 1
        cut = cuts[-1]
        self.docs = [(i, max(p - cut, 0), s + max(cut - p, 0), n) for i, p, s, n in self.docs[d:]]
        self.ids = self.ids[cut:]
        return out


def _packer(path: str, end_id: int):
    columns = [c.split()[0] for c in PIECES.split(", ")]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=columns)

    def pack(batches):
        with WordTokens.of(path) as words:
            # As wide as Spark's own monotonically increasing ids: 2^33 sequences in each partition.
            stream = _Stream(sentence_ends(words.tokenizer), TaskContext.get().partitionId() << 33)
            for batch in batches:
                for part in slices(batch):
                    ids, offsets = words.encode(part.column("text"))
                    ids = np.insert(ids, offsets[1:], end_id)
                    stream.add(part.column("doc_id").to_pylist(), ids, offsets + np.arange(len(offsets)))
                    if len(stream.ids) > 64 * LENGTH and (rows := stream.pack(last=False)):
                        yield batch_of(rows)
            if rows := stream.pack(last=True):
                yield batch_of(rows)

    return pack


def pack_documents(docs: DataFrame, *, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: its ids, the sequence that holds them and their place there."""
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(_packer(tokenizer, end_id), PIECES)


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(documents(spark, table_dir), tokenizer=tokenizer_path())
