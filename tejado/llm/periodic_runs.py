"""Periodic runs: stretches of a text in which a group of words repeats four times or more.

A run is a stretch of words with smallest period q (words q apart are the same), at least
``max(6, 4 * q)`` words long, that no neighbouring word extends. All runs are found exactly:

1. A run of period p covers at least four neighbouring multiples of p, so it shows as
   equal words on that grid. Trying each p on its own grid takes n/p steps, which adds up
   to n log n for a text of n words. Texts without such a place are done here.
2. A grid place is extended to both sides by the longest common extension of two places.
   Only suffixes at places of a difference cover are sorted (three of each seven). Any two
   places reach such places together within six words, which are compared directly; from
   there a sparse table of minima over neighbouring suffixes gives the rest at once.

Texts are handled in slices of some megabytes, all texts of a slice in one array, so that
short texts cost little. A long text is handled alone. Memory grows with the slice.

Words are separated by ASCII white space. Defined results: a missing text has no words and
no runs; repeated rows each get a row; an empty table gives no rows; other columns than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tejado.llm.word_tokens import slices

LEAST_WORDS, LEAST_REPEATS = 6, 4
#: A difference cover: any two numbers differ by a difference of two of these, modulo PERIOD.
COVER, PERIOD = (0, 1, 3), 7
#: Grid places tried at once, which bounds the memory of a long text.
GRID_AT_ONCE = 1_000_000

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
FOUND = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_words", T.LongType()),
                      T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
ARROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()),
                   ("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), ("collapsed", pa.string())])

# For two remainders, the steps after which both are in the cover.
_STEPS = np.array([[next(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER)
                    for b in range(PERIOD)] for a in range(PERIOD)])


class Extensions:
    """Common extensions to the right of places in one array of word codes (0 or more)."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        # Places past the end have codes of their own, so that no extension passes it.
        self.codes = np.concatenate([codes.astype(np.int64), codes.max(initial=0) + 1 + np.arange(2 * PERIOD)])
        places = np.arange(n + PERIOD)
        covered = np.isin(places % PERIOD, COVER)
        self.places = places[covered]
        self.number = np.cumsum(covered) - 1  # of a covered place among them
        order, ranks = self._sorted()
        self.rank = ranks[-1]
        self.minima = self._minima(order, ranks)

    def _sorted(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The order of the covered suffixes, and their ranks by the first 7, 14, 28, ... words."""
        bits = int(self.codes.max()).bit_length()
        per_key, keys = max(1, 62 // bits), []
        for first in range(0, PERIOD, per_key):
            key = np.zeros(len(self.places), np.int64)
            for k in range(first, min(first + per_key, PERIOD)):
                key = key << bits | self.codes[self.places + k]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        ranks = [self._ranked(order, keys)]
        shift = len(COVER)  # so many covered places further on lies the place one PERIOD on
        while ranks[-1].max() + 1 < len(order):
            last = ranks[-1].astype(np.int64)
            after = np.zeros(len(last), np.int64)
            after[:-shift] = last[shift:]  # equal beginnings end before the last places, which differ from all
            key = last * len(last) + after
            order = np.argsort(key, kind="stable")
            ranks.append(self._ranked(order, [key]))
            shift *= 2
        return order, ranks

    @staticmethod
    def _ranked(order: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
        new = np.zeros(len(order), np.int32)
        for key in keys:
            ordered = key[order]
            new[1:] |= ordered[1:] != ordered[:-1]
        rank = np.empty(len(order), np.int32)
        rank[order] = np.cumsum(new)
        return rank

    def _minima(self, order: np.ndarray, ranks: list[np.ndarray]) -> list[np.ndarray]:
        """A sparse table: the least common extension of 2, 3, 5, 9, ... suffixes that are neighbours in order."""
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int32)
        for level in range(len(ranks) - 2, -1, -1):
            same = ranks[level][a] == ranks[level][b]
            common += same * np.int32(PERIOD << level)
            a += same * (len(COVER) << level)
            b += same * (len(COVER) << level)
        going = np.ones(len(a), bool)
        for k in range(PERIOD):
            going &= self.codes[self.places[a] + k] == self.codes[self.places[b] + k]
            common += going
        table = [common]
        while 2 ** len(table) <= len(common):
            half = 2 ** (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words follow alike from the places ``a`` and ``b``, which differ."""
        steps = _STEPS[a % PERIOD, b % PERIOD]
        out, going = np.zeros(len(a), np.int64), np.ones(len(a), bool)
        for k in range(PERIOD - 1):
            going &= (k < steps) & (self.codes[a + k] == self.codes[b + k])
            out += going
        far = np.flatnonzero(out == steps)
        i, j = (self.rank[self.number[x[far] + steps[far]]] for x in (a, b))
        low, high = np.minimum(i, j), np.maximum(i, j)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            out[far[at]] += np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - 2 ** k])
        return out


def grid_places(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
    """Batches (place, period) where four neighbouring multiples of a period hold the same word.

    Text i has the words ``codes[starts[i]:starts[i] + sizes[i]]``; multiples count from its start.
    """
    longest = sizes // LEAST_REPEATS
    text = np.repeat(np.arange(len(sizes)), longest)
    period = np.arange(len(text)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    steps = (sizes[text] - 1) // period - LEAST_REPEATS + 2
    ends = np.cumsum(steps)
    first = 0
    while first < len(text):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + GRID_AT_ONCE, side="right")))
        count, p = steps[first:last], period[first:last]
        begins = np.repeat(ends[first:last] - count - done, count)
        p = np.repeat(p, count)
        place = np.repeat(starts[text[first:last]], count) + (np.arange(len(p)) - begins) * p
        for k in range(1, LEAST_REPEATS):
            same = codes[place] == codes[place + k * p]
            place, p = place[same], p[same]
        if len(place):
            yield place, p
        first = last


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs in texts that follow each other in ``codes``, in this order."""
    starts = np.cumsum(sizes) - sizes
    found = list(grid_places(codes, starts, sizes))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    place, period = (np.concatenate(x) for x in zip(*found))
    # Only texts with such places are sorted. Each is followed by a code of its own.
    of = np.searchsorted(starts, place, side="right") - 1
    used = np.unique(of)
    kept = np.concatenate([np.append(codes[starts[t]:starts[t] + sizes[t]], -1) for t in used])
    kept[kept < 0] = codes.max() + 1 + np.arange(len(used))
    _, kept = np.unique(kept, return_inverse=True)
    new_starts = np.cumsum(sizes[used] + 1) - sizes[used] - 1
    moved = new_starts[np.searchsorted(used, of)]
    place = place - starts[of] + moved
    right, left = Extensions(kept), Extensions(kept[::-1])
    begin, end = np.empty_like(place), np.empty_like(place)
    for i in range(0, len(place), GRID_AT_ONCE):
        x, y = place[i:i + GRID_AT_ONCE], place[i:i + GRID_AT_ONCE] + period[i:i + GRID_AT_ONCE]
        begin[i:i + GRID_AT_ONCE] = x - left.common(len(kept) - x, len(kept) - y)
        end[i:i + GRID_AT_ONCE] = y + right.common(x, y)
    long = end - begin >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    of, begin, end, period, moved = (x[long] for x in (of, begin, end, period, moved))
    order = np.lexsort((period, end, begin))
    of, begin, end, period, moved = (x[order] for x in (of, begin, end, period, moved))
    first = np.ones(len(of), bool)  # of equal stretches the one with the smallest period
    first[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    of, begin, end, period, moved = (x[first] for x in (of, begin, end, period, moved))
    order = np.lexsort((period, begin))
    return of[order], (begin - moved)[order], (end - begin)[order], period[order]


def _slice(part: pa.RecordBatch) -> pa.RecordBatch:
    texts = pc.ascii_trim_whitespace(pc.fill_null(part.column("text").cast(pa.large_string()), ""))
    words = pc.ascii_split_whitespace(texts)
    sizes = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(words).to_numpy()).astype(np.int64)
    flat = words.flatten()
    if not sizes.all():  # an empty text is split into one empty word
        flat = flat.filter(pc.not_equal(flat, ""))
    coded = flat.dictionary_encode()
    text, start, length, period = find_runs(coded.indices.to_numpy().astype(np.int64), sizes)
    offsets = np.searchsorted(text, np.arange(len(sizes) + 1))
    runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"]))
    # Words after the first period of a run go. Starts and ends of these stretches cancel outside them.
    change = np.zeros(len(flat) + 1, np.int64)
    begins = (np.cumsum(sizes) - sizes)[text] + start
    np.add.at(change, begins + period, 1)
    np.add.at(change, begins + length, -1)
    stays = np.cumsum(change[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(stays)])[np.concatenate([[0], np.cumsum(sizes)])]
    kept = pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat.filter(pa.array(stays)).cast(pa.string()))
    return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), runs, pc.binary_join(kept, " ")], schema=ARROW)


def find_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, its ``runs`` by start and period, and the ``collapsed`` text.

    Starts count words from 0. The collapsed text keeps, of each run, the words of the first period; its
    words are joined by spaces.
    """
    def found(batches):
        for batch in batches:
            for part in slices(batch):
                yield _slice(part)

    return docs.select("doc_id", "text").mapInArrow(found, FOUND)
