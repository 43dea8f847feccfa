"""Byte-pair encoding and decoding as DuckDB queries inside each Spark task.

A text is cut by the vocabulary's split pattern. The distinct matches of a slice of
rows become token-position rows, one for each byte. A recursive query joins every
neighbouring pair with the merge table, replaces the pair of least rank of each word
(the leftmost on a tie) by its merged token, and ends when no word has a pair left.
Matches are independent of each other, so each distinct one is encoded once per
Python worker. Decoding joins ids with the vocabulary and puts the bytes together in
an aggregation ordered by position.

The pattern never joins a character that is not white space with white space after
it. Texts are therefore first cut at such places, so the pattern itself runs only on
distinct pieces.

Defined results: a missing or empty text has no ids and decodes to no bytes; repeated
rows each get a row; an empty table gives no rows; other columns are ignored. Memory
in a task is bounded by a slice of text, a store of known words and DuckDB's limit.
"""

from __future__ import annotations

import base64
import hashlib
import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from tejado.llm.tables import documents, whole_text
from tejado.llm.word_tokens import WordTokens, joined, slices

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern sees it, for Arrow's expressions, whose own class is ASCII only.
SPACE = r"\s\x0b\x85\p{Z}"
SLICE_BYTES = 16_000_000
#: Ids decoded at once; a longer text is put together from parts.
DECODE_IDS = 500_000
DUCKDB = {"threads": 1, "memory_limit": "300MB", "temp_directory": ""}

ENCODE_WORDS_SQL = """
WITH RECURSIVE tokens(word, pos, id, done) AS (
    SELECT word, pos, id, false FROM word_bytes
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT t.word, t.pos, t.id, t.before, m.id AS merged, (m.id::BIGINT << 32) + t.pos AS priority
        FROM (SELECT word, pos, id,
                     CASE WHEN lead(word) OVER places = word THEN lead(id) OVER places END AS next_id,
                     CASE WHEN lag(word) OVER places = word THEN lag(pos) OVER places END AS before
              FROM tokens WHERE NOT done
              WINDOW places AS (ORDER BY (word::BIGINT << 32) + pos)) t
        LEFT JOIN merges m ON m.first_id = t.id AND m.second_id = t.next_id),
    least AS (SELECT word, min(priority) AS priority FROM pairs GROUP BY word)
    SELECT p.word, p.pos, CASE WHEN p.priority = l.priority THEN p.merged ELSE p.id END, l.priority IS NULL
    FROM pairs p JOIN least l ON l.word = p.word
    WHERE l.priority IS NULL OR p.before IS NULL OR p.before <> l.priority % 4294967296)
)
SELECT word, id FROM tokens WHERE done ORDER BY word, pos
"""

#: One contraction of words too long for the recursive query, which would keep the rows of every step. All pairs
#: of the least rank are merged at once, every other one in a run of them; a token that can be part of one of
#: lower rank (``early``) is merged at its leftmost place only, so that the lower one comes next.
CONTRACT_LONG_WORDS_SQL = """
WITH pairs AS (
    SELECT t.*, m.id AS merged, m.early, min(m.id) OVER (PARTITION BY word) AS least
    FROM (SELECT word, pos, id, lead(id) OVER places AS next_id, row_number() OVER places AS place
          FROM long_words WINDOW places AS (PARTITION BY word ORDER BY pos)) t
    LEFT JOIN merges m ON m.first_id = t.id AND m.second_id = t.next_id),
runs AS (
    SELECT *, max(CASE WHEN merged = least THEN 0 ELSE place END) OVER (PARTITION BY word ORDER BY pos) AS run_start,
           min(CASE WHEN merged = least THEN place END) OVER (PARTITION BY word) AS leftmost
    FROM pairs),
chosen AS (
    SELECT *, merged = least AND CASE WHEN early THEN place = leftmost ELSE (place - run_start) % 2 = 1 END AS merges_here
    FROM runs)
SELECT word, pos, CASE WHEN merges_here THEN merged ELSE id END AS id, least IS NULL AS done
FROM (SELECT *, lag(merges_here) OVER (PARTITION BY word ORDER BY pos) AS merged_before FROM chosen)
WHERE merged_before IS DISTINCT FROM true
"""
#: Bytes from which a word counts as long.
LONG_WORD = 200
#: The recursive query keeps the rows of every step, for a word up to half the square of its bytes. Words whose
#: squares add up to this are encoded at once.
SQUARES_AT_ONCE = 30_000_000

DECODE_SQL = """
SELECT t.text_no, unhex(string_agg(v.hex, '' ORDER BY t.pos)) AS bytes
FROM text_tokens t JOIN vocabulary v ON v.id = t.id
GROUP BY t.text_no ORDER BY t.text_no
"""


def rank_path(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank, which is also the id, of each token's bytes."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs(WordTokens):
    """Encodes and decodes with a rank file; known words are kept across the tasks of a Python worker."""

    store_words = 1_000_000  # a word costs more here than with a ready-made tokenizer

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.pattern = regex.compile(PATTERN)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.con = duckdb.connect(config=DUCKDB)
        early = {part for a, b, r in merges for part in (a, b) if r < part}
        self._table("merges", first_id=[m[0] for m in merges], second_id=[m[1] for m in merges], id=[m[2] for m in merges],
                    early=[m[2] in early for m in merges])
        self._table("vocabulary", id=list(ranks.values()), hex=[t.hex() for t in ranks])
        self.clear()

    def _table(self, name: str, **columns) -> None:
        self.con.register("given", pa.table(columns))
        self.con.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.con.unregister("given")

    def _groups(self, words: list[str]):
        """Groups of bounded memory, however long the words are."""
        for some in super()._groups(words):
            squares = np.cumsum([min(len(w.encode()), LONG_WORD) ** 2 for w in some])
            group = squares // SQUARES_AT_ONCE
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            yield from (some[a:b] for a, b in zip(starts, [*starts[1:], len(some)]))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data = [w.encode() for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        pos = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rows = pa.table({"word": word, "pos": pos.astype(np.int32), "id": self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]})
        is_long = (sizes >= LONG_WORD)[word]
        self.con.register("word_bytes", rows.filter(pa.array(~is_long)))
        found = [self.con.sql(ENCODE_WORDS_SQL).fetchnumpy()]
        self.con.unregister("word_bytes")
        if is_long.any():
            found += self._contract(rows.filter(pa.array(is_long)))
        word, ids = (np.concatenate([f[k] for f in found]) for k in ("word", "id"))
        ids = ids[np.argsort(word, kind="stable")]
        return np.bincount(word, minlength=len(words)), ids

    def _contract(self, rows: pa.Table) -> list[dict]:
        """Final tokens of long words; those that are done leave the table after each step."""
        found = []
        while rows.num_rows:
            self.con.register("long_words", rows)
            rows = self.con.sql(CONTRACT_LONG_WORDS_SQL).to_arrow_table()
            self.con.unregister("long_words")
            if pc.any(rows["done"]).as_py():
                ready = rows.filter(rows["done"]).sort_by([("word", "ascending"), ("pos", "ascending")])
                found.append({k: ready[k].to_numpy() for k in ("word", "id")})
                rows = rows.filter(pc.invert(rows["done"]))
            rows = rows.drop_columns("done")
        return found

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Places in the store of each text's words, and the bounds of each text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        mark = next(c for c in map(chr, range(0x110000)) if not pc.any(pc.match_substring(texts, c)).as_py())
        cut = pc.split_pattern(pc.replace_substring_regex(texts, rf"([^{SPACE}])([{SPACE}])", rf"\1{mark}\2"), mark)
        coded = cut.flatten().dictionary_encode()
        words = [self.pattern.findall(x) for x in coded.dictionary.to_pylist()]
        at = self._places([w for found in words for w in found])
        sizes = np.fromiter(map(len, words), np.int32, len(words))
        at, ends = joined(np.cumsum(sizes, dtype=np.int32) - sizes, sizes, at, coded.indices.to_numpy())
        bounds = cut.offsets.to_numpy().astype(np.int64)
        return at, ends[bounds - bounds[0]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text ``i`` has ids[offsets[i]:offsets[i + 1]]; a null text has none."""
        at, bounds = self._words(texts)
        ids, ends = joined(self.starts, self.lengths, self.ids, at)
        return ids, ends[bounds].astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes that each run of ids stands for."""
        text_no = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
        out: list[list[bytes]] = [[] for _ in offsets[1:]]
        for i in range(0, len(ids), DECODE_IDS):
            some = ids[i:i + DECODE_IDS]
            self.con.register("text_tokens", pa.table({
                "text_no": text_no[i:i + DECODE_IDS], "pos": np.arange(len(some), dtype=np.int32), "id": some}))
            found = self.con.sql(DECODE_SQL).to_arrow_table()
            self.con.unregister("text_tokens")
            for n, data in zip(found["text_no"].to_pylist(), found["bytes"].to_pylist()):
                out[n].append(data)
        return [b"".join(parts) for parts in out]


def encode_documents(docs: DataFrame, *, ranks: str) -> DataFrame:
    """``doc_id`` and the ids of each whole text."""

    def encode(batches):
        coder = BytePairs.of(ranks)
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                ids, offsets = coder.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))],
                    names=["doc_id", "ids"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, *, ranks: str) -> DataFrame:
    """``doc_id`` and the bytes that each document's ids stand for."""

    def decode(batches):
        coder = BytePairs.of(ranks)
        for batch in batches:
            lists = batch.column("ids")
            offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            data = coder.decode(lists.flatten().to_numpy(), offsets)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(data, pa.binary())], names=["doc_id", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, bytes binary")


def _sums(values) -> pa.Array:
    return pa.array([hashlib.sha256(v).hexdigest() for v in values], pa.string())


def round_trip_digests(docs: DataFrame, *, ranks: str) -> DataFrame:
    """Number and checksum of each whole text's ids, and the checksum of the bytes that they decode to."""

    def digest(batches):
        coder = BytePairs.of(ranks)
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                ids, offsets = coder.encode(part.column("text"))
                each = (ids[a:b].astype("<u4") for a, b in zip(offsets[:-1], offsets[1:]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)), _sums(each), _sums(coder.decode(ids, offsets))],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents encoded and decoded again, as digests."""
    return round_trip_digests(documents(spark, table_dir), ranks=rank_path())
