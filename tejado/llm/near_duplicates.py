"""Near-duplicate texts: a Jaccard self-join on five-word n-grams by MinHash banding.

1. Exact copies become one text each, counted, before anything else.
2. Each text gets a MinHash signature. Bands of it are hashed, and texts that agree in
   a band meet in a bucket. The number of bands follows from the wanted recall.
3. In a bucket every text is compared with one pivot, so a bucket of n texts costs n
   comparisons. A comparison takes the full n-gram sets of both texts.
4. Links give groups (connected components). Only where a bucket still holds texts of
   different groups are these compared with each other too: in blocks of some hundred
   texts, whose n-gram overlaps are one matrix product. A large group of near copies
   thus never turns into rows of all its pairs, and no two similar texts that share a
   bucket end up in different groups.
5. Similar texts are then members of one group, so the links of a text are counted by
   comparing all texts of its group, each two once. Only counts leave a comparison.

Words are separated by ASCII white space. A text of fewer than five words has one
n-gram, all its words. Intermediate tables are written to the run's folder, which also
makes a lost executor cost only the tasks it held.

Defined results: a missing text is an empty one, and empty texts are copies of each
other; documents without an id take part, and a group's id is its least document id
(missing if none has one); repeated rows are copies; an empty table gives no rows.
Columns other than those named are kept by ``filter_documents`` and ignored by the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.llm.tables import documents, whole_text
from tejado.llm.word_tokens import slices
from tejado.session import run_dir

WORDS = 5
SIMILARITY = 0.8
#: Wanted chance that two texts of just this similarity share a bucket, and signature rows of a band.
RECALL, ROWS = 0.995, 6
#: Texts of a bucket that are compared with each other at once, about.
BLOCK = 256
#: Texts of a group, and bytes of them, that are compared with as many others at once to count links, about.
COUNT_BLOCK, COUNT_BYTES = 1024, 4_000_000


def bands(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = ROWS) -> int:
    """The least number of bands with which texts of ``similarity`` meet with probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the n-grams of each text, in order, and the offsets of each text."""
    texts = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), r"[ \t\n\x0b\f\r]+", " ")
    lists = pc.split_pattern(pc.utf8_trim(texts, " "), " ")
    coded = lists.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) if w else 0 for w in coded.dictionary.to_pylist()], np.uint64)
    words = hashes[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    sizes = np.diff(offsets)
    empty = np.zeros(len(sizes), bool)
    one = np.flatnonzero(sizes == 1)
    empty[one] = words[offsets[one]] == 0  # splitting an empty text gives one empty word
    counts = np.where(empty | (sizes == 0), 0, np.maximum(sizes - WORDS + 1, 1))
    ends = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], counts)
    stop = np.repeat(offsets[1:], counts)
    words = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    value = np.zeros(len(first), np.uint64)
    for i in range(WORDS):
        value = (value + np.where(first + i < stop, words[first + i], np.uint64(i))) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value, ends


class MinHash:
    """Band hashes of texts."""

    def __init__(self, n_bands: int, rows: int = ROWS):
        rng = np.random.default_rng(1)
        self.shape = (n_bands, rows)
        self.factors = rng.integers(1, 2 ** 63, n_bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        self.terms = rng.integers(0, 2 ** 63, n_bands * rows, np.uint64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """A list of band hashes for each text, empty without n-grams."""
        value, ends = ngrams(texts)
        full = np.flatnonzero(np.diff(ends))
        band = np.zeros((len(full), self.shape[0]), np.uint64)
        if len(full):
            starts = ends[full]
            for b in range(self.shape[0]):
                for k in range(b * self.shape[1], (b + 1) * self.shape[1]):
                    least = np.minimum.reduceat(value * self.factors[k] + self.terms[k], starts)
                    band[:, b] = (band[:, b] ^ least) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(b)
        sizes = np.zeros(len(ends) - 1, np.int32)
        sizes[full] = self.shape[0]
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(band.view(np.int64).ravel()))


def _digest():
    return F.md5(whole_text().cast("binary")).alias("digest")


def _saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written as a table of the run and read back."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def signatures(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """``doc_id``, the digest of its text, and the text's band hashes."""

    def sign(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("digest"), minhash(part.column("text"))],
                                                 names=["doc_id", "digest", "bands"])

    return docs.select("doc_id", _digest(), whole_text().alias("text")).mapInArrow(
        sign, "doc_id bigint, digest string, bands array<bigint>")


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of text ids with their Jaccard similarity on full n-gram sets."""

    def jaccard(batches):
        for batch in batches:
            for part in slices(batch, "text_a"):
                (x, x_ends), (y, y_ends) = ngrams(part.column("text_a")), ngrams(part.column("text_b"))
                out = np.zeros(part.num_rows)
                for i in range(part.num_rows):
                    s, t = np.unique(x[x_ends[i]:x_ends[i + 1]]), np.unique(y[y_ends[i]:y_ends[i + 1]])
                    both = len(np.intersect1d(s, t, assume_unique=True))
                    out[i] = both / (len(s) + len(t) - both)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(out)], names=["a", "b", "similarity"])

    def side(name):
        return texts.select(F.col("text_id").alias(name), F.col("text").alias(f"text_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(jaccard, "a bigint, b bigint, similarity double")


def _spanning(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Places of links between components that are enough to connect what all links connect."""
    _, first = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1, return_index=True)
    top: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := top.setdefault(x, x)) != x:
            top[x] = x = top[up]
        return x

    needed = []
    for i in first.tolist():
        x, y = find(int(a[i])), find(int(b[i]))
        if x != y:
            top[x] = y
            needed.append(i)
    return needed


def _alike(texts: pa.Array, rows: np.ndarray, columns: np.ndarray, similarity: float) -> np.ndarray:
    """Whether each text at ``rows`` is similar enough to each at ``columns``."""
    value, ends = ngrams(texts)
    n = len(texts)
    grams, value = np.unique(value, return_inverse=True)
    held = np.unique(np.repeat(np.arange(n), np.diff(ends)) * len(grams) + value)
    text, gram = held // len(grams), held % len(grams)
    sizes = np.bincount(text, minlength=n)
    shared = np.bincount(gram, minlength=len(grams)) > 1
    column = np.cumsum(shared) - 1
    text, gram = text[shared[gram]], column[gram[shared[gram]]]
    order = np.argsort(gram, kind="stable")
    text, gram = text[order], gram[order]
    both = np.zeros((len(rows), len(columns)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(gram, [start, start + 4096]))
        holds = np.zeros((n, 4096), np.float32)
        holds[text[part], gram[part] - start] = 1
        both += holds[rows] @ holds[columns].T
    return both >= similarity * (sizes[rows, None] + sizes[columns] - both)


def _links_across(similarity: float):
    def compare_block(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids, component = block["text_id"].to_numpy(), block["component"].to_numpy()
        every = np.arange(len(ids))
        a, b = np.nonzero(_alike(block["text"].combine_chunks(), every, every, similarity) & (component[:, None] != component))
        one = _spanning(component[a], component[b])
        a, b = ids[a[one]], ids[b[one]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return compare_block


def compare_blocks(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between texts of the same bucket and different components, as many as connect these.

    A bucket of n texts is dealt into n / BLOCK parts, and every two parts meet in one
    group, so no group grows with its bucket.
    """
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("text_id"), parts).cast("int")
    dealt = members.select("bucket", "text_id", "component", mine.alias("mine"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    dealt = dealt.select("bucket", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "text_id", "component")
    return dealt.join(texts.select("text_id", "text"), "text_id").groupBy("bucket", "i", "j").applyInArrow(_links_across(similarity), "a bigint, b bigint")


def _links_within(similarity: float):
    def count_block(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids, copies, mine = (block[c].to_numpy() for c in ("text_id", "copies", "mine"))
        rows, columns = (np.flatnonzero(mine == block[c].to_numpy()) for c in ("i", "j"))
        alike = _alike(block["text"].combine_chunks(), rows, columns, similarity)
        alike &= ids[rows, None] != ids[columns]
        linked = np.zeros(len(ids), np.int64)
        linked[columns] = copies[rows] @ alike
        linked[rows] = alike @ copies[columns]  # the same again where a part meets itself
        return pa.table({"text_id": ids, "linked": linked})

    return count_block


def count_links(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``text_id`` and ``linked``: the documents of other texts of its component that each text is similar to.

    ``members`` has the ``text_id``, ``component`` and number of ``copies`` of each text, ``texts``
    its ``text`` and ``size`` in bytes. Components are dealt into parts, every two of which meet
    in one group. A component of two texts is their link.
    """
    members = members.join(texts.select("text_id", "size"), "text_id")
    whole = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"), F.sum("copies").alias("all"))
    members = members.join(whole.where("n > 1"), "component")
    pairs = members.where("n = 2").select("text_id", (F.col("all") - F.col("copies")).alias("linked"))
    parts = F.ceil(F.greatest(F.col("n") / COUNT_BLOCK, F.col("bytes") / COUNT_BYTES)).cast("int")
    mine = F.pmod(F.xxhash64("text_id"), parts).cast("int")
    dealt = members.where("n > 2").select("component", "text_id", "copies", mine.alias("mine"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    dealt = dealt.select("component", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "mine", "text_id", "copies")
    counts = dealt.join(texts.select("text_id", "text"), "text_id").groupBy("component", "i", "j").applyInArrow(
        _links_within(similarity), "text_id bigint, linked bigint")
    return pairs.union(counts.groupBy("text_id").agg(F.sum("linked").alias("linked")))


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the least node it is connected with.

    Alternates between linking each node's larger neighbours, then its smaller ones, to
    the least of all, until every component is a star. A round costs two joins on the
    links, and the number of rounds grows with the logarithm of the longest path.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    edges = _saved(edges, folder, "edges-0")
    step, before = 0, None
    while True:
        step += 1
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").union(
            least.select("u", F.col("m").alias("v"))).distinct()
        edges = _saved(small, folder, f"edges-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _grouped(docs: DataFrame, similarity: float, recall: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(doc_id, digest) of each document; for each digest its group and whether it stands for it; links of each text."""
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")
    signed = _saved(signatures(docs, MinHash(bands(similarity, recall))), folder, "signatures")
    distinct = signed.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"))
    texts = _saved(distinct.withColumn("text_id", F.monotonically_increasing_id()), folder, "texts")

    members = texts.select("text_id", F.explode("bands").alias("bucket"))
    pivots = members.groupBy("bucket").agg(F.min("text_id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    buckets = _saved(members.join(pivots, "bucket"), folder, "buckets")
    first = buckets.where("text_id <> pivot").select(F.col("pivot").alias("a"), F.col("text_id").alias("b")).distinct()

    wanted = texts.join(buckets.select("text_id").distinct(), "text_id", "left_semi").select("digest", "first_id", "text_id")
    given = docs.select("doc_id", _digest(), whole_text().alias("text"))
    bodies = given.join(wanted, (given["digest"] == wanted["digest"]) & given["doc_id"].eqNullSafe(wanted["first_id"]))
    bodies = _saved(bodies.select("text_id", "text", F.octet_length("text").alias("size")).dropDuplicates(["text_id"]), folder, "bodies")

    compared = _saved(compare(first, bodies), folder, "compared-1")
    links = compared.where(F.col("similarity") >= similarity)
    found = components(links, f"{folder}/components-1")

    # A bucket of two texts has been compared in full.
    placed = buckets.where("n > 2").join(found.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "bucket", "n", "text_id", F.coalesce("component", "text_id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("bucket")
    more = _saved(compare_blocks(placed.join(mixed, "bucket", "left_semi"), bodies, similarity).distinct(), folder, "compared-2")
    links = links.select("a", "b").union(more)
    found = components(links, f"{folder}/components-2")

    linked = count_links(found.withColumnRenamed("node", "text_id").join(texts.select("text_id", "copies"), "text_id"), bodies, similarity)
    classes = texts.join(found.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "digest", "text_id", "first_id", "copies", F.coalesce("component", "text_id").alias("component"))
    # The text with the least document id stands for its group; texts without an id come last.
    heads = classes.groupBy("component").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_id")).alias("head"))
    classes = classes.join(heads, "component").select(
        "digest", "text_id", F.col("head.first_id").alias("class_id"), "first_id", "copies", (F.col("head.text_id") == F.col("text_id")).alias("is_head"))
    return signed.select("doc_id", "digest"), classes, linked


def groups(docs: DataFrame, *, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: its group, its distinct text, and how many documents it is linked with.

    ``n_links`` counts the documents of all other texts of the group that are similar to
    this text, and the text's own copies.
    """
    signed, classes, linked = _grouped(docs, similarity, recall)
    classes = classes.join(linked, "text_id", "left").select(
        "digest", "class_id", "first_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.join(classes, "digest").select("doc_id", "class_id", F.col("first_id").alias("text_id"), "n_links")


def filter_documents(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group, with its columns: the one with the least id, if any has one."""
    _, classes, _ = _grouped(docs, similarity, RECALL)
    heads = classes.where("is_head").select("digest", "first_id")
    rows = docs.select(F.struct("*").alias("row"), _digest().alias("digest"))  # columns of any name stay apart
    one = rows.join(heads, "digest").where(F.col("row.doc_id").eqNullSafe(F.col("first_id")))
    return one.dropDuplicates(["digest"]).select("row.*")


def grouped_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents with their near-duplicate group."""
    return groups(documents(spark, table_dir))
