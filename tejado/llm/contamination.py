"""Benchmark items inside documents: a containment join on rare shingles.

An item is cut into windows of ten consecutive words; one of fewer words is a single
window. A document holds a window if the window's words follow each other there.

1. The items' shingles (five words) are looked up in all documents. Only places where
   one occurs are kept, so what is shuffled grows with the overlap, not with the corpus.
2. The shingles of a window are ordered by how often documents hold them. A window can
   only occur where its rarest shingle does, so that one alone is joined; a window with a
   shingle that no document holds is dropped at once.
3. The place of the shingle fixes where the window would begin. It must fit into the text.
4. What is left is compared word by word with the document.

Everything is a native expression. Words are runs of letters and digits, with all
characters beyond ASCII counted as letters; only A to Z are lower-cased.

Defined results: a missing text has no words; documents without an id and repeated rows
each get a row; a repeated item id counts once for a document, and an item without an id
marks words but is not listed; empty tables give no rows or no hits. Columns other than
``doc_id``, ``item_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejado.llm.tables import documents, whole_text
from tejado.session import run_dir
from tejado.sources.tables import read_table

WINDOW = 10
SHINGLE = 5
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("text", T.StringType())])
#: What tells rows of documents apart, a missing id included. Rows equal in both have the same hits.
KEY = ("id", "digest")


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), NOT_WORD), "")


def runs(items: Column, n: int, body: Callable[[Column], Column] = lambda i: i) -> Column:
    """``body`` of all runs of ``n`` consecutive elements; none if there are fewer."""
    places = F.filter(F.sequence(F.lit(1), F.greatest(F.size(items) - n + 1, F.lit(1))), lambda i: i + n - 1 <= F.size(items))
    return F.transform(places, lambda i: body(F.slice(items, i, n)))


def hashed(found: Column) -> Column:
    """A hash of each word. A shingle's hash is taken of these."""
    return F.transform(found, lambda w: F.xxhash64(w))


def windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, passage, n_words) of each item's windows; a passage is its words joined by spaces."""
    found = items.select("item_id", words(whole_text()).alias("w")).where(F.size("w") > 0)
    cut = F.when(F.size("w") <= window, F.array("w")).otherwise(runs(F.col("w"), window))
    return found.select("item_id", F.explode(cut).alias("w")).select(
        "item_id", F.array_join("w", " ").alias("passage"), F.size("w").alias("n_words")).distinct()


def shingles(passages: DataFrame) -> DataFrame:
    """(passage, n_words, place, shingle): hashes of the shingles of each passage, by their place in it."""
    cut = hashed(F.split("passage", " "))
    each = F.when(F.size(cut) <= SHINGLE, F.array(F.xxhash64(cut))).otherwise(runs(cut, SHINGLE, F.xxhash64))
    return passages.select("passage", "n_words", F.posexplode(each).alias("place", "shingle"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(F.col("doc_id").isNull(), "text").alias("digest"))


def places(docs: DataFrame, wanted: DataFrame, sizes: list[int]) -> DataFrame:
    """(id, digest, n_doc_words, at, shingle): where the ``wanted`` shingles begin in the documents.

    ``sizes`` are the numbers of words that a shingle can have.
    """
    cut = _keyed(docs).select(*KEY, hashed(words(F.col("text"))).alias("w"))
    each = F.array(*[runs(F.col("w"), n, F.xxhash64) for n in sizes])
    cut = cut.select(*KEY, F.size("w").alias("n_doc_words"), F.explode(each).alias("each"))
    cut = cut.select(*KEY, "n_doc_words", F.posexplode("each").alias("at", "shingle"))
    return cut.join(wanted, "shingle").select(*KEY, "n_doc_words", "at", "shingle")


def _covered(found: Column) -> Column:
    """How many words lie in any of the sorted spans (at, n_words)."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def step(done: Column, x: Column) -> Column:
        end = F.greatest(done["end"], x["at"] + x["n_words"])
        return F.struct(end.alias("end"), (done["total"] + end - F.greatest(done["end"], x["at"])).alias("total"))

    return F.aggregate(found, start, step, lambda done: done["total"])


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, the ``spans`` that are hit and the sorted ``item_ids``.

    n_hit counts the words inside any occurrence of a window. A span is (at, n_words, passage), with
    words counted from 0.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "contamination")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    of_items = saved(windows(items, window), "windows")
    passages = of_items.select("passage", "n_words").distinct()
    parts = saved(shingles(passages), "shingles")
    sizes = [r.n for r in parts.select(F.least("n_words", F.lit(SHINGLE)).alias("n")).distinct().collect()]  # SHINGLE at most
    found = saved(places(docs, parts.select("shingle").distinct(), sizes or [SHINGLE]), "places")

    counts = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    ranked = parts.join(counts, "shingle", "left").groupBy("passage", "n_words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "shingle")).alias("rarest"))
    ranked = ranked.where("rarest.n > 0").select("passage", "n_words", "rarest.place", "rarest.shingle")
    possible = found.join(ranked, "shingle").withColumn("at", F.col("at") - F.col("place")).where(
        "at >= 0 AND at + n_words <= n_doc_words")
    possible = possible.groupBy(*KEY).agg(F.sort_array(F.collect_set(F.struct("at", "n_words", "passage"))).alias("possible"))

    texts = _keyed(docs).join(possible, list(KEY), "left").withColumn("w", words(F.col("text")))
    w, none = F.col("w"), F.array().cast("array<struct<at:int,n_words:int,passage:string>>")
    holds = F.filter(F.coalesce("possible", none), lambda x: F.array_join(F.slice(w, x["at"] + 1, x["n_words"]), " ") == x["passage"])
    checked = saved(texts.select("doc_id", *KEY, F.size(w).cast("bigint").alias("n_words"), holds.alias("spans")), "checked")

    listed = checked.where(F.size("spans") > 0).select(*KEY, F.explode(F.array_distinct("spans.passage")).alias("passage"))
    listed = listed.join(of_items.select("item_id", "passage"), "passage").groupBy(*KEY).agg(F.collect_set("item_id").alias("item_ids"))
    return checked.join(listed, list(KEY), "left").select(
        "doc_id", "n_words", _covered(F.col("spans")).cast("bigint").alias("n_hit"), "spans",
        F.array_sort(F.coalesce("item_ids", F.array().cast("array<bigint>"))).alias("item_ids"))


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of each document is made of benchmark items, and a digest of the items found."""
    found = find_items(documents(spark, table_dir), read_table(spark, table_dir, "benchmark", ITEMS))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
