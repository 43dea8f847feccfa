"""Benchmark items in documents, against a plain search for every window at every place."""

import hashlib
import re

from tejado.llm import contamination
from tejado.llm.tables import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}


def plain_search(docs, items, window=10):
    """(id, words, words hit, item ids) of each document."""
    wanted = {}
    for item_id, text in items:
        w = WORD.findall((text or "").translate(UPPER))
        for i in range(max(len(w) - window, 0) + 1 if w else 0):
            wanted.setdefault(tuple(w[i:i + window]), set()).add(item_id)
    out = []
    for doc_id, text in docs:
        w = WORD.findall((text or "").translate(UPPER))
        hit, ids = set(), set()
        for n in {len(k) for k in wanted}:
            for i in range(len(w) - n + 1):
                found = wanted.get(tuple(w[i:i + n]))
                if found:
                    hit.update(range(i, i + n))
                    ids |= found
        out.append((doc_id, len(w), len(hit), sorted(i for i in ids if i is not None)))
    return sorted(out, key=repr)


def found(rows):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in rows.collect()), key=repr)


def test_stored_documents(spark, folder_of):
    for name in ("sf0.01", "odd"):
        docs = [(d.doc_id, d.text) for d in documents(spark, folder_of(name)).collect()]
        items = [(r.item_id, r.text) for r in spark.read.parquet(folder_of(name) + "/benchmark.parquet").collect()]
        expected = plain_search(docs, items)
        assert sum(n > 0 for _, _, n, _ in expected) > 10
        got = contamination.contaminated_documents(spark, folder_of(name)).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got), key=repr) == sorted(
            ((d, w, n, len(i), hashlib.sha256(",".join(sorted(map(str, i))).encode()).hexdigest(), n > 0) for d, w, n, i in expected), key=repr)


def test_short_repeated_and_overlapping_items(spark, docs_of, odd_rows):
    # Made up for the test: items of one to thirty words, repeated, without an id, with rare letters.
    long = " ".join(f"w{i}" for i in range(30))
    items = [(1, long), (1, long), (2, "Ünï İstanbul"), (3, "WORD"), (4, None), (5, " .,"), (None, "no id still a"),
             (6, "w5 w6 w7"), (7, "a b a b a b a b a b a b"), (8, "one two three four five six")]
    docs = [*odd_rows, (20, f"Before {long} after"), (21, "w0 w1 w2 w3 w4 w5-w6/w7 w8"), (22, "x " + long.replace("w12", "other")),
            (23, "a b " * 40), (24, "one two three four five"), (25, "one. Two three four FIVE six"), (25, "one. Two three four FIVE six")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    assert found(contamination.find_items(docs_of(docs), table)) == plain_search(docs, items)
    assert found(contamination.find_items(docs_of(docs), table, window=4)) == plain_search(docs, items, window=4)


def test_empty_tables(spark, docs_of):
    none = spark.createDataFrame([], "item_id bigint, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert found(contamination.find_items(docs_of([(1, "a b")]), none)) == [(1, 2, 0, [])]
    assert contamination.find_items(docs_of([]), some).count() == 0
