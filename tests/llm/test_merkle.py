"""Fingerprints: equality, likeness, the places of edits, and the edited texts against a plain computation."""

import hashlib

from pyspark.sql import functions as F

from tejado.llm import merkle
from tejado.llm.tables import documents


def plain_edits(rows):
    """sha256 of each edited text, by id, for rows with different ids."""
    rows = sorted((i, t or "") for i, t in rows)
    out = {}
    for k, (i, t) in enumerate(rows):
        q = len(t) // 4
        out[i] = hashlib.sha256((t[:len(t) - q] + rows[(k + 1) % len(rows)][1][:q]).encode()).hexdigest()
    return out


def test_edits_of_stored_documents(spark, folder_of):
    for name in ("sf0.01", "odd"):
        rows = merkle.edit_sensitivity(spark, folder_of(name)).collect()
        docs = documents(spark, folder_of(name)).collect()
        assert {r.doc_id: r.edited_sha256 for r in rows} == plain_edits([(d.doc_id, d.text) for d in docs])
        text = {d.doc_id: d.text or "" for d in docs}
        prints = {}
        for r in rows:
            assert prints.setdefault(text[r.doc_id], r.fingerprint) == r.fingerprint
            assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert len(set(prints.values())) == len(prints)
        long = [r for r in rows if r.n_chars > 400]
        assert sum(r.near_edited for r in long) / len(long) > 0.65
        assert sum(r.near_next < 0.2 for r in long) > 0.95 * len(long)


def test_odd_rows(docs_of, odd_rows):
    assert merkle.fingerprints(docs_of(odd_rows)).count() == len(odd_rows)
    assert merkle.with_next(docs_of(odd_rows)).count() == len(odd_rows)
    assert merkle.with_next(docs_of([])).count() == 0
    alone = merkle.with_next(docs_of([(3, "Only one. Text here.")])).first()
    assert alone.next_start == "Only one. Text here."[:5]


def test_stored_fingerprints_locate_edits(docs_of, spark, tmp_path):
    old = "One.\nTwo here.\n\nThree.\nFour.\n\nFive."
    new = {1: old, 2: old.replace("Four", "4"), 3: old + "\nSix.\nSeven.\nFive.", 4: "Zero.\n" + old, 5: "Zero.\n\n" + old, 6: "", 7: old + "\n"}
    merkle.fingerprints(docs_of([(i, old) for i in new] + [(8, "Gone."), (None, "a")])).select("doc_id", "fingerprint").write.parquet(f"{tmp_path}/old")
    merkle.fingerprints(docs_of([*new.items(), (None, "b")])).select("doc_id", "fingerprint").write.parquet(f"{tmp_path}/new")
    found = merkle.edits(*(spark.read.parquet(f"{tmp_path}/{n}") for n in ("old", "new"))).collect()
    places = {(i, c): sorted((r.section, r.paragraph) for r in found if (r.doc_id, r.change) == (i, c)) for i, c in {(r.doc_id, r.change) for r in found}}
    everything = [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)]
    assert places == {
        (2, "removed"): [(1, 1)], (2, "added"): [(1, 1)], (3, "added"): [(2, 1), (2, 2), (2, 3)], (4, "added"): [(0, 0)],
        (5, "added"): [(0, 0)], (6, "removed"): everything, (6, "added"): [(0, 0)], (7, "added"): [(2, 1)]}


def test_likeness_is_the_share_of_common_marks(docs_of):
    texts = ["One two. Three four, five.", "Three four, six. One two.", "", "Seven."]
    rows = docs_of([(i, t) for i, t in enumerate(texts)])
    prints = merkle.fingerprints(rows).select("root", "marks")
    pairs = prints.alias("a").crossJoin(prints.alias("b"))
    got = pairs.select("a.root", "a.marks", F.col("b.root").alias("other"), F.col("b.marks").alias("others"),
                       merkle.likeness(F.col("a.root"), F.col("a.marks"), F.col("b.root"), F.col("b.marks")).alias("like")).collect()
    for r in got:
        both = len(r.marks) + len(r.others)
        assert r.like == (1.0 if r.root == r.other else 2 * len(set(r.marks) & set(r.others)) / both if both else 0.0)
    assert sorted({round(r.like, 3) for r in got}) == [0.0, 0.667, 1.0]


def test_lines_without_punctuation_are_marked(docs_of):
    lines = [f"item {i} of the list" for i in range(40)]  # made up for the test
    texts = [(1, "\n".join(lines) + "\n"), (2, "\n".join([*lines[:30], *(f"other {i}" for i in range(10))]) + "\n"), (3, "one two three four five six seven eight nine\n")]
    a, b, c = merkle.fingerprints(docs_of(texts)).orderBy("doc_id").collect()
    assert len(a.marks) == 40 and len(set(a.marks) & set(b.marks)) == 30
    assert len(c.marks) == 2
