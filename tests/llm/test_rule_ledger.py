"""Measurements against a plain count of each text, policies and ablations against their definition."""

import re
from collections import Counter

from tejado.llm import rule_ledger
from tejado.llm.tables import documents


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def check(docs):
    got = rule_ledger.ledger(docs).select("doc_id", *"n_words word_chars n_symbols n_dup_lines n_repeat_words".split()).collect()
    want = [(d.doc_id, *counted(d.text)) for d in docs.collect()]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_measurements_of_stored_documents(spark, folder_of):
    check(documents(spark, folder_of("sf0.001")))
    check(documents(spark, folder_of("odd")))


def test_measurements_of_odd_rows(docs_of, odd_rows):
    repeats = [(20, "a b c a b c"), (21, "a a a a"), (22, "a b c d a b c"), (23, "a b c"), (24, "x\n\nx\n x\nx \n")]
    check(docs_of(odd_rows + repeats))
    check(docs_of([]))


def test_policies_and_ablation(docs_of):
    clean = " ".join(f"word{i}" for i in range(80))
    rows = rule_ledger.ledger(docs_of([(1, clean), (2, "short"), (3, clean.upper()), (4, "SHORT"), (5, clean + " | " * 90)]))
    kept = {r.doc_id: r.ok for r in rows.select("doc_id", rule_ledger.passes("v1").alias("ok")).collect()}
    assert kept == {1: True, 2: False, 3: False, 4: False, 5: False}
    effect = {r.rule: (r.n_failed, r.n_only_this) for r in rule_ledger.ablation(rows, "v1").collect()}
    assert effect["few_words"] == (2, 1) and effect["shouting"] == (2, 1)
    assert rows.where(rule_ledger.passes("base")).count() == 2
