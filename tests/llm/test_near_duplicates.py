"""Near-duplicate groups against comparing all pairs of texts. All texts are made up for the test."""

import random

from tejado.llm import near_duplicates as nd


def grams(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain_groups(rows):
    """The least id of each row's group, by joining all pairs that are equal or similar enough."""
    top = list(range(len(rows)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    sets = [grams(t) for _, t in rows]
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if (rows[i][1] or "") == (rows[j][1] or "") or (both and both >= 0.8 * (len(sets[i]) + len(sets[j]) - both)):
                top[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return {doc_id: least[find(i)] for i, (doc_id, _) in enumerate(rows)}


def made_up_rows():
    rng = random.Random(7)
    rows = []
    for family in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(150)]
        for _ in range(1 + 4 * family):
            words = list(base)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
            rows.append(" ".join(words[:rng.choice([150, 149, 100])]))
    rows += [rows[-1]] * 40 + ["", None, "one two", "one two", "one  two", "a b c d e"]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_groups_equal_those_of_all_pairs(docs_of, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 16)
    rows = made_up_rows()
    got = {r.doc_id: r for r in nd.groups(docs_of(rows), recall=0.999999).collect()}
    assert {i: r.class_id for i, r in got.items()} == plain_groups(rows)
    alone = [i for i, r in got.items() if list(r.class_id for r in got.values()).count(r.class_id) == 1]
    assert all(got[i].n_links == 0 for i in alone)


def test_links_are_those_of_all_pairs(docs_of, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 16)
    monkeypatch.setattr(nd, "COUNT_BLOCK", 16)
    rows = made_up_rows()
    sets = [grams(t) for _, t in rows]

    def linked(i, j):
        both = len(sets[i] & sets[j])
        return (rows[i][1] or "") == (rows[j][1] or "") or both > 0 and both >= 0.8 * (len(sets[i]) + len(sets[j]) - both)

    want = {i: sum(linked(i, j) for j in range(len(rows)) if j != i) for i in range(len(rows))}
    assert {r.doc_id: r.n_links for r in nd.groups(docs_of(rows), recall=0.999999).collect()} == want


def test_one_document_of_each_group_stays(docs_of):
    rows = made_up_rows()
    kept = nd.filter_documents(docs_of(rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_groups(rows).values()))


def test_odd_rows(docs_of, odd_rows):
    docs = docs_of(odd_rows)
    rows = nd.groups(docs).collect()
    assert len(rows) == len(odd_rows)
    by_id = {r.doc_id: r.class_id for r in rows}
    assert by_id[1] == by_id[2] == 1 and by_id[5] == 5 and by_id[None] is None
    kept = nd.filter_documents(docs)
    assert kept.columns == docs.columns and kept.count() == len({t or "" for _, t in odd_rows})
    assert nd.groups(docs_of([])).collect() == []


def test_texts_without_ids_are_kept_apart(docs_of):
    rows = [(None, "first text of five words"), (None, "second text of five words"), (None, "second text of five words")]
    assert sorted(r.text for r in nd.filter_documents(docs_of(rows)).collect()) == sorted({t for _, t in rows})


def test_bands_reach_the_recall():
    n = nd.bands(0.8, 0.99, 5)
    assert 1 - (1 - 0.8 ** 5) ** n >= 0.99 > 1 - (1 - 0.8 ** 5) ** (n - 1)
