"""Token ids of whole texts, token files and packing, against the tokenizer applied to each text."""

import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tejado.llm import packing, token_files, word_tokens
from tejado.llm.tables import documents

PATH = word_tokens.tokenizer_path()
PLAIN = word_tokens.load_tokenizer(PATH)


def ids_of(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from("aB1 '.,!st\n\t́İΣ")), max_size=40)))
def test_words_encode_like_whole_texts(texts):
    column = pa.array(["Before ", None, *texts], pa.string())[2:]
    ids, offsets = word_tokens.WordTokens.of(PATH).encode(column)
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [ids_of(t) for t in texts]


def test_token_files_hold_all_ids_in_order(spark, docs_of, odd_rows, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs_of(odd_rows).repartition(4), path, tokenizer=PATH)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    want = sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [(r.doc_id, r.ids) for r in got] == [(i, ids_of(t) + [token_files.END_ID]) for i, t in want]
    assert [r.start for r in got] == np.cumsum([0] + [len(r.ids) for r in got[:-1]]).tolist()


def test_one_document_is_read_without_the_ids_of_others(spark, docs_of, odd_rows, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs_of(odd_rows), path, tokenizer=PATH)
    one = token_files.read_token_files(spark, path).where("doc_id = 8")
    scans = [line for line in one._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan orc" in line]
    with_ids = [s for s in scans if "ids:array" in s]
    assert len(scans) == 2 and len(with_ids) == 1 and "EqualTo(doc_id,8)" in with_ids[0]
    assert [r.ids for r in one.collect()] == [ids_of(dict(odd_rows)[8]) + [token_files.END_ID]]


def test_token_files_of_an_empty_table(spark, docs_of, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs_of([]), path, tokenizer=PATH)
    assert token_files.read_token_files(spark, path).collect() == []


def test_token_file_digest(spark, folder_of):
    folder = folder_of("sf0.001")
    got = token_files.token_file_digest(spark, folder).orderBy("doc_id").collect()
    start = 0
    for r, d in zip(got, documents(spark, folder).orderBy("doc_id").collect(), strict=True):
        ids = ids_of(d.text) + [token_files.END_ID]
        assert tuple(r) == (d.doc_id, start, len(ids), crc(ids))
        start += len(ids)


def check_pieces(pieces, texts):
    """Every id lies in one piece, sequences are gapless, and what they hold is what the tokenizer gives."""
    docs, sequences = {}, {}
    for p in pieces:
        docs.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    for doc_id, text in texts.items():
        ids, at = ids_of(text) + [packing.END_ID], 0
        for p in sorted(docs[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), crc(ids[at:at + p.length]))
            at += p.length
        assert at == len(ids)
    padding = 0
    for members in sequences.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.LENGTH
        padding += 0 if at & (at - 1) == 0 else packing.LENGTH - at
    return padding / sum(p.length for p in pieces)


def test_packing_keeps_every_id_with_little_padding(spark, folder_of):
    docs = documents(spark, folder_of("sf0.01"))
    pieces = packing.pack_documents(docs, tokenizer=PATH).collect()
    assert check_pieces(pieces, {d.doc_id: d.text for d in docs.collect()}) < 0.01


def test_packing_of_odd_rows(docs_of, odd_rows):
    rows = {i: t for i, t in odd_rows}
    check_pieces(packing.pack_documents(docs_of(list(rows.items())), tokenizer=PATH).collect(), rows)
    twice = packing.pack_documents(docs_of([(5, "Twice."), (5, "Twice.")]), tokenizer=PATH).collect()
    assert sum(p.length for p in twice) == 2 * (len(ids_of("Twice.")) + 1)
    assert packing.pack_documents(docs_of([]), tokenizer=PATH).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_cuts_cost_as_little_as_trying_all(seed):
    rng = np.random.default_rng(seed)
    ends = np.cumsum(rng.integers(1, 9, 40))
    penalties = rng.choice([0, 3, 9], 40)
    cost, _ = packing.choose_cuts(ends, penalties, length=20)
    at, best = [0, *ends.tolist()], [0]
    for j in range(1, len(at)):
        best.append(min(best[i] + 20 - (at[j] - at[i]) for i in range(j) if at[j] - at[i] <= 20) + int(penalties[j - 1]))
    assert cost.tolist() == best


@pytest.mark.parametrize("make", [packing._packer, token_files._encoder])
def test_an_idle_worker_holds_no_words(monkeypatch, make):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    words = word_tokens.WordTokens.of(PATH)
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": [f"some words and {i}"]}) for i in range(3)]
    assert sum(b.num_rows for b in make(PATH, 2)(iter(batches))) >= 3
    assert word_tokens.WordTokens.of(PATH) is words and not words.known and not len(words.ids)
