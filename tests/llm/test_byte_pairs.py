"""Byte-pair ids against a reference encoder, and exact round trips."""

import hashlib

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tejado.llm import byte_pairs
from tejado.llm.tables import documents

PATH = byte_pairs.rank_path()
PLAIN = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(PATH), special_tokens={})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from("aeB1 '.,!st\n\t\x00\x01\x1c\x85\xa0 ")), max_size=40)))
def test_ids_equal_the_reference_encoder(texts):
    coder = byte_pairs.BytePairs.of(PATH)
    ids, offsets = coder.encode(pa.array(["Before ", None, *texts], pa.string())[2:])
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [PLAIN.encode_ordinary(t) for t in texts]
    assert coder.decode(ids, offsets) == [t.encode() for t in texts]


def check(docs):
    got = byte_pairs.round_trip_digests(docs, ranks=PATH).collect()
    want = []
    for d in docs.collect():
        text = d.text or ""
        ids = PLAIN.encode_ordinary(text)
        want.append((d.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4")).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_round_trip_of_documents(spark, folder_of):
    check(documents(spark, folder_of("sf0.001")))


def test_stored_ids_decode_to_the_texts(docs_of, odd_rows):
    docs = docs_of(odd_rows)
    got = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, ranks=PATH), ranks=PATH).collect()
    assert sorted(bytes(r.bytes) for r in got) == sorted((t or "").encode() for _, t in odd_rows)


def test_long_words_take_few_steps():
    rng = np.random.default_rng(5)
    words = ["x" * 30_000, "ab" * 4_000, "é" * 3_000, "".join(rng.choice(list("abcdefgh"), 900)), "".join(rng.choice(list("the "), 4000))]
    ids, offsets = byte_pairs.BytePairs.of(PATH).encode(pa.array(words))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [PLAIN.encode_ordinary(w) for w in words]


def test_round_trip_of_odd_rows(docs_of, odd_rows):
    check(docs_of(odd_rows))
    check(docs_of([]))


def test_dense_text_stays_within_the_memory_limit():
    rng = np.random.default_rng(7)
    # Made-up runs of sixty Chinese characters without spaces.
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x5200, 60))) for _ in range(6_000)]
    coder = byte_pairs.BytePairs(PATH)
    ids, offsets = coder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])][::97] == [PLAIN.encode_ordinary(t) for t in texts[::97]]
    assert coder.decode(ids, offsets) == [t.encode() for t in texts]


def test_texts_longer_than_what_is_decoded_at_once(monkeypatch):
    monkeypatch.setattr(byte_pairs, "DECODE_IDS", 7)
    texts = ["a few words that are cut in the middle", "", "x", "and some more words here, too"]
    coder = byte_pairs.BytePairs.of(PATH)
    assert coder.decode(*coder.encode(pa.array(texts))) == [t.encode() for t in texts]
