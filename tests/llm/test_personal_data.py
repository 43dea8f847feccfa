"""Spans against plain regular expressions over whole texts. All personal data here is made up for the test."""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from tejado.llm import personal_data as pd
from tejado.llm.tables import documents

AUTOMATON = pd._automaton()


def plain(text):
    spans = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        spans += [(1, *m.span())] if all(int(x) <= 255 for x in m.group().split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub("[^0-9]", "", m.group())
        total = sum(sum(map(int, str(int(c) * (1 + i % 2)))) for i, c in enumerate(reversed(d)))
        spans += [(2, *m.span())] if 16 <= len(d) <= 19 and total % 10 == 0 else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        spans += [(3, *m.span())] if 8 <= len(re.sub("[^0-9]", "", m.group())) <= 15 else []
    return sorted(spans)


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet=st.sampled_from("012459@@..+-- ()ab%é\n"), max_size=60))
def test_base_spans_equal_plain_matches(text):
    assert [s for s in pd.find_spans(text, AUTOMATON) if s[0] < 4] == plain(text)


def test_base_spans_of_stored_documents(spark, folder_of):
    docs = {d.doc_id: d.text or "" for d in documents(spark, folder_of("sf0.01")).collect()}
    rows = pd.found_personal_data(spark, folder_of("sf0.01")).collect()
    assert len(rows) == len(docs)
    for r in rows:
        base = [s for s in r.spans.split(",") if s.split(":")[0] in pd.BASE_KINDS]
        assert ",".join(base) == pd.written(plain(docs[r.doc_id]))
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(base)


def test_added_kinds():
    text = 'See https://a.example/x?y=1. Account no. 1234-5678 90 is new; token = "0a1b2c3d4e5f" but tokens 123456 and account holders stay.'
    found = {(pd.KINDS[k], text[a:b]) for k, a, b in pd.find_spans(text, AUTOMATON)}
    assert {("url", "https://a.example/x?y=1"), ("account", "1234-5678 90"), ("account", "0a1b2c3d4e5f")} == {
        f for f in found if f[0] in ("url", "account")}


def test_redaction_of_odd_rows(docs_of, odd_rows):
    rows = [*odd_rows, (30, "Write to ann@mail.example or +1 (555) 010-9999.")]
    got = pd.redact_documents(docs_of(rows)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[30].text == "Write to <EMAIL> or <PHONE>." and by_id[30].n_chars == len(by_id[30].text)
    assert by_id[1].text is None and by_id[2].text == ""
    assert pd.redact_documents(docs_of([])).collect() == []


def test_cues_in_any_case_and_short_secrets():
    # Made-up identifiers and secrets.
    found = {
        "API key: ab12cd34ef": "ab12cd34ef", "User ID 12345678": "12345678", "İ Customer ID: 12345678.": "12345678",
        "Account Number: 12345678": "12345678", "Account No: 12345678": "12345678",
        "password: hunter2": "hunter2", "Password=correct!horse, then": "correct!horse", '"secret": "p@ssw0rd"': "p@ssw0rd",
        "token abc12x": "abc12x", "password: abc1234!xyz": "abc1234!xyz",
    }
    for text, item in found.items():
        assert [text[a:b] for k, a, b in pd.find_spans(text, AUTOMATON) if k == 5] == [item], text
    for text in ("a secret garden of roses", "Forgot your password? Write to us.", "Password:\nRemember me", "the account of yesterday"):
        assert pd.find_spans(text, AUTOMATON) == [], text


def test_words_after_an_identifier_stay():
    # Made-up sentences and identifiers.
    texts = {
        "Account 12345678 was closed in 2019 by branch 7 of the bank.": "Account <ACCOUNT> was closed in 2019 by branch 7 of the bank.",
        "IBAN GB29 NWBK 6016 1331 9268 19 and 3 more": "IBAN <ACCOUNT> and 3 more",
        "IBAN DE89 3704 0044 0532 0130 00.": "IBAN <ACCOUNT>.",
        "account of 12 people, passport 1234": "account of 12 people, passport 1234",
    }
    for text, want in texts.items():
        assert pd.redacted(text, pd.find_spans(text, AUTOMATON)) == want


def test_a_megabyte_of_cues_takes_seconds():
    for cue in ("token ", "token#", "token=", "account no ", "secret: ", "password 1 ", "token-", "user id:"):
        began = time.process_time()
        pd.find_spans(cue * (1_000_000 // len(cue)), AUTOMATON)
        assert time.process_time() - began < 10, cue
