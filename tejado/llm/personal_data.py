"""Personal data in texts by anchor expansion.

An Aho-Corasick automaton finds anchors in one pass: at-signs, plus signs, digits,
schemes and the cues that come before identifiers. From each anchor a small parser
expands to the boundaries of the item and validates it. A parser never looks at
characters it has already used, so a text takes linear time.

Kinds: ``email``, ``ip``, ``card`` (Luhn checksum), ``phone``, ``url`` (with a scheme) and
``account`` (an identifier or secret after a cue such as "account" or "token").
Spans are counted in code points, the end exclusive.

Defined results: a missing or empty text has no spans; repeated rows each get a row; an
empty table gives no rows. ``redact_documents`` keeps all columns; the rest ignores other
columns than ``doc_id`` and ``text``.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.llm.tables import documents, whole_text
from tejado.llm.word_tokens import slices

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

SCHEMES = ("http://", "https://", "ftp://")
CUES = ("account", "acct", "iban", "passport", "ssn", "licence no", "license no", "customer id", "user id",
        "token", "password", "secret", "api key", "api_key")
SECRETS = frozenset(CUES[CUES.index("token"):])

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
URL = re.compile(r"[^\s<>\"']+")
#: After a cue: an optional "no" or "number", up to four signs, then words that each hold a digit, or are the
#: four capitals of a bank between such words. The first other word ends the identifier.
ACCOUNT = re.compile(r"""(?x) (?:\s(?i:no|nr|number)\b\.?)? [\s:=\#"']{1,4}
    ( (?=[A-Za-z0-9]) [A-Za-z-]*+[0-9][A-Za-z0-9-]*+ (?: \x20 (?: [A-Za-z]*+[0-9][A-Za-z0-9-]*+ | [A-Z]{4}(?=\x20[0-9]) ) )*+ )""")

#: After the cue of a secret: up to four signs on the same line, and at least six characters of any kind.
SECRET_SIGNS = re.compile(r"[\x20\t:=#\"']{1,4}+")
SECRET = re.compile(r"[^\s\"'<>]{6,}")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    anchors = [("@", "email"), ("+", "phone"), *((d, "digit") for d in "0123456789")]
    anchors += [*((s, "url") for s in SCHEMES), *((c, "account") for c in CUES)]
    for anchor, kind in anchors:
        found.add_word(anchor, (kind, len(anchor)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def ascii_lower(text: str) -> str:
    """The text with A-Z in lower case and every other character as it is, so that places stay the same."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def find_secret(text: str, at: int, barren: int) -> tuple[tuple[int, int] | None, int]:
    """Start and end of the secret after a cue that ends at ``at``, and up to where no digit is known to follow.

    After a colon or an equals sign any word is one; elsewhere it needs a digit, as "password" and
    "secret" are also words of ordinary sentences. ``barren`` is what the last call gave.
    """
    signs = SECRET_SIGNS.match(text, at)
    assigned = signs and (":" in signs.group() or "=" in signs.group())
    if signs and (assigned or signs.end() >= barren) and (m := SECRET.match(text, signs.end())):
        value = m.group().rstrip(".,;:)")
        if len(value) >= 6 and (assigned or any(c.isdigit() for c in value)):
            return (m.start(), m.start() + len(value)), barren
        barren = m.end()
    return None, barren


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(place of the kind in KINDS, start, end) of all items, in that order."""
    spans: list[tuple[int, int, int]] = []
    used = dict.fromkeys(KINDS, 0)
    digit_before, barren = -2, 0
    lowered = ascii_lower(text)
    for last, (kind, size) in automaton.iter(lowered):
        start = last + 1 - size
        if kind == "digit":
            if digit_before == last - 1 and last not in (used["ip"], used["card"]):
                digit_before = last
                continue
            digit_before = last
            if start >= used["ip"] and (m := IP.match(text, start)):
                used["ip"] = m.end()
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
                    spans.append((1, start, m.end()))
            if start >= used["card"] and (m := CARD.match(text, start)):
                used["card"] = m.end()
                digits = m.group().replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append((2, start, m.end()))
        elif start < used[kind]:
            continue
        elif kind == "email":
            first = start
            while first > used["email"] and text[first - 1] in LOCAL:
                first -= 1
            if first < start and (m := DOMAIN.match(text, start + 1)):
                used["email"] = m.end()
                spans.append((0, first, m.end()))
        elif kind == "phone":
            if m := PHONE.match(text, start):
                used["phone"] = m.end()
                if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
                    spans.append((3, start, m.end()))
        elif kind == "url":
            if (m := URL.match(text, last + 1)) and (end := last + 1 + len(m.group().rstrip(".,;:!?)"))) > last + 1:
                used["url"] = end
                spans.append((4, start, end))
        elif not start or not text[start - 1].isalnum():
            found = []
            if lowered[start:last + 1] in SECRETS:
                secret, barren = find_secret(text, last + 1, barren)
                found += [secret] if secret else []
            if m := ACCOUNT.match(text, last + 1):
                value = m.group(1).rstrip("-")
                if sum(c.isdigit() for c in value) >= 4 and sum(c.isalnum() for c in value) >= 6:
                    found.append((m.start(1), m.start(1) + len(value)))
            if found:
                first, used["account"] = min(f[0] for f in found), max(f[1] for f in found)
                spans.append((5, first, used["account"]))
    return sorted(spans)


def written(spans: list[tuple[int, int, int]]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; of spans that overlap, the first to start."""
    out, at = [], 0
    for k, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"<{KINDS[k].upper()}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def spans_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the spans found in each text, as an array of (kind, start, end)."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def find(batches):
        automaton = _automaton()
        for batch in batches:
            for part in slices(batch):
                found = [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in find_spans(t, automaton)]
                         for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(kind))], names=["doc_id", "spans"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        find, "doc_id bigint, spans array<struct<kind string, start int, end int>>")


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind, and ``n_chars`` as it then is. A missing text stays missing."""
    columns = docs.columns

    def redact(batches):
        automaton = _automaton()
        for batch in batches:
            for part in slices(batch):
                texts = [None if t is None else redacted(t, find_spans(t, automaton)) for t in part.column("text").to_pylist()]
                new = {"text": pa.array(texts, part.column("text").type)}
                yield pa.RecordBatch.from_arrays([new.get(c, part.column(c)) for c in columns], names=columns)

    changed = docs.mapInArrow(redact, docs.schema)
    return changed.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in columns else changed


def _count(kind: str):
    return F.size(F.filter("spans", lambda s: s["kind"] == kind))


def found_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    spans = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    base = F.transform(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS)),
                       lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return spans_of(documents(spark, table_dir)).select(
        "doc_id", *[_count(k).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"), F.array_join(spans, ",").alias("spans"))
