"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule. A policy is a versioned set of rules, so applying a new
policy, or finding what leaving a rule out would change, takes bitwise operations
on the ledger and never reads the texts again.

Words are runs of characters other than the six ASCII white-space characters.
Everything is a native column expression. Three-word windows are compared by
64-bit hashes, sorted only if a text repeats any, so a text of n words takes at
most n log n steps however often it repeats itself.

Defined results: a missing or empty text has no words and all measurements 0,
and fails the rule on length; repeated rows each get a row; an empty table gives
an empty ledger; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.llm.tables import documents, whole_text

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Each rule says when a document fails it. A rule's place is its bit: new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "shouting": "2 * n_upper > word_chars",
    "repeated_lines": "n_dup_lines > 2 AND 2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
}

#: The rules that reject a document, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice, from the words' hashes."""
    windows = F.when(F.size(hashes) >= 4, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - 3),
        lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)),
    )).otherwise(F.array().cast("array<bigint>"))

    def starts(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda w, k: (
            F.coalesce(w["h"] == F.get(ordered, k - 1)["h"], F.lit(False))
            | F.coalesce(w["h"] == F.get(ordered, k + 1)["h"], F.lit(False))))
        return F.array_sort(F.transform(repeated, lambda w: w["i"]))

    def covered(places: Column) -> Column:
        # In order, each window covers three words less those that the next one covers too.
        return F.aggregate(
            F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3)))),
            F.lit(0), lambda total, n: total + n)

    return _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(
        _with(_with(F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), starts), covered)))


def measure(text: Column) -> Column:
    """All measurements of a text, as a struct of integers."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    of_words = _with(F.transform(words, lambda w: F.xxhash64(w)),
                     lambda h: F.struct(F.size(h).alias("n"), _repeated_words(h).alias("repeated")))
    of_lines = _with(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    return F.struct(
        of_words.alias("words"), of_lines.alias("lines"),
        F.length(F.translate(text, SPACES, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: measurements, and ``failed`` with one bit per failed rule."""
    measured = docs.select("doc_id", measure(whole_text()).alias("m")).select(
        "doc_id", *[F.col(c).cast("bigint").alias(n) for c, n in (
            ("m.words.n", "n_words"), ("m.word_chars", "word_chars"), ("m.n_symbols", "n_symbols"),
            ("m.lines.repeated", "n_dup_lines"), ("m.words.repeated", "n_repeat_words"),
            ("m.lines.n", "n_lines"), ("m.n_upper", "n_upper"))])
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("bigint") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def passes(version: str) -> Column:
    """Whether a document of a ledger passes the policy ``version``."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[version])).cast("bigint")) == 0


def ablation(rows: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would pass without it.

    One aggregation with a map-side part: each input partition sends one row.
    """
    policy = F.lit(mask(POLICIES[version])).cast("bigint")
    relevant = F.col("failed").bitwiseAND(policy)
    counts = rows.agg(*[c for r in POLICIES[version] for c in (
        F.count_if(relevant.bitwiseAND(F.lit(mask((r,))).cast("bigint")) != 0).alias(f"{r}_failed"),
        F.count_if(relevant == mask((r,))).alias(f"{r}_alone"))])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}_failed").alias("n_failed"), F.col(f"{r}_alone").alias("n_only_this"))
        for r in POLICIES[version]])))


def judged_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base policy and of the current one."""
    return ledger(documents(spark, table_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "n_lines", "n_upper", "failed")
