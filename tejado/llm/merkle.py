"""Fingerprints of documents as Merkle trees over phrases, paragraphs and sections.

Sections are parted by blank lines and paragraphs by line breaks, so no character is left
out. A paragraph's digest is taken of its text, a section's of its paragraphs' digests and
the root's of its sections'. Equal roots mean equal texts, and following the digests that
differ from the root down leads to the edited paragraphs. Paragraphs are marked further by
short hashes of their phrases (up to eight words, ending at punctuation), which measure how
alike two texts are.

A fingerprint is the whole tree as a string: ``root:``, then each section as ``digest>``,
its paragraphs and ``/``, and each paragraph as ``digest=``, its phrase marks and ``.``.
Stored fingerprints are enough to locate edits. Everything is a native column expression.

Defined results: a missing text is an empty one, whose fingerprint is like itself and
unlike any other; repeated rows each get a row; an empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejado.llm.tables import documents, whole_text
from tejado.session import run_dir

SECTION_BREAK, PARAGRAPH_BREAK = "\n\n", "\n"
PHRASE = r"(?:\S++(?<![.,;:!?])\s++(?=\S)){0,7}+\S++"
#: Stands for a missing document id, so that documents without one come first.
NO_ID = -(1 << 63)
#: Hexadecimal digits of the root, and of a section's or paragraph's digest as written in a fingerprint.
ROOT_DIGITS, BRANCH_DIGITS = 64, 16


def tree(text: Column) -> Column:
    """The sections of a text: arrays of paragraphs with ``digest`` and phrase ``marks``."""
    def paragraph(p: Column) -> Column:
        marks = F.transform(F.regexp_extract_all(p, F.lit(PHRASE), F.lit(0)), lambda x: F.hash(x))
        return F.struct(F.md5(p.cast("binary")).alias("digest"), marks.alias("marks"))

    return F.transform(F.split(text, SECTION_BREAK), lambda s: F.transform(F.split(s, PARAGRAPH_BREAK), paragraph))


def section_digest(section: Column) -> Column:
    return F.md5(F.array_join(section["digest"], "").cast("binary"))


def root(sections: Column) -> Column:
    """The digest of the whole tree."""
    return F.sha2(F.array_join(F.transform(sections, section_digest), "").cast("binary"), 256)


def marks(sections: Column) -> Column:
    """The different phrase marks of a tree."""
    return F.array_distinct(F.flatten(F.flatten(F.transform(sections, lambda s: s["marks"]))))


def fingerprint(sections: Column) -> Column:
    """The tree as a string; see the module's description for its form."""
    def paragraph(p: Column) -> Column:
        found = F.transform(p["marks"], lambda x: F.lower(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF)))))
        return F.concat(F.substring(p["digest"], 1, BRANCH_DIGITS), F.lit("="), F.array_join(found, ","), F.lit("."))

    def section(s: Column) -> Column:
        return F.concat(F.substring(section_digest(s), 1, BRANCH_DIGITS), F.lit(">"), F.array_join(F.transform(s, paragraph), ""), F.lit("/"))

    return F.concat(root(sections), F.lit(":"), F.array_join(F.transform(sections, section), ""))


def likeness(root_a: Column, marks_a: Column, root_b: Column, marks_b: Column) -> Column:
    """From 0 to 1: 1 for equal roots, else twice the common marks over the marks of both."""
    both = F.size(marks_a) + F.size(marks_b)
    shared = F.when(both > 0, 2.0 * F.size(F.array_intersect(marks_a, marks_b)) / both).otherwise(0.0)
    return F.when(root_a == root_b, 1.0).otherwise(shared)


def _unmatched(branches: DataFrame, *place: str) -> DataFrame:
    """Branches of one side that the other side lacks. Equal digests are matched in order, one with one."""
    nth = F.row_number().over(Window.partitionBy("doc_id", "change", "digest").orderBy(*place))
    both = F.count(F.lit(1)).over(Window.partitionBy("doc_id", "digest", "_nth"))
    return branches.withColumn("_nth", nth).withColumn("_both", both).where("_both = 1").drop("_nth", "_both")


def edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """(doc_id, change, section, paragraph): paragraphs ``removed`` from the old text or ``added`` in the new one.

    Both tables hold ``doc_id`` and ``fingerprint``; texts aren't needed. Places count from 0, in the old text
    for removed paragraphs and in the new one for added ones. Documents of equal roots and sections of equal
    digests are passed over, so an insertion doesn't mark what follows it. Documents that only one table
    has, or without an id, give no rows; of several fingerprints of an id the least is taken.
    """
    old, new = (t.groupBy("doc_id").agg(F.min("fingerprint").alias(name)) for t, name in ((before, "old"), (after, "new")))
    differing = old.join(new, "doc_id").where(F.substring("old", 1, ROOT_DIGITS) != F.substring("new", 1, ROOT_DIGITS))
    sides = differing.select("doc_id", F.inline(F.array(*[
        F.struct(F.lit(change).alias("change"), F.substring_index(c, ":", -1).alias("tree")) for change, c in (("removed", "old"), ("added", "new"))])))

    def branches(parts: DataFrame, text: str, end: str, name: str, *keep: str) -> DataFrame:
        listed = parts.select("doc_id", "change", *keep, F.posexplode(F.split(text, end)).alias(name, "branch"))
        return listed.where("branch <> ''").withColumn("digest", F.substring("branch", 1, BRANCH_DIGITS))

    sections = _unmatched(branches(sides, "tree", "/", "section"), "section")
    inner = sections.withColumn("branch", F.substring_index("branch", ">", -1))
    return _unmatched(branches(inner, "branch", "[.]", "paragraph", "section"), "section", "paragraph").select(
        "doc_id", "change", "section", "paragraph")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, the tree, its root, marks and fingerprint of each text."""
    grown = docs.select("doc_id", tree(whole_text()).alias("tree"))
    return grown.select("doc_id", "tree", root(F.col("tree")).alias("root"), marks(F.col("tree")).alias("marks"),
                        fingerprint(F.col("tree")).alias("fingerprint"))


def _neighbours(docs: DataFrame) -> DataFrame:
    """For each id its ``previous`` one in ascending order, that of the first being the last, and the
    characters of the longest text of the previous id.

    Only ids and lengths are sorted: in ranges, with the ends of ranges joined by a table
    of one row for each range.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "neighbours")
    ids = docs.groupBy("place").agg(F.max(F.length("text")).alias("n"))
    ids.repartitionByRange("place").withColumn("part", F.spark_partition_id()).write.parquet(path)
    ids = spark.read.parquet(path)
    within = Window.partitionBy("part").orderBy("place")
    item = F.struct("place", "n")
    last = ids.groupBy("part").agg(F.max(item).alias("last"))
    final = F.max("last").over(Window.partitionBy())
    last = last.select("part", F.coalesce(F.lag("last").over(Window.orderBy("part")), final).alias("before"))
    linked = ids.withColumn("previous", F.lag(item).over(within)).join(last, "part")
    before = F.coalesce("previous", "before")
    return linked.select("place", before["place"].alias("previous"), before["n"].alias("previous_n"))


def with_next(docs: DataFrame) -> DataFrame:
    """Each text with the beginning, root and marks of the text of the next id.

    The texts are dealt out by id once. What a document needs of the next one, a quarter of
    its own length at most and the marks, is sent to it. Of several texts with the next id,
    the least is taken.
    """
    docs = docs.select(whole_text().alias("text"), F.coalesce("doc_id", F.lit(NO_ID)).alias("place"))
    # Both sides of the join read one exchange of the texts. That needs the same columns on both sides, and no
    # row number: a limit on one would be pushed below the exchange.
    ranked = docs.withColumn("is_least", F.lag("place").over(Window.partitionBy("place").orderBy("text")).isNull())
    sent = ranked.where("is_least").join(_neighbours(docs), "place").select(
        F.col("previous").alias("place"), F.expr("substring(text, 1, previous_n div 4)").alias("next_start"), tree(F.col("text")).alias("next_tree"))
    sent = sent.select("place", "next_start", root(F.col("next_tree")).alias("next_root"), marks(F.col("next_tree")).alias("next_marks"))
    return ranked.join(sent, "place").withColumn("doc_id", F.nullif("place", F.lit(NO_ID))).drop("is_least", "place")


def edit_sensitivity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprints of all documents before and after an edit, and how alike they stay.

    The edit replaces the last quarter of a text by as many characters from the start of the
    next document (all of it, if it is shorter).
    """
    n = F.length("text")
    rows = with_next(documents(spark, table_dir)).withColumn(
        "edited", F.expr("concat(substring(text, 1, length(text) - length(text) div 4), substring(next_start, 1, length(text) div 4))"))
    rows = rows.select("doc_id", n.cast("bigint").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       "next_root", "next_marks", tree(F.col("text")).alias("tree"), tree(F.col("edited")).alias("edited_tree"))
    rows = rows.select("*", *[f(F.col(t)).alias(f"{p}{name}") for t, p in (("tree", ""), ("edited_tree", "edited_"))
                              for f, name in ((fingerprint, "fingerprint"), (marks, "marks"))])
    own, edited = (F.substring(c, 1, ROOT_DIGITS) for c in ("fingerprint", "edited_fingerprint"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(own, F.col("marks"), edited, F.col("edited_marks")).alias("near_edited"),
        likeness(own, F.col("marks"), F.col("next_root"), F.col("next_marks")).alias("near_next"))
