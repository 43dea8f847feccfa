"""Token ids of documents as ORC files, and reading them back.

Documents are put in ascending ``doc_id`` order over the files. Each row holds
the document's ids as an integer array (ORC writes it run-length encoded), its
place in the file and its number of ids, so stripes of one file can be read by
several tasks, and places in the corpus are known without reading ids. Row indexes
and a Bloom filter on ``doc_id`` let a reader of single documents skip stripes.

Defined results: a missing text counts as an empty one and gives the end id
alone; documents without an id come first; rows with equal ids are neighbours in
text order; an empty table gives no rows. Other columns are not written.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejado.llm.tables import documents, whole_text
from tejado.llm.word_tokens import WordTokens, slices, tokenizer_path
from tejado.session import run_dir

END_ID = 1
STORED = "doc_id bigint, start_in_file bigint, n_tokens bigint, ids array<int>"


def _encoder(path: str, end_id: int):
    def encode(batches):
        start = 0
        with WordTokens.of(path) as words:
            for batch in batches:
                for part in slices(batch):
                    ids, offsets = words.encode(part.column("text"))
                    ids = np.insert(ids, offsets[1:], end_id)
                    offsets = offsets + np.arange(len(offsets))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array(start + offsets[:-1], pa.int64()), pa.array(np.diff(offsets), pa.int64()),
                         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))],
                        names=["doc_id", "start_in_file", "n_tokens", "ids"])
                    start += int(offsets[-1])

    return encode


def write_token_files(docs: DataFrame, path: str, *, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of every text, each closed by ``end_id``, as ORC files under ``path``."""
    ordered = (docs.select("doc_id", whole_text().alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(_encoder(tokenizer, end_id), STORED).write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("maxRecordsPerFile", 0).orc(path))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).orc(path).withColumn("file", F.col("_metadata.file_path"))


def _with_start(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """``rows`` (file, start_in_file, ...) with ``start``; ``sizes`` has file, start_in_file, doc_id and n_tokens."""
    ends = sizes.groupBy("file").agg(F.max(F.col("start_in_file") + F.col("n_tokens")).alias("n"), F.min("doc_id").alias("first_id"))
    # One row per file: the window holds file totals, not documents.
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    return rows.join(offsets, "file").withColumn("start", F.col("file_start") + F.col("start_in_file"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``start``: the number of ids of all documents before this one.

    A filter on ``doc_id`` reaches the scan that reads ids.
    """
    stored = _stored(spark, path)
    return _with_start(stored, stored).select("doc_id", "start", "ids")


def _digest(batches):
    for batch in batches:
        lists = batch.column("ids")
        flat = lists.flatten().to_numpy().astype("<u4")
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("file", "doc_id", "start_in_file")), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
            names=["file", "doc_id", "start_in_file", "n_tokens", "ids_crc32"])


def token_file_digest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place, length and checksum."""
    path = run_dir(spark, "token_files")
    write_token_files(documents(spark, table_dir), path, tokenizer=tokenizer_path())
    # The ids stay where they are read: only their lengths and checksums are joined with the file offsets.
    read = _stored(spark, path).select("file", "doc_id", "start_in_file", "ids").mapInArrow(
        _digest, "file string, doc_id bigint, start_in_file bigint, n_tokens bigint, ids_crc32 bigint")
    read.write.parquet(f"{path}-digests")
    read = spark.read.parquet(f"{path}-digests")
    return _with_start(read, read).select("doc_id", "start", "n_tokens", "ids_crc32")
