"""The stages of the pipeline on stored documents: what stays, what goes, and the columns."""

from pyspark.sql import functions as F

import corpus_pipeline
from tejado.llm import near_duplicates, quality, toxicity
from tejado.llm.tables import documents, labels


def test_stages_act_on_what_is_left(spark, folder_of, tmp_path):
    folder = folder_of("sf0.01")
    docs = documents(spark, folder)
    columns, before, left = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs.columns == columns
        left[name] = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        assert left[name] <= before
        before = left[name]
    known = labels(spark, folder).collect()
    poor, good = {r.doc_id for r in known if r.quality == 0}, {r.doc_id for r in known if r.quality == 1}
    assert len(poor & left["quality"]) < 0.05 * len(poor) and len(good & left["quality"]) > 0.97 * len(good)
    assert left["near_duplicates"] == left["personal_data"] == left["packing"] < left["toxicity"]


def test_run_returns_the_packed_sequences(spark, folder_of):
    packed = corpus_pipeline.run(spark, folder_of("sf0.001"))
    assert "sequence_id" in packed.columns and packed.count() > 0


def test_filters_keep_columns_of_any_name(spark, docs_of):
    rows = docs_of([(i, f"some text number {i} with a few more words") for i in range(6)] + [(7, "some text number 1 with a few more words")])
    names = ["quality_score", "toxicity_score", "first_id", "digest", "head_digest", "row", "class_id", "Quality_Score_"]
    docs = rows.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    known = spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id bigint, quality int, toxic int")
    for kept in (quality.filter_documents(docs, known, 0.0), toxicity.filter_documents(docs, known, 2.0), near_duplicates.filter_documents(docs)):
        found = kept.collect()
        assert kept.columns == docs.columns and len(found) >= 6
        assert all(r[n] == f"{n}{r.doc_id}" for r in found for n in names)
