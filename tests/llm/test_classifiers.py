"""Quality and toxicity scores by their accuracy on held-out documents, and on odd rows."""

import tracemalloc

import pyarrow as pa
import pytest

from tejado.llm import quality, toxicity
from tejado.llm.tables import labels

LABELS = "doc_id bigint, quality int, toxic int"


@pytest.mark.parametrize("module, column, accuracy", [(quality, "quality", 0.98), (toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, folder_of, module, column, accuracy):
    folder = folder_of("sf0.1")
    rows = (module.scored_documents(spark, folder).join(labels(spark, folder), "doc_id").where("held_out")
            .select("predicted", column, "score").collect())
    assert sum(r.predicted == r[column] for r in rows) / len(rows) > accuracy
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("module", [quality, toxicity])
def test_odd_rows(spark, docs_of, odd_rows, module):
    docs = docs_of(odd_rows * 2)
    known = spark.createDataFrame([(1, 1, 0), (6, 0, 1), (7, 0, 1), (8, 1, 0), (8, None, None), (None, 1, 1), (-4, 1, 0), (5, 1, 1)], LABELS)
    scored = module.with_scores(docs, module.fit(docs, known))
    assert scored.count() == 2 * len(odd_rows) and set(docs.columns) < set(scored.columns)
    nothing = known.limit(0)
    assert module.with_scores(docs, module.fit(docs, nothing)).count() == 2 * len(odd_rows)
    assert module.filter_documents(docs, nothing).columns == docs.columns
    assert module.filter_documents(docs, nothing).count() == 2 * len(odd_rows)  # nothing known: nothing is rejected
    assert module.filter_documents(docs.limit(0), known).count() == 0


def test_kernel_tolerates_changed_words():
    kernel = toxicity.Kernel(["worthless"])
    words = ["worthless", "worth-less", "w.orthless", "worthles", "wherever", "less"]
    near, values = kernel.words(words)
    value = dict(zip((words[i] for i in near), values[:, 0]))
    assert value["worthless"] > 0.9 and min(value["worth-less"], value["w.orthless"], value["worthles"]) > 0.3
    assert value.get("wherever", 0) < 0.05 and value.get("less", 0) < 0.3
    assert kernel.texts(pa.array(["w o r t h l e s s", None]))[0, 0] > 0.6


def test_texts_with_signs_inside_words():
    kernel = toxicity.Kernel(["worthless", "idiot"])
    texts = ["worthless idiot", "w.orthless, i.d.i.o.t!", "wor;thless i-d-i-o-t", "so worthless,idiot.", "a worthless idiotic idiot, an idiot", "w.o.r.t.h.l.e.s.s i*d*i*o*t"]
    assert kernel.texts(pa.array(texts)).min() > 0.6


def test_words_of_three_letters_can_be_landmarks(spark, docs_of):
    rows = [(i, "you big oaf there" if i % 2 else "you big dear there") for i in range(60)]  # made up for the test
    known = spark.createDataFrame([(i, 1, i % 2) for i, _ in rows], LABELS)
    assert "oaf" in toxicity.fit(docs_of(rows), known).kernel.landmarks


def test_likeness_of_many_words_takes_little_memory():
    kernel = toxicity.Kernel(["worthless", "idiot"] * 48)
    words = [f"worth{i:06}less" for i in range(60_000)]  # made up for the test
    tracemalloc.start()
    near, values = kernel.words(words)
    peak = tracemalloc.get_traced_memory()[1] - values.nbytes * 2
    tracemalloc.stop()
    assert peak < 60_000_000
    last = kernel.words(words[-5:])
    assert near[-5:].tolist() == (last[0] + len(words) - 5).tolist() and (values[-5:] == last[1]).all()
