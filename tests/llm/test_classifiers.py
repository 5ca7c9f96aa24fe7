import os

import pytest

from tripflow.llm import jobs, quality, toxicity
from .conftest import prose

# words made up for the test stand for insults
INSULTS = ("gromblux", "vantrosk", "plimberq")


def insulting(seed):
    words = prose(seed, 80).split()
    for k, w in enumerate(INSULTS):
        words[10 + 20 * k] = w
    return " ".join(words)


def test_toxicity_of_unseen_texts(spark, odd_docs, no_docs):
    model = toxicity.train([prose(i, 80) for i in range(300)], [insulting(i) for i in range(1000, 1150)])
    rows = [(i, prose(i, 80)) for i in range(2000, 2100)] + [(i, insulting(i)) for i in range(3000, 3100)]
    got = toxicity.score_column(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert sum(r.score >= toxicity.THRESHOLD for r in got if r.doc_id < 3000) <= 3
    assert sum(r.score >= toxicity.THRESHOLD for r in got if r.doc_id >= 3000) >= 95
    scored = toxicity.score_column(odd_docs, model)
    assert sorted(scored.columns) == sorted(odd_docs.columns) and scored.count() == odd_docs.count()
    assert all(0 <= r.score <= 1 for r in scored.collect())
    assert toxicity.score_column(no_docs, toxicity.train([], [])).count() == 0


@pytest.mark.parametrize("job, label, threshold", [(jobs.quality_job, "quality", 0.96), (jobs.toxicity_job, "toxic", 0.92)])
def test_held_out_accuracy(spark, data_dir, job, label, threshold):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = job(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert len(got) > 500 and (got.predicted == got[label]).mean() >= threshold


def test_held_out_toxic_texts_are_caught_and_others_left(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = jobs.toxicity_job(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    caught = got.groupby("toxic").predicted.mean()
    assert caught[1] >= 0.4 and caught[0] <= 0.02


def test_passages_are_chosen_by_compression():
    passages, _ = toxicity.toxic_passages([insulting(i) for i in range(100)], [prose(i, 80) for i in range(200, 500)])
    assert all(any(w.encode() in p for p in passages) for w in INSULTS)
    assert sum(any(w.encode() in p for w in INSULTS) for p in passages) > 0.9 * len(passages)


def test_quality_of_odd_rows(odd_docs, no_docs):
    model = quality.train([prose(i, 80) for i in range(100)], [prose(i, 80) for i in range(200, 260)] + ["spam " * 90 for _ in range(40)])
    scored = quality.score_column(odd_docs, model)
    assert scored.count() == odd_docs.count() and all(0 <= r.score <= 1 for r in scored.collect())
    assert quality.score_column(no_docs, quality.train([], [])).count() == 0
