"""Classifiers on held-out labelled documents of the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.llm import quality, toxicity
from basketry.llm.labelled import held_out
from basketry.sources.tables import read_table, table_path
from corpus_pipeline import drop_toxic


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.1"
    return read_table(spark, folder, "documents"), read_table(spark, folder, "labels")


@pytest.mark.parametrize(
    ("module", "score", "label", "limit", "least"),
    # The table has fewer than 300 toxic texts to learn from, in four languages.
    [(toxicity, toxicity.toxicity, "toxic", 0.5, 0.8), (quality, quality.quality, "quality", 0.3, 0.95)],
)
def test_held_out_documents_are_told_apart(spark, tables, module, score, label, limit, least):
    docs, labels = tables
    model = module.train(docs, labels)
    test = docs.join(labels, "doc_id").where(held_out(F.col("doc_id")))
    right = (score(F.col("text"), model, spark) >= limit).cast("int") == F.col(label)
    shares = {r[label]: r["share"] for r in test.withColumn("right", right).groupBy(label).agg(F.avg(F.col("right").cast("int")).alias("share")).collect()}
    assert shares[0] > 0.95 and shares[1] > least
    odd = spark.createDataFrame([(None,), ("",), ("word " * 50_000,)], "text string").select(score(F.col("text"), model, spark).alias("s"))
    assert all(0 <= r.s <= 1 for r in odd.collect())


def test_training_without_labels_gives_a_score(spark, tables):
    docs, labels = tables
    for module, score in ((toxicity, toxicity.toxicity), (quality, quality.quality)):
        model = module.train(docs.limit(0), labels.limit(0))
        assert docs.limit(3).select(score(F.col("text"), model, spark)).count() == 3


@pytest.mark.parametrize("usable", ["false", "toxic = 1"])
def test_documents_stay_when_labels_do_not_tell_them_apart(spark, medium_dir, workdir, usable):
    docs = read_table(spark, medium_dir, "documents")
    read_table(spark, medium_dir, "labels").where(usable).write.parquet(table_path(workdir, "labels"))
    assert drop_toxic(spark, docs, workdir).count() == docs.count() > 0


def test_the_class_prior_is_near_the_labelled_share(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels")
    share = labels.agg({"quality": "avg"}).first()[0]
    assert abs(quality.train(read_table(spark, medium_dir, "documents"), labels).prior - share) < 0.1
