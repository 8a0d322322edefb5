"""Both classifiers reach a stated accuracy on documents they were not trained on."""

import pytest
from pyspark.sql import functions as F

from keyedflow.llm import quality_classifier, toxicity

from ..conftest import data_dir


@pytest.mark.parametrize(
    "job, label, least",
    [(quality_classifier.quality_scores_job, "quality", 0.97), (toxicity.toxicity_scores_job, "toxic", 0.93)],
)
def test_held_out_accuracy(spark, job, label, least):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = job(spark, folder).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
    assert right.first()[0] >= least


def test_classifiers_handle_odd_rows(spark):
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000), (3, "\n"), (None, "x")], "doc_id long, text string")
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some_labels = spark.createDataFrame([(3, 1, 0), (2, None, None), (None, 0, 1)], no_labels.schema)
    for labels in (no_labels, some_labels):
        good = quality_classifier.fit_quality(texts, labels)
        bad = toxicity.fit_toxicity(texts, labels)
        scores = texts.select(quality_classifier.quality_score(F.col("text"), good), toxicity.toxicity_score(F.col("text"), bad)).collect()
        assert len(scores) == 5 and all(0 <= s <= 1 for row in scores for s in row)
    assert quality_classifier.keep_good(texts.limit(0), good).columns == texts.columns
