"""The quality model: held-out accuracy on stored labels, additivity, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from candela.llm import quality
from candela.llm.common import read, remainder


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = quality.fit(docs, labels.where(remainder("doc_id", 3) != 1))
    rows = quality.score(docs, model).join(labels, "doc_id").where(remainder("doc_id", 3) == 1).select("score", "quality").toPandas()
    assert ((rows.score >= 0.5) == (rows.quality == 1)).mean() > 0.95
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert 0.7 * docs.count() < kept.count() < docs.count()


def test_pairs_explain_what_single_features_cannot():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 1] > 0.5)).astype(float)
    model = quality.AdditiveModel(rows[:3000], labels[:3000])
    assert ((model(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    assert (0, 1) in model.pairs


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a", "x"), (3, "a", "x"), (4, "word " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, quality int")
    scores = [r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()]
    assert scores == [0.5] * 5
    one = quality.fit(docs, spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "doc_id long, quality int"))
    assert quality.score(docs, one).where(F.col("score").between(0, 1)).count() == 5
    assert quality.score(docs.limit(0), one).count() == 0
