import os
import uuid

import numpy as np
from pyspark.sql import functions as F

from gridiron.operators import text_classifier as T


def _rows(spark, n=3000):
    """Made-up rows: feature 0, 1 or 2 tells the label, the others are noise."""
    return spark.range(n, numPartitions=3).select(
        "id", (F.col("id") % 3).cast("double").alias("label"),
        F.array((F.col("id") % 3).cast("int"), (3 + F.col("id") % 7).cast("int")).alias("features"),
        F.array(F.lit(1.0), (1 + F.col("id") % 2).cast("double")).alias("counts"))


def _wrong(rows, weights):
    named = T.classify(rows, weights, ["0", "1", "2"], "predicted")
    assert named.columns == ["id", "label", "predicted"]
    return named.where(F.col("label").cast("int").cast("string") != F.col("predicted")).count()


def test_rows_are_computed_once_however_many_steps(spark, scratch):
    def noted(batches):
        open(os.path.join(scratch, uuid.uuid4().hex), "w").close()
        yield from batches

    rows = _rows(spark)
    weights = T.train(rows.mapInArrow(noted, rows.schema), 10, 3, steps=20, penalty=0.0005)
    assert len(os.listdir(scratch)) == rows.rdd.getNumPartitions()
    assert _wrong(rows, weights) == 0


def test_gradient_equals_that_of_dense_rows():
    rng = np.random.default_rng(5)
    width, classes = 50, 4
    # Rows without features, and longer than one part.
    lengths = np.array([0, 3, 45, 1, 0, 20, 40])
    features = np.concatenate([rng.choice(width, n, replace=False) for n in lengths])
    counts = rng.integers(1, 4, len(features))
    labels = rng.integers(0, classes, len(lengths))
    dense = np.zeros((len(lengths), width))
    dense[np.repeat(np.arange(len(lengths)), lengths), features] = counts
    weights = T.Weights(rng.normal(size=(width, classes)) / 5, rng.normal(size=classes))
    block = T.pack(labels, features, counts, lengths, width)

    p = np.exp(dense @ weights.features + weights.intercepts)
    p /= p.sum(axis=1, keepdims=True)
    off = p - np.eye(classes)[labels]
    loss, by_feature, by_class = T.gradient([block], weights)
    assert np.isclose(loss, -np.log(p[np.arange(len(labels)), labels]).sum())
    assert np.allclose(by_feature, dense.T @ off) and np.allclose(by_class, off.sum(axis=0))

    (having, total, squares), _ = T.moments([block], width, classes)
    assert np.array_equal(having, (dense > 0).sum(axis=0))
    assert np.array_equal(total, dense.sum(axis=0)) and np.array_equal(squares, (dense ** 2).sum(axis=0))
