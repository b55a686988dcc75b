"""The kernel SVM on points made up for the tests, and its jobs on the image tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from scanflow.plans import models

POINTS = "path long, label int, features array<double>"


@pytest.fixture(scope="module")
def rings(spark):
    """Three rings around each other: no straight line parts them."""
    rng, rows = np.random.default_rng(1), []
    for i in range(600):
        label, angle = i % 3, rng.uniform(0, 2 * math.pi)
        radius = 0.5 + label + rng.normal(0, 0.08)
        rows.append((i, 10 * label - 3, [radius * math.cos(angle), radius * math.sin(angle)]))
    return spark.createDataFrame(rows, POINTS).repartition(3)


def hits(scored):
    return scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0]


@pytest.fixture(scope="module")
def images(sf001):
    return sf001.replace("sf0.01", "sf0.1")


def test_probabilities_tell_the_class(spark, images):
    scored, (model, _) = models.svm_probability(spark, images).collect(), models.fitted_svm(spark, images)
    classes = model.stages[-1].classes
    loss = [-math.log(max(r["probability"][classes.index(r["label"])], 1e-9)) for r in scored]
    assert np.mean(loss) < 0.7
