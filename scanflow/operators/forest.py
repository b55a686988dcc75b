"""Random-forest classifier on image descriptors, as an MLlib pipeline."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, functions as F

from scanflow.operators.descriptors import ArrayToVector, DescriptorExtractor

# MLlib's deepest allowed tree; stands in for "grow until pure".
MAX_TREE_DEPTH = 30
ROWS_PER_TRAINING_PARTITION = 2_500


def forest_pipeline(extractor=None, num_trees: int = 100, max_depth: int = MAX_TREE_DEPTH,
                    seed: int = 42, label_col: str = "label",
                    features_only: bool = False) -> Pipeline:
    """Descriptor stage, vector conversion and a forest with sqrt(d) features per split.

    With ``features_only`` the pipeline starts from an existing ``features``
    column (a stored feature table); :func:`with_extractor` puts the
    descriptor stage back in front of the fitted model before it is saved.
    """
    extractor = extractor or DescriptorExtractor()
    forest = RandomForestClassifier(
        featuresCol="features_vec", labelCol=label_col, predictionCol="prediction_d",
        probabilityCol="probability", rawPredictionCol="raw_prediction",
        numTrees=num_trees, maxDepth=max_depth, seed=seed,
        featureSubsetStrategy="sqrt")
    to_vec = ArrayToVector(inputCol=extractor.getOutputCol(), outputCol="features_vec")
    return Pipeline(stages=[to_vec, forest] if features_only else [extractor, to_vec, forest])


def with_extractor(model: PipelineModel, extractor) -> PipelineModel:
    """A features-only model with its descriptor stage in front."""
    return PipelineModel(stages=[extractor, *model.stages])


def stable_partitions(df: DataFrame, keys, rows: int | None = None,
                      rows_per_partition: int = ROWS_PER_TRAINING_PARTITION) -> DataFrame:
    """Hash-partition on ``keys`` into a count set by the data size, sorted within.

    MLlib draws bootstrap samples per partition in row order, so a fixed
    layout that depends only on the data makes a seeded fit reproducible on
    any cluster size.
    """
    rows = df.count() if rows is None else rows
    parts = max(1, math.ceil(rows / rows_per_partition))
    return df.repartition(parts, *keys).sortWithinPartitions(*keys)


def fit(pipeline: Pipeline, train: DataFrame, keys,
        rows_per_partition: int = ROWS_PER_TRAINING_PARTITION) -> PipelineModel:
    return pipeline.fit(stable_partitions(train, keys, rows_per_partition=rows_per_partition))


def fit_any_labels(pipeline: Pipeline, train: DataFrame, keys, label_col: str = "label") -> PipelineModel:
    """``fit`` for integer labels that may be negative.

    MLlib takes classes from 0 on: labels are moved up for the fit, and a last
    stage of the model moves its predictions back.
    """
    low = min(train.agg(F.min(label_col)).first()[0] or 0, 0)
    fitted = fit(pipeline, train.withColumn(label_col, F.col(label_col) - low), keys)
    if low == 0:
        return fitted
    back = SQLTransformer(statement="SELECT * EXCEPT (prediction_d), "
                          f"prediction_d + ({low}) AS prediction_d FROM __THIS__")
    return PipelineModel(stages=[*fitted.stages, back])


def predict(model, df: DataFrame) -> DataFrame:
    """Score ``df``; ``prediction`` is an integer class index."""
    out = model.transform(df)
    drop = [c for c in ("features_vec", "raw_prediction", "probability", "prediction_d")
            if c in out.columns]
    return out.withColumn("prediction", F.col("prediction_d").cast("int")).drop(*drop)
