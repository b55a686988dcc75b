"""Training, scoring and evaluating classifiers on the ingested image table.

Images are the ingested tree resized to 32x32 by bilinear interpolation;
descriptors are HOG unless a job compares extractors. The forest has 100
trees of unlimited (MLlib's maximum) depth with sqrt(d) features per split
and seed 42; the SVM is the one-vs-one RBF machine of
:mod:`scanflow.operators.svm` with C = 1 and gamma "scale". Models are fitted
on the train split and saved below the checkpoint root with their extractor
settings. Small results are checkpointed so cached inputs can be released.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanflow.operators import forest as RF
from scanflow.operators import metrics as M
from scanflow.operators import svm as SVM
from scanflow.operators.descriptors import DescriptorExtractor
from scanflow.plans.images import cached, resized_images
from scanflow.session import checkpoint_root, new_work_dir
from scanflow.sources.image_tree import SPLITS

EXTRACTORS = ("hog", "lbp", "glcm", "gabor")
_FITTED: dict = {}


def _done(result: DataFrame, *released: DataFrame) -> DataFrame:
    checkpoint_root(result.sparkSession)
    out = result.checkpoint(eager=True)
    for df in released:
        df.unpersist()
    return out


def image_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return resized_images(spark, data_dir).select("path", "split", "label", "pixels")


def fitted_forest(spark: SparkSession, data_dir: str, method: str = "hog",
                  images: DataFrame | None = None):
    """The forest of ``method`` descriptors fitted on the train split, and its saved path."""
    key = ("forest", data_dir, method)
    if key not in _FITTED:
        imgs = images if images is not None else image_table(spark, data_dir)
        extractor = DescriptorExtractor(method=method)
        # Descriptors are shuffled for the fit, not pixels.
        train = cached(extractor.transform(imgs.where(F.col("split") == "train"))
                       .select("path", "label", "features"))
        model = RF.with_extractor(
            RF.fit(RF.forest_pipeline(extractor, features_only=True), train, ["path"]), extractor)
        train.unpersist()
        path = f"{new_work_dir(spark, 'forest-' + method)}/model"
        model.write().overwrite().save(path)
        _FITTED[key] = (model, path)
    return _FITTED[key]


def forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    imgs = cached(image_table(spark, data_dir))
    model, _ = fitted_forest(spark, data_dir, "hog", imgs)
    train = imgs.where(F.col("split") == "train")
    scored = RF.predict(model, train)
    result = scored.agg(
        F.count(F.lit(1)).alias("n_train"),
        F.countDistinct("label").cast("int").alias("n_classes"),
        F.lit(len(model.stages[-1].trees)).cast("int").alias("n_trees"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("train_accuracy"))
    return _done(result, imgs)


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the test images; their metrics are written beside the model."""
    model, path = fitted_forest(spark, data_dir)
    test = image_table(spark, data_dir).where(F.col("split") == "test")
    scored = _done(RF.predict(model, test).select("path", "label", "prediction"))
    M.classification_metrics(scored).write.mode("overwrite").parquet(f"{path}-test-metrics")
    return scored


def forest_predict_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro metrics of :func:`forest_predict`'s rows."""
    return M.classification_metrics(forest_predict(spark, data_dir))


def train_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fitted_forest(spark, data_dir)
    train = image_table(spark, data_dir).where(F.col("split") == "train")
    return _done(M.classification_metrics(RF.predict(model, train)).select(
        "n", *M.METRIC_COLUMNS))


def _per_split(scored: DataFrame) -> DataFrame:
    return M.classification_metrics(scored, ["split"]).select("split", "n", *M.METRIC_COLUMNS)


def train_test_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    imgs = cached(image_table(spark, data_dir))
    model, _ = fitted_forest(spark, data_dir, "hog", imgs)
    return _done(_per_split(RF.predict(model, imgs)), imgs)


def extractor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    imgs = cached(image_table(spark, data_dir))
    test = imgs.where(F.col("split") == "test")
    parts = []
    for method in EXTRACTORS:
        model, _ = fitted_forest(spark, data_dir, method, imgs)
        n_features = model.stages[0].num_features()
        parts.append(M.classification_metrics(RF.predict(model, test)).select(
            F.lit(method).alias("extractor"), F.lit(n_features).cast("int").alias("n_features"),
            "n", *M.METRIC_COLUMNS))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return _done(result, imgs)


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the forest; report where, with the stored extractor settings."""
    model, path = fitted_forest(spark, data_dir)
    model.write().overwrite().save(path)
    ext = model.stages[0]
    return spark.createDataFrame(
        [(path, ext.getOrDefault("method"), ext.getOrDefault("height"),
          ext.getOrDefault("width"), len(model.stages[-1].trees))],
        "model_path string, extractor string, height int, width int, n_trees int")


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted forest and of the same forest saved and reloaded."""
    model, path = fitted_forest(spark, data_dir)
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    test = cached(image_table(spark, data_dir).where(F.col("split") == "test"))
    before = RF.predict(model, test).select("path", "label",
                                            F.col("prediction").alias("prediction_before"))
    after = RF.predict(loaded, test).select("path", F.col("prediction").alias("prediction_after"))
    return _done(before.join(after, "path"), test)


# --- SVM ------------------------------------------------------------------

def hog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return DescriptorExtractor(method="hog").transform(image_table(spark, data_dir)).drop("pixels")


def svm_gamma(spark: SparkSession, data_dir: str) -> DataFrame:
    train = hog_table(spark, data_dir).where(F.col("split") == "train")
    return SVM.gamma_stats(train)


ONE_CLASS_SKIP = "model string, reason string, n_train bigint"


def fitted_svm(spark: SparkSession, data_dir: str, feats: DataFrame | None = None,
               **params) -> tuple[PipelineModel, str]:
    """Extractor and SVM fitted on the train split, calibrated on dev margins, and their saved path.

    ``params`` are those of :class:`scanflow.operators.svm.KernelSVM`. Raises
    ``OneClassInput`` for fewer than two classes, after writing that to a table
    ``skipped`` beside where the model would be.
    """
    key = ("svm", data_dir, *sorted(params.items()))
    if key not in _FITTED:
        feats = feats if feats is not None else hog_table(spark, data_dir)
        train, dev = (feats.where(F.col("split") == split) for split in ("train", "dev"))
        root = new_work_dir(spark, "svm")
        try:
            svm = SVM.KernelSVM(**params).fit(train)
        except SVM.OneClassInput as skipped:
            spark.createDataFrame([("svm", str(skipped), train.count())], ONE_CLASS_SKIP).write.parquet(
                f"{root}/skipped")
            raise
        svm.calibrate(dev if not dev.isEmpty() else train)
        model = PipelineModel(stages=[DescriptorExtractor(method="hog"), svm])
        model.write().overwrite().save(f"{root}/model")
        _FITTED[key] = (model, f"{root}/model")
    return _FITTED[key]


def svm_train(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = cached(hog_table(spark, data_dir))
    train = feats.where(F.col("split") == "train")
    try:
        model, _ = fitted_svm(spark, data_dir, feats)
    except SVM.OneClassInput:
        feats.unpersist()
        return spark.createDataFrame([], "n_train bigint, n_classes int, gamma double, "
                                         "train_accuracy double")
    svm = model.stages[-1]
    result = svm.transform(train).agg(
        F.count(F.lit(1)).alias("n_train"),
        F.countDistinct("label").cast("int").alias("n_classes"),
        F.lit(svm.width).alias("gamma"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("train_accuracy"))
    return _done(result, feats)


def svm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the test images; their metrics are written beside the model."""
    model, path = fitted_svm(spark, data_dir)
    test = image_table(spark, data_dir).where(F.col("split") == "test")
    scored = _done(model.transform(test).select("path", "label", "prediction"))
    M.classification_metrics(scored).write.mode("overwrite").parquet(f"{path}-test-metrics")
    return scored


def svm_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fitted_svm(spark, data_dir)
    test = hog_table(spark, data_dir).where(F.col("split") == "test")
    return _done(model.stages[-1].with_probabilities().transform(test).select(
        "path", "label", "probability"))


def svm_test_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = cached(hog_table(spark, data_dir))
    model, _ = fitted_svm(spark, data_dir, feats)
    return _done(_per_split(model.stages[-1].transform(feats)), feats)


def svm_kernel_comparison(spark: SparkSession, data_dir: str, C: float = 1.0, degree: int = 3,
                          gamma: str = "scale") -> DataFrame:
    """Held-out metrics of the SVM with each kernel; none if there is one class, which is recorded."""
    feats = cached(hog_table(spark, data_dir))
    test, parts = feats.where(F.col("split") == "test"), []
    for kernel in SVM.KERNELS:
        try:
            model, _ = fitted_svm(spark, data_dir, feats, kernel=kernel, C=C, degree=degree, gamma=gamma)
        except SVM.OneClassInput:
            break
        parts.append(M.classification_metrics(model.stages[-1].transform(test)).select(
            F.lit(kernel).alias("kernel"), "n", *M.METRIC_COLUMNS))
    if not parts:
        feats.unpersist()
        return spark.createDataFrame([], "kernel string, n bigint, " + ", ".join(
            f"{c} double" for c in M.METRIC_COLUMNS))
    return _done(reduce(DataFrame.unionByName, parts), feats)
