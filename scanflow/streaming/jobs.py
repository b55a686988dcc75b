"""Streaming jobs over the message stream and the prediction log.

Every job runs its stream below a fresh work folder under the checkpoint
root, then returns the written result as a batch DataFrame. Restart-safety is
part of each job: outputs are keyed by micro-batch, and the bounded jobs run
a second time from the same checkpoint to show that a restart adds nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanflow.operators import forest as RF
from scanflow.operators import metrics as M
from scanflow.operators import svm as SVM
from scanflow.operators.descriptors import DescriptorExtractor
from scanflow.plans import extractors, models, prediction_log as PL
from scanflow.session import new_work_dir
from scanflow.sources.messages import canonical_lines
from scanflow.sources.tables import read_table_stream
from scanflow.streaming import landing, messages as S, runner

B = landing.BATCH_COLUMN


def _tables(spark: SparkSession, name: str) -> S.MessageTables:
    return S.MessageTables(new_work_dir(spark, name))


# --- ingest ---------------------------------------------------------------

def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged line once: its earliest copy, unparsed.

    Every micro-batch stores its earliest copy of each line, and the earliest of
    those is taken on reading, so it may also arrive last.
    """
    t = _tables(spark, "stream_source")

    def store(batch: DataFrame, batch_id: int) -> None:
        landing.write_batch(canonical_lines(batch), t.lines, batch_id)

    for _ in range(2):
        runner.run_available(S.message_stream(spark, data_dir), store, t.checkpoint)
    stored = landing.read_landed(spark, t.lines, S.message_stream(spark, data_dir)
                                 .select(*S.LINE_COLUMNS).schema)
    return canonical_lines(stored).select(*S.LINE_COLUMNS)


def message_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of the stream as labelled 32x32 RGB images, written once."""
    t = _tables(spark, "message_stream_ingest")
    S.run(spark, data_dir, t)
    return S.records(spark, t).select("offset", "slot", "label", "pixels")


def stream_micro_batches(spark: SparkSession, data_dir: str, interval: float = 5.0) -> DataFrame:
    """Lines and valid records of each non-empty micro-batch, cut every ``interval`` seconds."""
    t = _tables(spark, "stream_micro_batches")
    S.run_until_idle(spark, data_dir, t, interval=interval, idle_triggers=1)
    counted = lambda df, name: df.groupBy(F.col(B).cast("bigint").alias("batch_id")).agg(
        F.count(F.lit(1)).alias(name))
    return (counted(S.lines(spark, t), "n_lines").join(
        counted(S.records(spark, t), "n_records"), "batch_id", "left")
        .select("batch_id", "n_lines", F.coalesce("n_records", F.lit(0).cast("bigint")).alias("n_records")))


def stream_restart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: lines, valid records and rejections, after a stop and a resume."""
    t = _tables(spark, "stream_restart_totals")
    S.run(spark, data_dir, t, restarts=2)
    lines = S.lines(spark, t).groupBy("sender").agg(F.count(F.lit(1)).alias("n_lines"))
    recs = S.records(spark, t).groupBy("sender").agg(F.count(F.lit(1)).alias("n_records"))
    rej = S.quarantine(spark, t).groupBy("sender").agg(F.count(F.lit(1)).alias("n_rejected"))
    return (lines.join(recs, "sender", "left").join(rej, "sender", "left")
            .select("sender", "n_lines",
                    F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                    F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected")))


FEATURES = "offset bigint, slot int, label int, features array<double>"
PREDICTIONS = "offset bigint, slot int, sender string, label int, prediction int"


def stored_features(spark: SparkSession, t: S.MessageTables, until: int | None = None) -> DataFrame:
    """``offset, slot, label, features`` of all records so far, or up to a batch."""
    return S.standing(spark, t, t.table("features"), FEATURES, until).select(
        "offset", "slot", "label", "features")


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """HOG descriptors of every valid record, written per micro-batch."""
    t = _tables(spark, "feature_table_build")
    hog = DescriptorExtractor(method="hog")

    def consume(records: DataFrame, batch_id: int) -> None:
        feats = hog.transform(records).select("offset", "slot", "label", "features")
        landing.write_batch(feats, t.table("features"), batch_id)

    S.run(spark, data_dir, t, consume)
    return stored_features(spark, t)


# --- scoring --------------------------------------------------------------

def _scoring_consumer(spark: SparkSession, t: S.MessageTables, model: PipelineModel):
    def consume(records: DataFrame, batch_id: int) -> None:
        preds = RF.predict(model, records).select("offset", "slot", "sender", "label",
                                                  "prediction")
        landing.write_batch(preds, t.table("predictions"), batch_id)
        scored = spark.read.parquet(f"{t.table('predictions')}/{B}={batch_id}")
        landing.write_batch(M.classification_metrics(scored), t.table("batch_metrics"), batch_id)
    return consume


def _loaded_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The train-split forest, loaded once from where it was saved."""
    _, path = models.fitted_forest(spark, data_dir)
    return PipelineModel.load(path)


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, "stream_predict")
    S.run(spark, data_dir, t, _scoring_consumer(spark, t, _loaded_forest(spark, data_dir)))
    return S.standing(spark, t, t.table("predictions"), PREDICTIONS).select(
        "offset", "slot", "label", "prediction")


def _pooled_report(spark: SparkSession, t: S.MessageTables) -> DataFrame:
    scored = S.standing(spark, t, t.table("predictions"), PREDICTIONS)
    return M.classification_metrics(scored).select("n", *M.METRIC_COLUMNS)


def stream_score_report(spark: SparkSession, data_dir: str, interval: float = 1.0,
                        idle_triggers: int = 3) -> DataFrame:
    """Score the stream until it idles; pooled metrics over every scored record."""
    t = _tables(spark, "stream_score_report")
    S.run_until_idle(spark, data_dir, t,
                     _scoring_consumer(spark, t, _loaded_forest(spark, data_dir)),
                     interval, idle_triggers)
    report = _pooled_report(spark, t)
    report.write.mode("overwrite").parquet(t.table("final_report"))
    return spark.read.parquet(t.table("final_report"))


def stream_until_idle(spark: SparkSession, data_dir: str, interval: float = 1.0,
                      idle_triggers: int = 3) -> DataFrame:
    """Evaluate until three idle triggers; the final report with its batch total."""
    t = _tables(spark, "stream_until_idle")
    S.run_until_idle(spark, data_dir, t,
                     _scoring_consumer(spark, t, _loaded_forest(spark, data_dir)),
                     interval, idle_triggers)
    batches = landing.read_landed(spark, t.lines, f"offset bigint, {B} bigint").select(B).distinct().count()
    report = _pooled_report(spark, t).withColumn("total_batches", F.lit(batches).cast("bigint"))
    report.write.mode("overwrite").parquet(t.table("final_report"))
    return spark.read.parquet(t.table("final_report"))


def custom_extractor_evaluation(spark: SparkSession, data_dir: str,
                                fn=extractors.hog_and_lbp) -> DataFrame:
    """A forest behind the user's extractor ``fn``, on the test images and on the message stream.

    ``fn`` takes one 32x32 RGB image and returns a list of numbers. It is saved
    with the forest fitted on the train split, and both are loaded for scoring.
    """
    t = _tables(spark, "custom_extractor_evaluation")
    images, extractor = models.image_table(spark, data_dir), extractors.image_extractor(fn)
    train = extractor.transform(images.where("split = 'train'")).select("path", "label", "features")
    forest = RF.fit(RF.forest_pipeline(extractor, features_only=True), train, ["path"])
    RF.with_extractor(forest, extractor).write().overwrite().save(t.table("model"))
    model = PipelineModel.load(t.table("model"))

    S.run(spark, data_dir, t, _scoring_consumer(spark, t, model))
    tested = M.classification_metrics(RF.predict(model, images.where("split = 'test'")))
    n_features = forest.stages[-1].numFeatures
    parts = [report.select(F.lit(source).alias("source"),
                           F.lit(n_features).cast("int").alias("n_features"), "n",
                           *M.METRIC_COLUMNS)
             for source, report in (("images", tested), ("messages", _pooled_report(spark, t)))]
    parts[0].unionByName(parts[1]).write.parquet(t.table("final_report"))
    return spark.read.parquet(t.table("final_report"))


# --- training -------------------------------------------------------------

def _train_consumer(spark: SparkSession, t: S.MessageTables, kind: str, history: str):
    """Refit per micro-batch on its records (``batch``) or on all so far (``all``)."""
    hog = DescriptorExtractor(method="hog")

    def consume(records: DataFrame, batch_id: int) -> None:
        feats = hog.transform(records).select("offset", "slot", "label", "features")
        landing.write_batch(feats, t.table("features"), batch_id)
        if history == "all":
            train = stored_features(spark, t, batch_id)
        else:
            train = spark.read.parquet(f"{t.table('features')}/{B}={batch_id}")
        fit_rows = train.where(F.col("label").isNotNull())
        n = train.count()
        classes = fit_rows.select("label").distinct().count()
        model_path = f"{t.root}/models/{B}={batch_id}"
        skipped = None
        if kind == "svm":
            if classes < 2:
                skipped = "one_class"
                scored = None
            else:
                svm = SVM.KernelSVM(keyCol="offset").fit(fit_rows)
                RF.with_extractor(PipelineModel(stages=[svm]), hog).write().overwrite().save(model_path)
                scored = svm.transform(train)
        else:
            fitted = RF.fit_any_labels(RF.forest_pipeline(hog, features_only=True), fit_rows,
                                       ["offset", "slot"])
            RF.with_extractor(fitted, hog).write().overwrite().save(model_path)
            scored = RF.predict(fitted, train)
        if scored is None:
            report = spark.createDataFrame(
                [(n, classes, skipped, None)],
                "n_records bigint, n_classes bigint, skipped string, model_path string")
        else:
            metrics = M.classification_metrics(scored).select(*M.METRIC_COLUMNS)
            report = metrics.select(
                F.lit(n).cast("bigint").alias("n_records"),
                F.lit(classes).cast("bigint").alias("n_classes"),
                F.lit(None).cast("string").alias("skipped"),
                F.lit(model_path).alias("model_path"), *M.METRIC_COLUMNS)
        landing.write_batch(report, t.table("train_report"), batch_id)
    return consume


def _train_report(spark: SparkSession, t: S.MessageTables) -> DataFrame:
    report = landing.read_landed(spark, t.table("train_report"))
    cols = [F.col(B).cast("bigint").alias("batch_id"), "n_records", "n_classes", "skipped", "model_path"]
    cols += [c for c in M.METRIC_COLUMNS if c in report.columns]
    return report.select(*cols)


def stream_train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: refit the forest on its records, save it, report training metrics."""
    t = _tables(spark, "stream_train_forest")
    S.run(spark, data_dir, t, _train_consumer(spark, t, "forest", "batch"))
    return _train_report(spark, t)


def stream_train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch SVM refit; one-class batches are skipped and recorded."""
    t = _tables(spark, "stream_train_svm")
    S.run(spark, data_dir, t, _train_consumer(spark, t, "svm", "batch"))
    return _train_report(spark, t)


def stream_train(spark: SparkSession, data_dir: str, model: str = "forest") -> DataFrame:
    """The training stream of the chosen model, ``forest`` or ``svm``, refit on each micro-batch."""
    return {"forest": stream_train_forest, "svm": stream_train_svm}[model](spark, data_dir)


def stream_train_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on every valid record so far after each micro-batch; final size and accuracy."""
    t = _tables(spark, "stream_train_cumulative")
    S.run(spark, data_dir, t, _train_consumer(spark, t, "forest", "all"), every_batch=True)
    report = landing.read_landed(spark, t.table("train_report"))
    last = report.agg(F.max(B).alias("b"))
    return (report.join(last, report[B] == last["b"])
            .select(F.col("n_records").alias("n_trained"),
                    F.col("accuracy").alias("train_accuracy")))


# --- the prediction log as a stream --------------------------------------

LOG_COLUMNS = ("pred_id", "run_id", "batch_id", "model_tag", "label", "prediction")


def _log_handler(spark: SparkSession, root: str):
    def handle(batch_df: DataFrame, stream_batch: int) -> None:
        new = landing.land_new_rows(batch_df.select(*LOG_COLUMNS), stream_batch,
                                    f"{root}/records", "pred_id", order=("pred_id",),
                                    columns=LOG_COLUMNS)
        try:
            keys = ["run_id", "batch_id"]
            scored = new.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
            landing.write_batch(M.confusion_counts(scored, keys), f"{root}/confusion",
                                stream_batch)
            landing.write_batch(new.groupBy("run_id").agg(F.min("model_tag").alias("model_tag")),
                                f"{root}/tags", stream_batch)
        finally:
            new.unpersist()
    return handle


def _log_stream(spark: SparkSession, data_dir: str, name: str) -> str:
    root = new_work_dir(spark, name)
    handler = _log_handler(spark, root)
    for _ in range(2):
        runner.run_available(read_table_stream(spark, data_dir, "prediction_log"), handler,
                             f"{root}/checkpoint")
    return root


def _log_confusion(spark: SparkSession, root: str) -> DataFrame:
    cm = landing.read_landed(spark, f"{root}/confusion",
                             "run_id string, batch_id bigint, label int, prediction int, "
                             "n bigint, stream_batch bigint")
    return cm.groupBy("run_id", "batch_id", "label", "prediction").agg(F.sum("n").alias("n"))


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _log_stream(spark, data_dir, "stream_batch_metrics")
    keys = ["run_id", "batch_id"]
    return M.metrics_from_confusion(_log_confusion(spark, root), keys).select(
        *keys, "n", *M.METRIC_COLUMNS)


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _log_stream(spark, data_dir, "stream_running_metrics")
    return PL.running_metrics_from_confusion(_log_confusion(spark, root))


def prediction_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: batches, records and pooled metrics; per-batch metrics are written too."""
    root = _log_stream(spark, data_dir, "prediction_log_report")
    cm = _log_confusion(spark, root)
    keys = ["run_id", "batch_id"]
    M.metrics_from_confusion(cm, keys).write.mode("overwrite").parquet(f"{root}/batch_metrics")
    tags = landing.read_landed(spark, f"{root}/tags").groupBy("run_id").agg(
        F.min("model_tag").alias("model_tag"))
    report = PL.run_report_from_confusion(cm, tags)
    report.write.mode("overwrite").parquet(f"{root}/final_report")
    return spark.read.parquet(f"{root}/final_report")
