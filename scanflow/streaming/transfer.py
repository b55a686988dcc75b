"""Sending image folders as text lines, and receiving them, at once or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from scanflow.operators import batching, encode
from scanflow.operators import forest as RF
from scanflow.operators import metrics as M
from scanflow.operators.descriptors import DescriptorExtractor
from scanflow.plans.images import ingest
from scanflow.session import new_work_dir
from scanflow.sources.image_tree import SPLITS
from scanflow.sources.messages import parse_messages, valid_records
from scanflow.streaming import landing, runner

RECEIVED = "split string, slot int, label int, pixels array<int>, reason string"


def send_images(spark: SparkSession, data_dir: str, work: str, fmt: encode.ImageFormat = encode.ImageFormat(),
                batch_size: int = 8, seed: int = 42) -> str:
    """Write each split as text files of JSON lines, each with up to ``batch_size`` shuffled images.

    Returns the folder of the lines, which has a folder ``split=<name>`` for each
    split. The images as sent and the paths of refused files are kept beside it.
    """
    ingested = ingest(spark, data_dir, fmt.prepare)
    ingested.images.select("path", "split", "label", "pixels").write.partitionBy("split").parquet(
        f"{work}/sent")
    ingested.quarantine.write.parquet(f"{work}/refused")
    sent = spark.read.schema("path string, label int, pixels array<int>, split string").parquet(f"{work}/sent")
    for split in SPLITS:
        images = sent.where(F.col("split") == split)
        # Positions are found on paths alone; the pixels move once, to their line.
        places = batching.cut_batches(batching.shuffle(images.select("path"), seed), batch_size)
        rows = images.join(places.select("path", "batch_no", "slot"), "path")
        encode.encode_batches(rows, fmt=fmt).select("value").write.text(f"{work}/lines/split={split}")
    return f"{work}/lines"


def with_split(lines: DataFrame) -> DataFrame:
    """Lines read from the folder of ``send_images``, with the split they were sent from."""
    return lines.select("value", F.regexp_extract(F.col("_metadata.file_path"), "/split=([^/]+)/", 1).alias("split"))


def grey_message_run(spark: SparkSession, data_dir: str,
                     fmt: encode.ImageFormat = encode.ImageFormat("grey", 64, 64, "nearest"),
                     batch_size: int = 8) -> DataFrame:
    """Images sent as lines and parsed again; a forest fitted on the train lines, with metrics per split."""
    work = new_work_dir(spark, "message_run")
    lines = with_split(spark.read.text(send_images(spark, data_dir, work, fmt, batch_size)))
    parsed = parse_messages(lines, ("split",), fmt.height * fmt.width, fmt.channels)
    parsed.outcomes.write.parquet(f"{work}/received")

    hog = DescriptorExtractor(method="hog", height=fmt.height, width=fmt.width)
    received = fmt.as_rgb(valid_records(spark.read.parquet(f"{work}/received"))).withColumn("image", F.xxhash64("pixels"))
    hog.transform(received).select("split", "label", "image", "features").write.parquet(f"{work}/features")
    feats = spark.read.parquet(f"{work}/features")
    model = RF.fit(RF.forest_pipeline(hog, features_only=True), feats.where("split = 'train'"), ["image", "label"])
    RF.with_extractor(model, hog).write().save(f"{work}/model")
    report = M.classification_metrics(RF.predict(model, feats), ["split"])
    return (lines.groupBy("split").agg(F.count(F.lit(1)).alias("n_lines")).join(report, "split")
            .select("split", "n_lines", "n", F.lit(hog.num_features()).cast("int").alias("n_features"),
                    *M.METRIC_COLUMNS))


def receive_stream(spark: SparkSession, lines_dir: str, work: str, max_files_per_trigger: int | None = None) -> None:
    """Parse the text files that are new since the last call, each once; images and rejects go to a table."""
    reader = spark.readStream.schema("value string").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        landing.write_batch(parse_messages(batch, ("split",)).outcomes, f"{work}/received", batch_id)

    runner.run_available(with_split(reader.text(lines_dir)), store, f"{work}/checkpoint")


def received(spark: SparkSession, work: str) -> DataFrame:
    """``split, label, pixels`` of all images received so far."""
    return valid_records(landing.read_landed(spark, f"{work}/received", RECEIVED)).select("split", "label", "pixels")


def folder_stream_transfer(spark: SparkSession, data_dir: str, restarts: int = 1) -> DataFrame:
    """Every image of the tree, sent as text lines and received from a stream exactly once."""
    work = new_work_dir(spark, "folder_stream_transfer")
    lines_dir = send_images(spark, data_dir, work)
    for _ in range(1 + restarts):
        receive_stream(spark, lines_dir, work)
    return received(spark, work)
