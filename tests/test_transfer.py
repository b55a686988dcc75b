"""Images sent as text lines come back as they were sent."""

import os

import pytest
from pyspark.sql import functions as F

from scanflow.operators.encode import ImageFormat
from scanflow.plans.images import resized_images
from scanflow.streaming import transfer


def rows(df):
    return sorted((r["split"], r["label"], tuple(r["pixels"])) for r in df.select("split", "label", "pixels").collect())


def test_received_images_are_the_tree(spark, sf001):
    assert rows(transfer.folder_stream_transfer(spark, sf001)) == rows(resized_images(spark, sf001))


def test_files_that_arrive_while_the_stream_is_stopped(spark, sf001, tmp_dir):
    lines = transfer.send_images(spark, sf001, tmp_dir)
    early = {name: [f for f in os.listdir(f"{lines}/{name}") if f.startswith("part-")] for name in os.listdir(lines)
             if name.startswith("split=")}
    copied = f"{tmp_dir}/arriving"
    for turn in (0, 1):
        for name, files in early.items():
            os.makedirs(f"{copied}/{name}", exist_ok=True)
            for file in files[turn::2]:
                with open(f"{lines}/{name}/{file}", "rb") as source, open(f"{copied}/{name}/{file}", "wb") as target:
                    target.write(source.read())
        transfer.receive_stream(spark, copied, tmp_dir, max_files_per_trigger=2)
    transfer.receive_stream(spark, copied, tmp_dir)
    assert rows(transfer.received(spark, tmp_dir)) == rows(spark.read.parquet(f"{tmp_dir}/sent"))


@pytest.mark.parametrize("fmt", [ImageFormat("grey", 64, 64, "nearest"), ImageFormat("rgb", 16, 24, "bilinear")])
def test_lines_of_any_format_give_the_images_back(spark, sf001, tmp_dir, fmt):
    lines = transfer.with_split(spark.read.text(transfer.send_images(spark, sf001, tmp_dir, fmt, batch_size=3)))
    parsed = transfer.parse_messages(lines, ("split",), fmt.height * fmt.width, fmt.channels)
    sent = spark.read.parquet(f"{tmp_dir}/sent")
    assert rows(parsed.records) == rows(sent) and parsed.quarantine.count() == 0
    assert sent.select(F.size("pixels")).distinct().collect()[0][0] == fmt.height * fmt.width * fmt.channels
