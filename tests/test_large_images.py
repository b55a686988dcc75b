"""Memory of image jobs is bounded by slices and row groups, not by the table."""

import glob

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F, types as T

from scanflow.operators import forest
from scanflow.operators.descriptors import map_images, resize_images
from scanflow.plans.images import ingest, resized_images
from scanflow.slices import SLICE_IMAGES
from scanflow.sources.images import FILES_PER_TASK, decode_images
from scanflow.sources.tables import stored_with_refused


def images(spark, rows, side):
    pixels = F.transform(F.sequence(F.lit(1), F.lit(side * side * 3)),
                         lambda i: F.pmod(F.hash(F.col("id"), i), F.lit(256)).cast("int"))
    return spark.range(0, rows, 1, 1).select("id", pixels.alias("pixels"))


def test_stored_images_are_read_in_small_parts(spark, tmp_dir):
    stored_with_refused(images(spark, 1500, 64), F.lit(False), ["id"], tmp_dir).count()
    found = [pq.ParquetFile(path).metadata for path in glob.glob(f"{tmp_dir}/outcomes/*.parquet")]
    groups = [meta.row_group(i).num_rows for meta in found for i in range(meta.num_row_groups)]
    assert sum(groups) == 1500 and max(groups) < 1000


def test_files_are_dealt_to_tasks_by_number(spark):
    files = spark.range(0, 2 * FILES_PER_TASK, 1, 1).select(
        F.col("id").cast("string").alias("path"), F.lit(b"").alias("content"))
    decoded = decode_images(files)
    assert decoded.select(F.spark_partition_id()).distinct().count() == 2
    assert decoded.where("reason = 'empty'").count() == 2 * FILES_PER_TASK


def test_kernels_get_slices_of_a_batch(spark):
    table = images(spark, 2 * SLICE_IMAGES + 9, 4)
    sizes = map_images(table, "pixels", "n", 4, 4, lambda stack: np.full((len(stack), 1), float(len(stack))))
    assert {r["n"][0] for r in sizes.select("n").distinct().collect()} == {float(SLICE_IMAGES), 9.0}
    same = resize_images(table.withColumns({"height": F.lit(4), "width": F.lit(4)}), 4, 4, "nearest", output_col="copy")
    assert same.where("copy = pixels").count() == 2 * SLICE_IMAGES + 9


def test_large_forests_are_fitted_by_several_tasks(spark):
    assert forest.stable_partitions(spark.range(6000), ["id"]).select(F.spark_partition_id()).distinct().count() == 3


def test_images_are_resized_by_the_worker_that_decodes_them(spark, sf001):
    resized = resized_images(spark, sf001, 16)
    plan = resized._jdf.queryExecution().executedPlan().toString()
    # The plan also lists each node again with its details.
    assert plan.count("MapInArrow") == ingest(spark, sf001).images._jdf.queryExecution().executedPlan().toString().count(
        "MapInArrow")
    apart = resize_images(ingest(spark, sf001).images, 16, 16)
    assert resized.exceptAll(apart).isEmpty() and apart.exceptAll(resized).isEmpty()


def test_python_workers_get_small_batches(spark):
    table = images(spark, 1000, 64)
    described = map_images(table, "pixels", "n", 64, 64, lambda stack: np.ones((len(stack), 1)))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    assert described.count() == 1000
    assert table.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] <= 9 << 20
