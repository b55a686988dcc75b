"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Images make large rows, and a Python worker holds a whole Arrow batch of them or two.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
IMAGE_BATCH = "8m"

# Settings every job in this package relies on: UTC timestamps, adaptive
# execution (coalescing and skew-join splitting at run time) and Arrow
# transfer for the vectorised Python stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "scanflow", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or return) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, landed micro-batch tables and saved models of the
    packaged jobs live below it, so that every executor and a restarted driver
    see them. Raises when the setting is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "the driver and all executors")
        # Local mode: driver and executors share one machine, so a fresh
        # local folder is as shared as any.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scanflow-"))
        root = spark.sparkContext.getCheckpointDir()
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/scanflow/rdd-checkpoints")
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/scanflow/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``scanflow`` importable in Python workers (once per SparkContext).

    The Arrow stages pickle functions of this package by reference, so the
    workers import it. The package is zipped and handed to ``addPyFile``,
    Spark's way of distributing Python code to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_scanflow_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="scanflow-py-"), "scanflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._scanflow_shipped = True


def prepare_image_stage(spark: SparkSession) -> None:
    """Ship the package, and keep Arrow batches small unless the session sets their size."""
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, IMAGE_BATCH)
    ship_package(spark)
