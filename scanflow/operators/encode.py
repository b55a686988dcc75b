"""Packing image rows into producer message lines (JSON, one line per mini-batch)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from scanflow.functions.pixels import grey_to_rgb, to_channels_first
from scanflow.operators import kernels as K


@dataclass(frozen=True)
class ImageFormat:
    """How images are sent: ``rgb`` or ``grey``, their size, and how they get it."""
    colour: str = "rgb"
    height: int = 32
    width: int = 32
    interpolation: str = "bilinear"

    @property
    def channels(self) -> int:
        return 1 if self.colour == "grey" else 3

    def prepare(self, stack: np.ndarray) -> np.ndarray:
        """``(n, height, width, 3)`` RGB images in this format; grey ones have one channel."""
        if self.colour == "grey":
            stack = K.grey(stack)[..., None]
        resize = K.resize_bilinear if self.interpolation == "bilinear" else K.resize_nearest
        return resize(stack, self.height, self.width)

    def as_rgb(self, images: DataFrame) -> DataFrame:
        """Images in this format with three channels, as descriptors take them."""
        return images.withColumn("pixels", grey_to_rgb("pixels")) if self.colour == "grey" else images


def record_json(pixels: str = "pixels", label: str = "label", height: int = 32,
                width: int = 32, channels: int = 3) -> F.Column:
    """``{"feature-0": v0, ..., "feature-N": vN, "label": l}`` from interleaved pixels.

    Values are channel-first (``j = c*h*w + y*w + x``). A map built from two
    arrays keeps their order, so ``to_json`` writes the keys in feature order
    with ``label`` last.
    """
    n = height * width * channels
    keys = F.concat(F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                                lambda j: F.concat(F.lit("feature-"), j.cast("string"))),
                    F.array(F.lit("label")))
    planes = F.col(pixels) if channels == 1 else to_channels_first(pixels, str(height), str(width))
    values = F.concat(planes, F.array(F.col(label).cast("int")))
    return F.to_json(F.map_from_arrays(keys, values))


def encode_batches(rows: DataFrame, batch_col: str = "batch_no", slot_col: str = "slot",
                   pixels: str = "pixels", label: str = "label",
                   fmt: ImageFormat = ImageFormat()) -> DataFrame:
    """One row per mini-batch: ``batch_no, n_records, value``.

    Each group holds at most one batch of rows, so collecting it is bounded
    by the batch size. Slots are sorted numerically before the keys are
    written.
    """
    recs = rows.select(batch_col, slot_col, record_json(
        pixels, label, fmt.height, fmt.width, fmt.channels).alias("_rec"))
    grouped = recs.groupBy(batch_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(slot_col).alias("s"), "_rec"))).alias("_r"))
    body = F.concat_ws(", ", F.transform("_r", lambda e: F.concat(
        F.lit('"'), e["s"].cast("string"), F.lit('": '), e["_rec"])))
    return grouped.select(F.col(batch_col).cast("bigint").alias("batch_no"),
                          F.size("_r").cast("int").alias("n_records"),
                          F.concat(F.lit("{"), body, F.lit("}")).alias("value"))
