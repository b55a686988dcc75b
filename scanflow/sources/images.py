"""Decoding image files on the executors into an image table.

The decode runs in ``mapInArrow`` over ``(path, content)`` batches, so only
compressed bytes cross into Python and flat pixel arrays come back. Filters on
the path must run before it (Catalyst cannot push them through the Python
stage), which is why :func:`decode_images` selects its two input columns
first and every caller scans and filters the tree before decoding.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from scanflow.session import prepare_image_stage
from scanflow.slices import SLICE_IMAGES, in_slices
from scanflow.sources.png import PngError, decode_pngs

DECODED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())),
])

_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("ok", pa.bool_()), ("reason", pa.string()),
    ("height", pa.int32()), ("width", pa.int32()), ("channels", pa.int32()),
    ("pixels", pa.list_(pa.int32())),
])

# Files that one task decodes. The size of a compressed image says little about the work in it.
FILES_PER_TASK = 500


def _converted(images: list, convert) -> list:
    """``images`` with ``convert`` applied to all of one size together; refused files stay."""
    alike = defaultdict(list)
    for place, image in enumerate(images):
        if not isinstance(image, PngError):
            alike[image.shape].append(place)
    for places in alike.values():
        for place, image in zip(places, convert(np.stack([images[place] for place in places]))):
            images[place] = image
    return images


def _decode_batches(want_pixels: bool, channel_order: str, keep: tuple[str, ...], convert=None):
    def run(batches):
        for batch in in_slices(batches, SLICE_IMAGES):
            ok, reason, hs, ws, chans = [], [], [], [], []
            offsets = [0]
            chunks = []
            images = decode_pngs(batch.column("content").to_pylist())
            for rgb in _converted(images, convert) if convert else images:
                if isinstance(rgb, PngError):
                    ok.append(False), reason.append(rgb.reason)
                    hs.append(None), ws.append(None), chans.append(None)
                    offsets.append(offsets[-1])
                    continue
                ok.append(True), reason.append(None)
                hs.append(rgb.shape[0]), ws.append(rgb.shape[1]), chans.append(rgb.shape[2])
                if want_pixels:
                    flat = (rgb[:, :, ::-1] if channel_order == "bgr" else rgb).reshape(-1)
                    chunks.append(flat)
                    offsets.append(offsets[-1] + flat.size)
                else:
                    offsets.append(offsets[-1])
            values = (np.concatenate(chunks).astype(np.int32) if chunks
                      else np.zeros(0, np.int32))
            valid = [want_pixels and o for o in ok]
            pixels = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(values, pa.int32()),
                mask=pa.array([not v for v in valid]))
            yield pa.RecordBatch.from_arrays([
                batch.column("path"), pa.array(ok, pa.bool_()),
                pa.array(reason, pa.string()), pa.array(hs, pa.int32()),
                pa.array(ws, pa.int32()), pa.array(chans, pa.int32()), pixels,
                *[batch.column(name) for name in keep],
            ], names=[*_ARROW_SCHEMA.names, *keep])
    return run


def dealt_evenly(files: DataFrame) -> DataFrame:
    """``files`` in as many partitions as their number asks for, before they grow to pixels."""
    if files.isStreaming:
        return files
    tasks = math.ceil(files.count() / FILES_PER_TASK)
    return files.repartition(tasks, "path") if tasks > 1 else files


def decode_images(files: DataFrame, want_pixels: bool = True,
                  channel_order: str = "rgb", keep: tuple[str, ...] = (), convert=None) -> DataFrame:
    """Decode ``content`` of each ``(path, content)`` row.

    Columns named in ``keep`` are passed through, so that nothing needs to be
    joined to the pixels afterwards. ``convert`` takes and returns a stack ``(n,
    height, width, channels)`` of RGB images of one size. It resizes images, say, in
    the Python worker that decodes them, so a task needs no second one and full-size
    pixels never leave it.

    One row per input row: ``path, ok, reason, height, width, channels,
    pixels`` with pixels in row-major RGB order, index ``(y*width + x)*3 + c``.
    Failed rows carry ``ok = false`` and a reason of ``empty``, ``unsupported``
    or ``corrupt``, and null image columns. ``channel_order="bgr"`` gives
    blue-green-red pixels, the order OpenCV-style consumers expect.
    """
    prepare_image_stage(files.sparkSession)
    schema = T.StructType([*DECODED_SCHEMA.fields, *[files.schema[name] for name in keep]])
    return dealt_evenly(files.select("path", "content", *keep)).mapInArrow(
        _decode_batches(want_pixels, channel_order, tuple(keep), convert), schema)


def image_validate(files: DataFrame) -> DataFrame:
    """``path, ok, reason`` for each file; pixels are checked, not returned."""
    return decode_images(files, want_pixels=False).select("path", "ok", "reason")


def image_load(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decodable files as an image table, and the rest as a quarantine.

    Returns ``(images, quarantine)``: ``images`` has ``path, height, width,
    channels, pixels``; ``quarantine`` has ``path, reason``. Both come from
    one decode when the caller persists the decoded frame; see
    :func:`split_decoded`.
    """
    return split_decoded(decode_images(files))


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    images = decoded.where(F.col("ok")).select(
        "path", "height", "width", "channels", "pixels")
    quarantine = decoded.where(~F.col("ok")).select("path", "reason")
    return images, quarantine
