"""Descriptor extraction and resizing as Arrow stages over image tables.

Images are flat row-major RGB ``array<int>`` columns of a fixed size. Each
Arrow batch is stacked into one NumPy array and run through the kernels of
:mod:`scanflow.operators.kernels`, so Python touches each batch once, not each
pixel. The stages keep every input column, work unchanged on streaming
DataFrames, and :class:`DescriptorExtractor` is a persistable ML
``Transformer`` that stores its settings with the model.
"""

from __future__ import annotations

import base64

from pyspark import cloudpickle
import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, functions as F, types as T

from scanflow.operators import kernels as K
from scanflow.session import prepare_image_stage
from scanflow.slices import SLICE_IMAGES, in_slices


def _stack(batch: pa.RecordBatch, col: str, per_row: int) -> np.ndarray:
    arr = batch.column(col)
    if arr.null_count:
        raise ValueError(f"null image in column {col}")
    offsets = arr.offsets.to_numpy()
    lengths = np.diff(offsets)
    if len(lengths) and (lengths != per_row).any():
        bad = int(lengths[lengths != per_row][0])
        raise ValueError(f"image of {bad} values where {per_row} were expected")
    values = arr.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[0] + per_row * len(arr)]
    return values.reshape(len(arr), per_row)


def _list_column(matrix: np.ndarray, value_type) -> pa.ListArray:
    n, k = matrix.shape
    offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), value_type))


def _with_column(batch: pa.RecordBatch, name: str, column) -> pa.RecordBatch:
    names = [f.name for f in batch.schema]
    cols = list(batch.columns)
    if name in names:
        cols[names.index(name)] = column
    else:
        names.append(name)
        cols.append(column)
    return pa.RecordBatch.from_arrays(cols, names=names)


def _output_schema(schema: T.StructType, name: str, dtype) -> T.StructType:
    made = T.StructField(name, dtype)
    if name in schema.names:
        return T.StructType([made if f.name == name else f for f in schema.fields])
    return T.StructType([*schema.fields, made])


def map_images(df: DataFrame, input_col: str, output_col: str, height: int, width: int,
               fn, output_type=T.ArrayType(T.DoubleType())) -> DataFrame:
    """Apply ``fn((n, height, width, 3) uint8 stack) -> (n, k)`` to slices of each Arrow batch.

    A kernel needs many times an image's size, so the slices bound a worker's memory.
    """
    per_row = height * width * 3
    arrow_type = pa.float64() if isinstance(output_type.elementType, T.DoubleType) else pa.int32()

    def run(batches):
        for batch in in_slices(batches, SLICE_IMAGES):
            stack = _stack(batch, input_col, per_row).reshape(-1, height, width, 3)
            out = np.asarray(fn(stack))
            yield _with_column(batch, output_col, _list_column(out, arrow_type))

    prepare_image_stage(df.sparkSession)
    return df.mapInArrow(run, _output_schema(df.schema, output_col, output_type))


def resize_images(df: DataFrame, out_h: int = 32, out_w: int = 32, method: str = "bilinear",
                  pixels: str = "pixels", height: str = "height", width: str = "width",
                  output_col: str | None = None) -> DataFrame:
    """Resize images of any size to ``out_h x out_w`` (aspect ratio not kept).

    Rows are grouped by size inside slices of each Arrow batch so each size is one
    vectorised call. ``height`` and ``width`` are replaced by the target size.
    """
    output_col = output_col or pixels
    kernel = K.resize_bilinear if method == "bilinear" else K.resize_nearest

    def run(batches):
        for batch in in_slices(batches, SLICE_IMAGES):
            n = batch.num_rows
            hs = batch.column(height).to_numpy(zero_copy_only=False)
            ws = batch.column(width).to_numpy(zero_copy_only=False)
            arr = batch.column(pixels)
            offsets = arr.offsets.to_numpy()
            values = arr.values.to_numpy(zero_copy_only=False)
            out = np.empty((n, out_h * out_w * 3), dtype=np.int32)
            for h, w in set(zip(hs.tolist(), ws.tolist())):
                rows = np.nonzero((hs == h) & (ws == w))[0]
                stack = np.stack([values[offsets[r]:offsets[r + 1]] for r in rows])
                out[rows] = kernel(stack.reshape(len(rows), h, w, 3), out_h, out_w).reshape(
                    len(rows), -1)
            b = _with_column(batch, output_col, _list_column(out, pa.int32()))
            b = _with_column(b, height, pa.array(np.full(n, out_h, np.int32)))
            yield _with_column(b, width, pa.array(np.full(n, out_w, np.int32)))

    schema = _output_schema(df.schema, output_col, T.ArrayType(T.IntegerType()))
    prepare_image_stage(df.sparkSession)
    return df.mapInArrow(run, schema)


def _descriptor_fn(method: str):
    kernel = K.EXTRACTORS[method]
    return lambda stack: kernel(K.grey(stack))


class DescriptorExtractor(Transformer, HasInputCol, HasOutputCol,
                          DefaultParamsReadable, DefaultParamsWritable):
    """Image descriptor stage: ``hog`` (default), ``lbp``, ``glcm`` or ``gabor``.

    Input: fixed-size RGB pixel arrays; output: ``array<double>`` descriptors.
    Every descriptor first reduces the image to fixed-point luma.
    """

    method = Param(Params._dummy(), "method", "hog, lbp, glcm or gabor",
                   typeConverter=TypeConverters.toString)
    height = Param(Params._dummy(), "height", "image height", typeConverter=TypeConverters.toInt)
    width = Param(Params._dummy(), "width", "image width", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="pixels", outputCol="features", method="hog",
                 height=32, width=32):
        super().__init__()
        self._setDefault(inputCol="pixels", outputCol="features", method="hog",
                         height=32, width=32)
        self._set(**self._input_kwargs)

    def num_features(self) -> int:
        return K.feature_length(self.getOrDefault("method"), self.getOrDefault("height"),
                                self.getOrDefault("width"))

    def _transform(self, df: DataFrame) -> DataFrame:
        return map_images(df, self.getInputCol(), self.getOutputCol(),
                          self.getOrDefault("height"), self.getOrDefault("width"),
                          _descriptor_fn(self.getOrDefault("method")))


class FunctionExtractor(Transformer, HasInputCol, HasOutputCol,
                        DefaultParamsReadable, DefaultParamsWritable):
    """A user's per-batch extractor as a pipeline stage.

    ``fn`` maps an ``(n, height, width, 3)`` uint8 stack to an ``(n, k)``
    array. It is stored (pickled) in the stage's parameters, so a saved
    pipeline restores it with the model.
    """

    function = Param(Params._dummy(), "function", "pickled extractor function",
                     typeConverter=TypeConverters.toString)
    height = Param(Params._dummy(), "height", "image height", typeConverter=TypeConverters.toInt)
    width = Param(Params._dummy(), "width", "image width", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="pixels", outputCol="features", function=None,
                 height=32, width=32):
        super().__init__()
        self._setDefault(inputCol="pixels", outputCol="features", height=32, width=32)
        kwargs = dict(self._input_kwargs)
        if callable(kwargs.get("function")):
            kwargs["function"] = base64.b64encode(cloudpickle.dumps(kwargs["function"])).decode()
        self._set(**kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        fn = cloudpickle.loads(base64.b64decode(self.getOrDefault("function")))
        return map_images(df, self.getInputCol(), self.getOutputCol(),
                          self.getOrDefault("height"), self.getOrDefault("width"),
                          lambda stack: np.asarray(fn(stack), dtype=np.float64))


class ArrayToVector(Transformer, HasInputCol, HasOutputCol,
                    DefaultParamsReadable, DefaultParamsWritable):
    """``array<double>`` to an MLlib dense vector, at the MLlib boundary only."""

    @keyword_only
    def __init__(self, inputCol="features", outputCol="features_vec"):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="features_vec")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), array_to_vector(F.col(self.getInputCol())))
