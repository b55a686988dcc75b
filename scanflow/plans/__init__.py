"""Packaged jobs over the input tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds one parquet table per
input (``image_files``, ``class_catalog``, ``messages``, ``keypoints``,
``prediction_log``). Jobs return lazy DataFrames; those that must write
(streams, models, partitioned tables) do so below ``spark.checkpoint.dir``
and return the written result.
"""
