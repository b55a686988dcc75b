"""scanflow: image classification on Spark tables and streams.

Loads labelled image trees and JSON mini-batch messages into DataFrames,
converts, resizes, shuffles and batches them, extracts texture and gradient
descriptors on the executors, trains and applies forest and kernel-SVM
classifiers with MLlib, and reports accuracy and macro precision, recall and
F1 per batch, per run and over whole streams.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
