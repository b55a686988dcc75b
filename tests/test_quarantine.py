"""Files that ingest refuses, on a listing made up for the test."""

import numpy as np

from scanflow.plans import images
from tests.png_files import encode_png


def test_each_file_is_an_image_or_refused_for_the_first_reason(spark):
    good = encode_png(np.full((8, 8, 3), 90, np.uint8))
    deep = encode_png(np.full((8, 8), 90), depth=16)
    files = {
        "file:/scans/train/A/1.png": (good, None),
        "file:/scans/train/A/2.PNG": (good[:-20], "undecodable"),
        "file:/scans/test/A/3jpg": (deep, "undecodable"),
        "file:/scans/test/A/empty.png": (b"", "undecodable"),
        "file:/scans/dev/a/4.png": (good, "unknown_class"),
        "file:/scans/dev/A /5.png": (b"", "unknown_class"),
        "file:/scans/train/b/test/6.png": (good, "nested"),
        "file:/scans/train/7.png": (good, "skipped"),
        "file:/scans/train/A/8.txt": (good, "skipped"),
        "file:/other/train/A/9.png": (good, "skipped"),
        "file:/scans/more/train/A/10.png": (good, "skipped"),
    }
    listing = spark.createDataFrame([(path, content) for path, (content, _) in files.items()],
                                    "path string, content binary")
    dictionary = spark.createDataFrame([("A", 0)], "class_name string, label int")
    found = images.ingest_files(listing, dictionary, "file:/scans")
    reasons = {row["path"]: row["reason"] for row in images.refusals(found).collect()}
    assert reasons == {path: reason for path, (_, reason) in files.items()
                       if reason not in (None, "skipped")}
    assert [row["path"] for row in found.images.select("path").collect()] == [
        path for path, (_, reason) in files.items() if reason is None]
