"""What jobs refuse is kept, with the reason, beside what they accept."""

from scanflow.plans import catalog, message_lines
from scanflow.sources import image_tree


def kept(spark, folder):
    return {tuple(r) for r in spark.read.parquet(f"{folder}/refused").collect()}


def test_image_jobs_keep_refused_paths(spark, sf001, tmp_dir):
    images = catalog.image_load(spark, sf001, f"{tmp_dir}/load")
    refused = kept(spark, f"{tmp_dir}/load")
    bad = catalog.image_validate(spark, sf001).where("not ok").select("path", "reason").collect()
    assert refused == {tuple(r) for r in bad} and refused
    rows = catalog.folder_scan(spark, sf001, out_dir=f"{tmp_dir}/scan")
    assert rows.count() == images.count() + len(refused)
    nested = [r["path"] for r in spark.read.parquet(f"{sf001}/image_files.parquet").select("path").collect()
              if len(r["path"].split("/")) > 6 and r["path"].lower().endswith(("png", "jpg"))]
    assert kept(spark, f"{tmp_dir}/scan") == {(path, "nested") for path in nested}


def test_files_outside_the_root_are_no_images_of_the_tree(spark):
    files = spark.createDataFrame(
        [(f"{root}/train/A/{name}",) for root in ("file:/data/chest-scans", "file:/other", "file:/data/chest-scans/x")
         for name in ("1.png", "2.txt")] + [("file:/data/chest-scans/holdout/A/2.png",)], "path string")
    found = image_tree.scan_tree(files, image_tree.ROOT).rows.collect()
    assert [r["path"] for r in found] == ["file:/data/chest-scans/train/A/1.png"]


def test_message_jobs_keep_refused_lines_and_records(spark, sf001, tmp_dir):
    exploded = message_lines.messages_explode(spark, sf001, f"{tmp_dir}/lines")
    images = message_lines.records_to_images(spark, sf001, f"{tmp_dir}/records")
    every = {tuple(r) for r in message_lines.message_quarantine(spark, sf001).select(
        "offset", "slot", "reason").collect()}
    assert kept(spark, f"{tmp_dir}/records") == every
    lines = kept(spark, f"{tmp_dir}/lines")
    assert lines == {(offset, reason) for offset, slot, reason in every if slot is None} and lines
    assert exploded.count() == images.count() + len(every) - len(lines)
