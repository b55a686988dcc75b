"""Reading an image tree from a folder instead of a listing table."""

from pathlib import Path

from pyspark.sql import functions as F

from scanflow.plans import catalog
from scanflow.plans.images import ingest_files
from scanflow.sources.image_tree import ROOT, read_folder


def test_a_folder_gives_the_rows_of_its_listing(spark, odd, tmp_dir):
    listing = catalog.image_files(spark, odd).where(F.col("path").startswith(f"{ROOT}/")).dropDuplicates(["path"])
    names = set()
    for row in listing.select("path", "content").collect():
        name = row["path"].removeprefix(f"{ROOT}/")
        if len(Path(name).name.encode()) < 255:
            file = Path(tmp_dir, name)
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(row["content"] or b"")
            if row["content"]:
                names.add(name)
    root = f"file:{tmp_dir}"
    found = read_folder(spark, tmp_dir)
    assert {row["path"].removeprefix(f"{root}/") for row in found.select("path").collect()} == names

    classes = catalog.catalog_dictionary(spark, odd)
    listing = listing.where(F.expr(f"substr(path, {len(ROOT) + 2})").isin(sorted(names)))
    from_folder, from_listing = ingest_files(found, classes, root), ingest_files(listing, classes)
    for table in ("images", "quarantine"):
        rows = [sorted(tuple(row)[:1] + tuple(map(str, tuple(row)[1:])) for row in getattr(ingested, table)
                       .withColumn("path", F.expr(f"substr(path, {len(prefix) + 2})")).collect())
                for ingested, prefix in ((from_folder, root), (from_listing, ROOT))]
        assert rows[0] == rows[1] and rows[0]
