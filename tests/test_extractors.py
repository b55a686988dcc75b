from pyspark.sql import functions as F

from scanflow.plans import catalog, message_lines
from scanflow.streaming import jobs


def test_any_function_of_an_image_can_stand_before_the_forest(spark, sf001):
    def colours(image):
        return [*image.mean(axis=(0, 1)), image.std()]

    rows = {row["source"]: row for row in
            jobs.custom_extractor_evaluation(spark, sf001, colours).collect()}
    images = catalog.decoded_images(spark, sf001).where(F.col("ok") & (F.col("split") == "test"))
    labelled = images.join(catalog.class_catalog(spark, sf001), "class_name", "left_semi")
    assert rows["images"]["n"] == labelled.count()
    assert rows["messages"]["n"] == message_lines.records_to_images(spark, sf001).count()
    assert {row["n_features"] for row in rows.values()} == {4}
