import numpy as np
from scanflow.plans import message_lines


def blob(x: float, y: float, sigma: float = 3.0, side: int = 32) -> np.ndarray:
    rows, columns = np.mgrid[:side, :side]
    return np.rint(40 + 180 * np.exp(-((columns - x) ** 2 + (rows - y) ** 2) / (2 * sigma ** 2)))


def test_records_become_padded_vectors(spark, sf001):
    rows = message_lines.sift_keypoints(spark, sf001, k=5).select(
        "offset", "slot", "n_keypoints", "features").collect()
    assert len(rows) == message_lines.records_to_images(spark, sf001).count()
    assert any(row["n_keypoints"] for row in rows)
    for row in rows:
        used = row["n_keypoints"] * 128
        assert len(row["features"]) == 5 * 128 and not any(row["features"][used:])
        assert all(any(row["features"][i:i + 128]) for i in range(0, used, 128))
