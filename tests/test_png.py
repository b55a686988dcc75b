"""PNG decoding: every colour type and filter, and the rejection reasons."""

import numpy as np
import pytest

from scanflow.sources.png import PngError, decode_pngs
from tests.png_files import encode_png, interlaced_png


@pytest.mark.parametrize("filter_type", [0, 1, 2, 3, 4])
@pytest.mark.parametrize("channels", [1, 2, 3, 4])
def test_round_trip(filter_type, channels):
    rng = np.random.default_rng(filter_type * 10 + channels)
    shape = (5, 7) if channels == 1 else (5, 7, channels)
    arr = rng.integers(0, 256, shape, dtype=np.uint8)
    rgb, = decode_pngs([encode_png(arr, filter_type=filter_type)])
    want = {1: lambda a: np.repeat(a[:, :, None], 3, 2), 2: lambda a: np.repeat(a[:, :, :1], 3, 2),
            3: lambda a: a, 4: lambda a: a[:, :, :3]}[channels](arr)
    assert rgb.shape == (5, 7, 3) and (rgb == want).all()


def test_palette():
    pal = np.array([[1, 2, 3], [200, 100, 50]], dtype=np.uint8)
    idx = np.array([[0, 1], [1, 0]], dtype=np.uint8)
    rgb, = decode_pngs([encode_png(idx, colour=3, palette=pal, filter_type=2)])
    assert (rgb == pal[idx]).all()


def test_rejections():
    good = encode_png(np.zeros((4, 4), np.uint8))
    cases = {b"": "empty", good[:-20]: "corrupt", b"GIF89a" + good[6:]: "corrupt",
             encode_png(np.zeros((4, 4), np.uint16), depth=16): "unsupported"}
    found = decode_pngs([*cases, None, good])
    assert all(isinstance(refused, PngError) for refused in found[:-1])
    assert [refused.reason for refused in found[:-1]] == [*cases.values(), "empty"]
    assert found[-1].shape == (4, 4, 3)


def test_images_of_several_shapes_and_filters_together(monkeypatch):
    monkeypatch.setattr("scanflow.sources.png.STACK_BYTES", 200)
    rng = np.random.default_rng(3)
    shapes = [(1, 1, 3), (1, 9, 3), (9, 1, 3), (6, 4, 3), (6, 4, 4), (6, 4, 3), (6, 4, 3), (6, 4, 3)]
    images = [rng.integers(0, 256, shape, dtype=np.uint8) for shape in shapes]
    files = [encode_png(image, filter_type=rng.integers(0, 5, len(image)).tolist()) for image in images]
    for image, rgb in zip(images, decode_pngs(files), strict=True):
        assert (rgb == image[:, :, :3]).all()


@pytest.mark.parametrize("shape", [(1, 1, 3), (3, 2, 4), (8, 8, 3), (13, 21, 3), (5, 1, 2)])
def test_interlaced(shape):
    image = np.random.default_rng(5).integers(0, 256, shape, dtype=np.uint8)
    want = image[:, :, :3] if shape[2] > 2 else np.repeat(image[:, :, :1], 3, 2)
    files = [interlaced_png(image, kind) for kind in range(5)]
    assert all((rgb == want).all() for rgb in decode_pngs(files))
