"""Descriptor, colour and resize kernels against hand-checkable cases."""

import numpy as np
import pytest

from scanflow.operators import kernels as K


def _flat():
    return np.full((1, 32, 32), 100)


def _ramp_x():
    return (8 * np.arange(32))[None, None, :].repeat(32, axis=1)


def _chequer():
    return (255 * ((np.arange(32)[:, None] + np.arange(32)[None, :]) % 2))[None]


def test_grey_weights():
    rgb = np.array([[[[255, 0, 0], [0, 255, 0], [0, 0, 255], [255, 255, 255], [10, 20, 30]]]])
    assert K.grey(rgb).ravel().tolist() == [76, 150, 29, 255, 18]


def test_grey_keeps_grey_pixels():
    v = np.arange(256)
    assert (K.grey(np.stack([v, v, v], axis=-1)[None, None]).ravel() == v).all()


def test_resize_examples():
    row = np.array([[0, 100]])[None, :, :, None]
    assert K.resize_nearest(row, 1, 4).ravel().tolist() == [0, 0, 100, 100]
    assert K.resize_bilinear(row, 1, 4).ravel().tolist() == [0, 25, 75, 100]


def test_same_size_resize_is_identity():
    img = np.random.default_rng(1).integers(0, 256, (3, 32, 32, 3))
    assert (K.resize_bilinear(img, 32, 32) == img).all()
    assert (K.resize_nearest(img, 32, 32) == img).all()


def test_hog_cases():
    assert K.hog(_flat()).shape == (1, 324)
    assert not K.hog(_flat()).any()
    ramp = K.hog(_ramp_x()).reshape(-1, 9)
    assert np.allclose(ramp[:, 0], 0.5) and not ramp[:, 1:].any()
    assert np.allclose(K.hog(np.transpose(_ramp_x(), (0, 2, 1))).reshape(-1, 9)[:, 4], 0.5)
    assert not K.hog(_chequer()).any()


def test_hog_ignores_brightness_shift():
    img = np.random.default_rng(2).integers(0, 200, (2, 32, 32))
    assert np.allclose(K.hog(img), K.hog(img + 40))


def test_lbp_cases():
    assert (K.lbp(_flat()) * 1024).round().astype(int).tolist() == [[0, 0, 0, 4, 0, 120, 0, 0, 900]]
    assert (K.lbp(_ramp_x()) * 1024).round().astype(int).tolist() == [[0, 2, 0, 60, 0, 900, 0, 0, 62]]
    assert (K.lbp(_chequer()) * 1024).round().astype(int).tolist() == [[512, 0, 0, 0, 0, 0, 0, 0, 512]]
    rnd = np.random.default_rng(3).integers(0, 256, (4, 32, 32))
    assert np.allclose(K.lbp(rnd).sum(axis=1), 1.0)


def test_glcm_cases():
    flat = K.glcm(_flat()).reshape(6, 4)
    assert flat[0].tolist() == [0, 0, 0, 0] and flat[5].tolist() == [1, 1, 1, 1]
    ramp = K.glcm(_ramp_x()).reshape(6, 4)
    assert ramp[0].tolist() == [64, 64, 0, 64]
    assert np.allclose(ramp[5], [0.993769, 0.993769, 1, 0.993769], atol=1e-6)
    cheq = K.glcm(_chequer()).reshape(6, 4)
    assert cheq[0].tolist() == [65025, 0, 65025, 0]
    assert np.allclose(cheq[5], [-1, 1, -1, 1])


def test_glcm_asm_matches_brute_force():
    img = np.random.default_rng(4).integers(0, 8, (1, 9, 7))
    got = K.glcm(img).reshape(6, 4)
    for ai, (dy, dx) in enumerate(K.GLCM_OFFSETS):
        m = np.zeros((256, 256))
        for y in range(9):
            for x in range(7):
                y2, x2 = y + dy, x + dx
                if 0 <= y2 < 9 and 0 <= x2 < 7:
                    m[img[0, y, x], img[0, y2, x2]] += 1
                    m[img[0, y2, x2], img[0, y, x]] += 1
        p = m / m.sum()
        assert got[3, ai] == pytest.approx((p ** 2).sum())


def test_gabor_flat_image():
    sums = [t.sum() for t in K.gabor_bank()]
    assert sums[0] == pytest.approx(0.228817, abs=1e-6)
    assert sums[4] == pytest.approx(0.675867, abs=1e-6)
    feats = K.gabor(_flat())
    assert np.allclose(feats[0, 1::2], 0.0, atol=1e-9)
    assert np.allclose(feats[0, 0::2], 100 * np.array(sums))
    assert [t.shape[0] for t in K.gabor_bank()][:4] == [7, 7, 19, 19]
