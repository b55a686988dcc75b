"""Vectorised image kernels over a stack of same-size images.

Every function takes a NumPy stack ``(n, h, w[, c])`` and works on all images
at once. They are the per-batch bodies of the Arrow stages in
:mod:`scanflow.operators.descriptors` and :mod:`scanflow.operators.resize`.
"""

from __future__ import annotations

import math

import numpy as np

# Fixed-point BT.601 luma: (9798 R + 19235 G + 3735 B + 16384) div 32768.
GREY_WEIGHTS = np.array([9798, 19235, 3735], dtype=np.int64)


def grey(rgb: np.ndarray) -> np.ndarray:
    """``(n, h, w, 3)`` RGB to ``(n, h, w)`` integer luma."""
    return (rgb.astype(np.int64) @ GREY_WEIGHTS + 16384) // 32768


# --- resize ---------------------------------------------------------------

def _nearest_index(src: int, out: int) -> np.ndarray:
    return (np.arange(out) * src) // out


def resize_nearest(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Target index t reads source ``(t*S) div T`` on each axis."""
    return img[:, _nearest_index(img.shape[1], out_h)][:, :, _nearest_index(img.shape[2], out_w)]


def _bilinear_axis(src: int, out: int):
    t = np.arange(out, dtype=np.int64)
    q = np.clip((2 * t + 1) * src - out, 0, 2 * out * (src - 1))
    i0 = q // (2 * out)
    i1 = np.minimum(i0 + 1, src - 1)
    f = q % (2 * out)
    return i0, i1, 2 * out - f, f


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Integer bilinear resize: weights over ``2T`` per axis, rounded half up once."""
    n, h, w, c = img.shape
    y0, y1, wy0, wy1 = _bilinear_axis(h, out_h)
    x0, x1, wx0, wx1 = _bilinear_axis(w, out_w)
    a = img.astype(np.int64)
    top = a[:, y0][:, :, x0] * wx0[None, None, :, None] + a[:, y0][:, :, x1] * wx1[None, None, :, None]
    bot = a[:, y1][:, :, x0] * wx0[None, None, :, None] + a[:, y1][:, :, x1] * wx1[None, None, :, None]
    acc = top * wy0[None, :, None, None] + bot * wy1[None, :, None, None]
    total = 4 * out_h * out_w
    return (acc + total // 2) // total


# --- HOG ------------------------------------------------------------------

def hog(g: np.ndarray, cell: int = 8, block: int = 2, bins: int = 9,
        clip: float = 0.2, eps: float = 1e-10) -> np.ndarray:
    """Histogram of oriented gradients (Dalal and Triggs), unsigned, no interpolation.

    Central differences (zero on the border rows and columns), magnitude
    histograms per ``cell x cell`` divided by the cell area, ``block x block``
    blocks at a stride of one cell with L2-Hys normalisation. Output order:
    block row, block column, cell row, cell column, bin.
    """
    g = g.astype(np.float64)
    n, h, w = g.shape
    ch, cw = h // cell, w // cell
    if ch < block or cw < block:
        raise ValueError(f"image {h}x{w} is too small for {block}x{block} blocks of {cell}px cells")
    gx = np.zeros_like(g)
    gy = np.zeros_like(g)
    gx[:, :, 1:-1] = g[:, :, 2:] - g[:, :, :-2]
    gy[:, 1:-1, :] = g[:, 2:, :] - g[:, :-2, :]
    mag = np.hypot(gx, gy)
    ang = np.mod(np.degrees(np.arctan2(gy, gx)), 180.0)
    idx = np.minimum((ang // (180.0 / bins)).astype(np.int64), bins - 1)
    mag = mag[:, :ch * cell, :cw * cell]
    idx = idx[:, :ch * cell, :cw * cell]
    hist = np.zeros((n, ch, cw, bins))
    for b in range(bins):
        hist[..., b] = np.where(idx == b, mag, 0.0).reshape(n, ch, cell, cw, cell).sum(axis=(2, 4))
    hist /= cell * cell
    by, bx = ch - block + 1, cw - block + 1
    blocks = np.empty((n, by, bx, block, block, bins))
    for i in range(by):
        for j in range(bx):
            blocks[:, i, j] = hist[:, i:i + block, j:j + block]
    v = blocks.reshape(n, by * bx, -1)
    v = v / np.sqrt((v ** 2).sum(axis=2, keepdims=True) + eps)
    v = np.minimum(v, clip)
    v = v / np.sqrt((v ** 2).sum(axis=2, keepdims=True) + eps)
    return v.reshape(n, -1)


# --- LBP ------------------------------------------------------------------

def lbp(g: np.ndarray) -> np.ndarray:
    """Uniform local binary patterns, 8 neighbours at radius 1, nine bins.

    Axis neighbours are exact pixels; diagonal ones are bilinear samples at
    distance 1, compared in the exact integer form
    ``70711 (d - c) + 29289 (a + b - 2c) >= 0``. Outside the image values are 0.
    Codes are the bit count for rings with at most two changes, else 9; codes
    8 and 9 share the last bin. Returns bin counts divided by the pixel count.
    """
    g = g.astype(np.int64)
    n, h, w = g.shape
    p = np.zeros((n, h + 2, w + 2), dtype=np.int64)
    p[:, 1:-1, 1:-1] = g

    def at(dy, dx):
        return p[:, 1 + dy:1 + dy + h, 1 + dx:1 + dx + w]

    c = g
    # Neighbour p sits at (dy, dx) = (-sin(p pi/4), cos(p pi/4)).
    axis = {0: (0, 1), 2: (-1, 0), 4: (0, -1), 6: (1, 0)}
    diag = {1: (-1, 1), 3: (-1, -1), 5: (1, -1), 7: (1, 1)}
    bits = []
    for k in range(8):
        if k in axis:
            bit = at(*axis[k]) >= c
        else:
            dy, dx = diag[k]
            d, a, b = at(dy, dx), at(dy, 0), at(0, dx)
            bit = 70711 * (d - c) + 29289 * (a + b - 2 * c) >= 0
        bits.append(bit.astype(np.int64))
    ring = np.stack(bits, axis=0)
    ones = ring.sum(axis=0)
    changes = (ring != np.roll(ring, -1, axis=0)).sum(axis=0)
    code = np.where(changes <= 2, ones, 9)
    code = np.minimum(code, 8)
    counts = np.stack([(code == k).sum(axis=(1, 2)) for k in range(9)], axis=1)
    return counts / float(h * w)


# --- GLCM -----------------------------------------------------------------

GLCM_OFFSETS = ((0, 1), (1, 1), (1, 0), (1, -1))   # 0, 45, 90, 135 degrees
GLCM_PROPERTIES = ("contrast", "dissimilarity", "homogeneity", "ASM", "energy", "correlation")


def _pairs(g: np.ndarray, dy: int, dx: int):
    h, w = g.shape[1:]
    ys = slice(max(0, -dy), h - max(0, dy))
    xs = slice(max(0, -dx), w - max(0, dx))
    yt = slice(max(0, dy), h - max(0, -dy))
    xt = slice(max(0, dx), w - max(0, -dx))
    return g[:, ys, xs].reshape(g.shape[0], -1), g[:, yt, xt].reshape(g.shape[0], -1)


def glcm(g: np.ndarray, levels: int = 256, chunk: int = 64) -> np.ndarray:
    """Six symmetric, normalised co-occurrence statistics at four angles (24 values).

    ``features[property*4 + angle]``. Only ASM needs the level-pair histogram;
    the other statistics are means over the pairs themselves.
    """
    g = g.astype(np.int64)
    n = g.shape[0]
    out = np.zeros((n, len(GLCM_PROPERTIES), len(GLCM_OFFSETS)))
    for ai, (dy, dx) in enumerate(GLCM_OFFSETS):
        a, b = _pairs(g, dy, dx)
        diff = (a - b).astype(np.float64)
        out[:, 0, ai] = (diff ** 2).mean(axis=1)
        out[:, 1, ai] = np.abs(diff).mean(axis=1)
        out[:, 2, ai] = (1.0 / (1.0 + diff ** 2)).mean(axis=1)
        both = np.concatenate([a, b], axis=1).astype(np.float64)
        mu = both.mean(axis=1, keepdims=True)
        var = ((both - mu) ** 2).mean(axis=1)
        cov = ((a - mu) * (b - mu)).mean(axis=1)
        out[:, 5, ai] = np.where(var > 0, cov / np.where(var > 0, var, 1.0), 1.0)
        m = a.shape[1]
        for s in range(0, n, chunk):
            e = min(n, s + chunk)
            base = (np.arange(e - s, dtype=np.int64) * levels * levels)[:, None]
            codes = np.concatenate([base + a[s:e] * levels + b[s:e],
                                    base + b[s:e] * levels + a[s:e]], axis=1)
            counts = np.bincount(codes.ravel(), minlength=(e - s) * levels * levels)
            counts = counts.reshape(e - s, -1).astype(np.float64) / (2 * m)
            out[s:e, 3, ai] = (counts ** 2).sum(axis=1)
        out[:, 4, ai] = np.sqrt(out[:, 3, ai])
    return out.reshape(n, -1)


# --- Gabor ----------------------------------------------------------------

GABOR_THETAS = (0.0, math.pi / 4, math.pi / 2, 3 * math.pi / 4)
GABOR_SIGMAS = (1.0, 3.0)
GABOR_WAVELENGTHS = (math.pi / 4, math.pi / 2)


def gabor_taps(theta: float, sigma: float, wavelength: float) -> np.ndarray:
    """Real Gabor filter; rows are y offsets, columns x offsets, centre in the middle."""
    half = math.ceil(max(3 * sigma * abs(math.cos(theta)), 3 * sigma * abs(math.sin(theta)), 1))
    y, x = np.mgrid[-half:half + 1, -half:half + 1].astype(np.float64)
    rot = x * math.cos(theta) + y * math.sin(theta)
    return (np.exp(-(x ** 2 + y ** 2) / (2 * sigma ** 2))
            * np.cos(2 * math.pi * rot / wavelength) / (2 * math.pi * sigma ** 2))


def gabor_bank(thetas=GABOR_THETAS, sigmas=GABOR_SIGMAS, wavelengths=GABOR_WAVELENGTHS):
    return [gabor_taps(t, s, lam) for t in thetas for s in sigmas for lam in wavelengths]


def gabor(g: np.ndarray, bank=None) -> np.ndarray:
    """Mean and population variance of each filter's response (2 values per filter).

    The border repeats the edge pixel (``c b a | a b c``); responses are
    correlations of the filter with the grey image.
    """
    bank = bank if bank is not None else gabor_bank()
    g = g.astype(np.float64)
    n, h, w = g.shape
    widest = max(k.shape[0] // 2 for k in bank)
    padded = np.pad(g, ((0, 0), (widest, widest), (widest, widest)), mode="symmetric")
    out = np.empty((n, 2 * len(bank)))
    for fi, taps in enumerate(bank):
        half = taps.shape[0] // 2
        resp = np.zeros((n, h, w))
        for dy in range(-half, half + 1):
            for dx in range(-half, half + 1):
                wgt = taps[dy + half, dx + half]
                y0, x0 = widest + dy, widest + dx
                resp += wgt * padded[:, y0:y0 + h, x0:x0 + w]
        flat = resp.reshape(n, -1)
        out[:, 2 * fi] = flat.mean(axis=1)
        out[:, 2 * fi + 1] = flat.var(axis=1)
    return out


FEATURE_LENGTHS = {"lbp": 9, "glcm": 24, "gabor": 32}


def feature_length(method: str, h: int, w: int) -> int:
    if method == "hog":
        return (h // 8 - 1) * (w // 8 - 1) * 36
    return FEATURE_LENGTHS[method]


EXTRACTORS = {"hog": hog, "lbp": lbp, "glcm": glcm, "gabor": gabor}
