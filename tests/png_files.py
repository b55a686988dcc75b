"""Writing PNG files for tests."""

from __future__ import annotations

import struct
import zlib

import numpy as np

from scanflow.sources.png import PNG_SIGNATURE


def _crc_chunk(ctype: bytes, body: bytes) -> bytes:
    return (struct.pack(">I", len(body)) + ctype + body
            + struct.pack(">I", zlib.crc32(ctype + body)))


def encode_png(pixels: np.ndarray, colour: int = None, depth: int = 8,
               palette: np.ndarray | None = None, filter_type: int | list[int] = 0) -> bytes:
    """Encode an array as PNG.

    ``pixels`` is ``(h, w)`` for grey or palette indices, ``(h, w, c)`` with
    c = 2, 3 or 4 otherwise. ``filter_type`` is the scanline filter of
    every row, 0 to 4, or a list with one for each row.
    """
    arr = np.asarray(pixels)
    if arr.ndim == 2:
        arr = arr[:, :, None]
    h, w, c = arr.shape
    if colour is None:
        colour = {1: 0, 2: 4, 3: 2, 4: 6}[c]
    dtype = ">u2" if depth == 16 else np.uint8
    rows = arr.astype(dtype).reshape(h, -1).view(np.uint8).reshape(h, -1)
    bpp = max(1, c * depth // 8)
    out = bytearray()
    prev = np.zeros(rows.shape[1], dtype=np.int64)
    kinds = [filter_type] * h if isinstance(filter_type, int) else filter_type
    for y, kind in enumerate(kinds):
        line = rows[y].astype(np.int64)
        left = np.concatenate([np.zeros(bpp, np.int64), line[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, np.int64), prev[:-bpp]])
        if kind == 0:
            enc = line
        elif kind == 1:
            enc = line - left
        elif kind == 2:
            enc = line - prev
        elif kind == 3:
            enc = line - (left + prev) // 2
        else:
            p = left + prev - upleft
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            enc = line - pred
        out.append(kind)
        out.extend((enc & 0xFF).astype(np.uint8).tobytes())
        prev = line
    body = PNG_SIGNATURE + _crc_chunk(
        b"IHDR", struct.pack(">IIBBBBB", w, h, depth, colour, 0, 0, 0))
    if palette is not None:
        body += _crc_chunk(b"PLTE", np.asarray(palette, np.uint8).tobytes())
    body += _crc_chunk(b"IDAT", zlib.compress(bytes(out)))
    return body + _crc_chunk(b"IEND", b"")


# The pass that brings each pixel of an 8x8 tile of an interlaced image.
PASSES = np.array([[int(n) for n in row] for row in (
    "16462646", "77777777", "56565656", "77777777", "36463646", "77777777", "56565656", "77777777")])


def interlaced_png(pixels: np.ndarray, filter_type: int = 0) -> bytes:
    """An interlaced file of ``(h, w, c)`` pixels, c = 2, 3 or 4."""
    h, w, c = pixels.shape
    of_pass = np.tile(PASSES, (h // 8 + 1, w // 8 + 1))[:h, :w]
    rows = b""
    for n in range(1, 8):
        y, x = (np.unique(places) for places in np.nonzero(of_pass == n))
        if len(y):
            # A file's only data chunk starts after its signature and header.
            part = encode_png(pixels[np.ix_(y, x)], filter_type=filter_type)[len(PNG_SIGNATURE) + 25 + 8:]
            rows += zlib.decompressobj().decompress(part)
    header = struct.pack(">IIBBBBB", w, h, 8, {2: 4, 3: 2, 4: 6}[c], 0, 0, 1)
    return (PNG_SIGNATURE + _crc_chunk(b"IHDR", header) + _crc_chunk(b"IDAT", zlib.compress(rows))
            + _crc_chunk(b"IEND", b""))
