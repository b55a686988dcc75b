"""Decoding PNG bytes to 8-bit RGB with zlib and NumPy.

This is the helper behind :mod:`scanflow.sources.images`; Spark
partitions the files and calls it with Arrow batches on the executors.
Supported: bit depth 8 with colour types grey, grey+alpha, RGB, RGBA and
palette, all five scanline filters, interlaced or not. Other well-formed PNGs are
reported as ``unsupported``; anything malformed as ``corrupt``; zero bytes as
``empty``. A file's name never matters, only its bytes.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for each PNG colour type.
CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Where the passes of an interlaced image start, and their steps: y, x, dy, dx.
INTERLACED = ((0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1))
WHOLE = ((0, 0, 1, 1),)
# Pixel rows whose filters are undone at once.
STACK_BYTES = 8 << 20


class PngError(Exception):
    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason


def _chunks(data: bytes):
    pos = len(PNG_SIGNATURE)
    end = len(data)
    while pos < end:
        if pos + 8 > end:
            raise PngError("corrupt", "cut-off chunk header")
        length, = struct.unpack_from(">I", data, pos)
        ctype = data[pos + 4:pos + 8]
        body_end = pos + 8 + length
        if body_end + 4 > end:
            raise PngError("corrupt", "cut-off chunk")
        body = data[pos + 8:body_end]
        crc, = struct.unpack_from(">I", data, body_end)
        if zlib.crc32(ctype + body) != crc:
            raise PngError("corrupt", "bad chunk checksum")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = body_end + 4
    raise PngError("corrupt", "no IEND chunk")


@dataclass
class Scanlines:
    """One file's inflated pixel rows, each led by its filter's number."""
    height: int
    width: int
    colour: int
    palette: np.ndarray | None
    rows: np.ndarray

    @property
    def samples(self) -> int:
        return CHANNELS_BY_COLOUR_TYPE[self.colour]

    def rgb(self, pixels: np.ndarray) -> np.ndarray:
        """``(h, w, samples)`` pixels as ``(h, w, 3)`` colours."""
        if self.palette is not None:
            if int(pixels.max(initial=0)) >= len(self.palette):
                raise PngError("corrupt", "palette index out of range")
            return self.palette[pixels[:, :, 0]]
        return np.repeat(pixels[:, :, :1], 3, axis=2) if self.samples < 3 else pixels[:, :, :3]


def unfilter(rows: np.ndarray, samples: int) -> np.ndarray:
    """Undo the scanline filters of ``n`` images of one shape.

    ``rows`` is ``(n, height, 1 + width * samples)``; the result is ``(n, height,
    width, samples)``. A pixel depends on those to its left, above and above
    left, so all pixels of an anti-diagonal are restored together, in all images.
    """
    n, height, stride = rows.shape
    width = (stride - 1) // samples
    coded = rows[:, :, 1:].reshape(n, height, width, samples)
    if not rows[:, :, 0].any():
        return coded
    # A border of zeros above and to the left stands for pixels outside the image.
    line = width + 1
    grid = np.zeros((height + 1, line, n, samples), dtype=np.int16)
    grid[1:, 1:] = coded.transpose(1, 2, 0, 3)
    cells = grid.reshape(-1, n, samples)
    kinds = rows[:, :, 0].T[:, :, None]
    for diagonal in range(height + width - 1):
        top, bottom = max(0, diagonal - width + 1), min(height - 1, diagonal)
        first = (top + 1) * line + diagonal - top + 1
        last = first + (bottom - top) * width
        here, left, up, corner = (cells[first - back:last - back + 1:width]
                                  for back in (0, 1, line, line + 1))
        to_left, to_up = np.abs(up - corner), np.abs(left - corner)
        to_corner = np.abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left,
                           np.where(to_up <= to_corner, up, corner))
        here += np.choose(kinds[top:bottom + 1], (0, left, up, (left + up) >> 1, nearest))
        here &= 0xFF
    return grid[1:, 1:].transpose(2, 0, 1, 3).astype(np.uint8)


def scanlines(data: bytes | None) -> Scanlines:
    """The pixel rows of one file, still filtered.

    Raises :class:`PngError` with reason ``empty``, ``unsupported`` or ``corrupt``.
    """
    if not data:
        raise PngError("empty", "no bytes")
    if data[:8] != PNG_SIGNATURE:
        raise PngError("corrupt", "not a PNG signature")
    header = None
    palette = None
    idat = []
    for ctype, body in _chunks(data):
        if ctype == b"IHDR":
            if len(body) != 13:
                raise PngError("corrupt", "bad IHDR")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            palette = body
        elif ctype == b"IDAT":
            idat.append(body)
    if header is None:
        raise PngError("corrupt", "no IHDR")
    width, height, depth, colour, compression, filter_method, interlace = header
    if (width == 0 or height == 0 or colour not in CHANNELS_BY_COLOUR_TYPE
            or compression != 0 or filter_method != 0 or interlace > 1):
        raise PngError("corrupt", "bad IHDR fields")
    if not idat:
        raise PngError("corrupt", "no image data")
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat))
    except zlib.error as exc:
        raise PngError("corrupt", f"inflate failed: {exc}") from None
    if not inflater.eof:
        raise PngError("corrupt", "image data stream cut off")
    samples = CHANNELS_BY_COLOUR_TYPE[colour]
    # A small image has no pixels in some passes.
    passes = [(slice(y, None, dy), slice(x, None, dx), len(range(y, height, dy)),
               (len(range(x, width, dx)) * samples * depth + 7) // 8 + 1)
              for y, x, dy, dx in (INTERLACED if interlace else WHOLE) if y < height and x < width]
    if len(raw) < sum(lines * stride for _, _, lines, stride in passes):
        raise PngError("corrupt", "image data too short")
    if depth != 8:
        raise PngError("unsupported", f"bit depth {depth}")
    if colour == 3 and (palette is None or len(palette) % 3 or not palette):
        raise PngError("corrupt", "palette image without a valid palette")
    parts, start = [], 0
    for _, _, lines, stride in passes:
        part = np.frombuffer(raw, dtype=np.uint8, count=lines * stride, offset=start).reshape(lines, stride)
        if part[:, 0].max() > 4:
            raise PngError("corrupt", "unknown scanline filter")
        parts.append(part)
        start += part.size
    rows = parts[0]
    if interlace:
        # The passes are woven into rows that need no filter.
        rows = np.zeros((height, 1 + width * samples), dtype=np.uint8)
        pixels = np.empty((height, width, samples), dtype=np.uint8)
        for (down, across, _, _), part in zip(passes, parts):
            pixels[down, across] = unfilter(part[None], samples)[0]
        rows[:, 1:] = pixels.reshape(height, -1)
    table = np.frombuffer(palette, dtype=np.uint8).reshape(-1, 3) if colour == 3 else None
    return Scanlines(height, width, colour, table, rows)


def decode_pngs(files: Sequence[bytes | None]) -> list[np.ndarray | PngError]:
    """Each file as a ``(height, width, 3)`` uint8 array, or why it is none."""
    found: list = []
    alike = defaultdict(list)
    for data in files:
        try:
            lines = scanlines(data)
            alike[lines.rows.shape, lines.samples].append(len(found))
        except PngError as refused:
            lines = refused
        found.append(lines)
    for (shape, samples), places in alike.items():
        step = max(1, STACK_BYTES // (shape[0] * shape[1]))
        for start in range(0, len(places), step):
            stack = places[start:start + step]
            pixels = unfilter(np.stack([found[place].rows for place in stack]), samples)
            for place, image in zip(stack, pixels):
                try:
                    found[place] = found[place].rgb(image)
                except PngError as refused:
                    found[place] = refused
    return found
