"""Map pixels as tables: rasterising points and segments, convolution
kernels, colour ramps and PNG / SVG tile encoding.

Pixels are rows ``(px, py, value)``; every map step is a projection, an
``explode`` of a small literal kernel and a ``groupBy`` sum, so it runs with
map-side partial aggregation.  Image bytes appear only in the tile sinks,
which encode one tile per group on executors.
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pixel_of(v: Column, origin: float, span: float, n: int) -> Column:
    """floor((v - origin) / span * n) clamped to n - 1 (the far edge falls in the last pixel)."""
    return F.least(F.floor((v - F.lit(origin)) / F.lit(span) * F.lit(n)), F.lit(n - 1)).cast("int")


def kernel_table(spark, weights: dict[tuple[int, int], float]) -> DataFrame:
    """A literal kernel as rows ``(dx, dy, w)``, broadcast: its size is fixed by
    the radius, not by the data."""
    rows = [(int(dx), int(dy), float(w)) for (dx, dy), w in sorted(weights.items())]
    return F.broadcast(spark.createDataFrame(rows, "dx int, dy int, w double"))


def gaussian_kernel(radius: int = 1, sigma: float = 0.5) -> dict[tuple[int, int], float]:
    """exp(-(dx^2 + dy^2) / (2 sigma^2)) over [-r, r]^2, normalised to sum 1."""
    raw = {(dx, dy): math.exp(-(dx * dx + dy * dy) / (2 * sigma * sigma))
           for dx in range(-radius, radius + 1) for dy in range(-radius, radius + 1)}
    s = sum(raw.values())
    return {k: v / s for k, v in raw.items()}


def box_kernel(radius: int, normalize: bool = False) -> dict[tuple[int, int], float]:
    """Flat (2r+1)^2 kernel; divided by the side, or by the area when ``normalize``."""
    side = 2 * radius + 1
    w = 1.0 / (side * side if normalize else side)
    return {(dx, dy): w for dx in range(-radius, radius + 1) for dy in range(-radius, radius + 1)}


def disc_kernel(radius: int = 5) -> dict[tuple[int, int], float]:
    """Offsets in [-r, r) on both axes with dx^2 + dy^2 <= r^2, weight 1."""
    return {(dx, dy): 1.0 for dx in range(-radius, radius) for dy in range(-radius, radius)
            if dx * dx + dy * dy <= radius * radius}


def gaussian_disc_kernel(radius: int = 5, sigma: float = 8.0) -> dict[tuple[int, int], float]:
    """Unnormalised Gaussian exp(-(dx^2 + dy^2) / (2 sigma^2)) over offsets in [-r, r)."""
    return {(dx, dy): math.exp(-(dx * dx + dy * dy) / (2 * sigma * sigma))
            for dx in range(-radius, radius) for dy in range(-radius, radius)}


# Fixed 3 x 3 photo filters: emboss, outline and sharpen.
EMBOSS = {(-1, -1): -2, (0, -1): -1, (1, -1): 0, (-1, 0): -1, (0, 0): 1, (1, 0): 1, (-1, 1): 0, (0, 1): 1, (1, 1): 2}
OUTLINE = {(-1, -1): -1, (0, -1): -1, (1, -1): -1, (-1, 0): -1, (0, 0): 8, (1, 0): -1, (-1, 1): -1, (0, 1): -1, (1, 1): -1}
SHARPEN = {(-1, -1): 0, (0, -1): -1, (1, -1): 0, (-1, 0): -1, (0, 0): 5, (1, 0): -1, (-1, 1): 0, (0, 1): -1, (1, 1): 0}


def convolve(pixels: DataFrame, kernel: DataFrame, width: int, height: int, value: str = "value",
             out: str = "value") -> DataFrame:
    """Spread each pixel's weight through the kernel; weight leaving the image is lost."""
    spread = pixels.join(kernel).select(
        (F.col("px") + F.col("dx")).alias("px"), (F.col("py") + F.col("dy")).alias("py"),
        (F.col(value) * F.col("w")).alias("_v"),
    )
    spread = spread.filter(F.col("px").between(0, width - 1) & F.col("py").between(0, height - 1))
    return spread.groupBy("px", "py").agg(F.sum("_v").alias(out))


def segment_pixels(px0: Column, py0: Column, px1: Column, py1: Column) -> Column:
    """Pixels of a segment between two pixel positions: one per step along the
    longer axis from the start up to but excluding the end; the other coordinate
    is the line between pixel centres rounded half up."""
    dx = px1 - px0
    dy = py1 - py0
    n = F.greatest(F.abs(dx), F.abs(dy))
    x_major = F.abs(dx) >= F.abs(dy)

    def step(i: Column) -> Column:
        along_x = F.struct((px0 + F.signum(dx).cast("int") * i).alias("px"),
                           F.floor(py0 + dy * i / n + 0.5).cast("int").alias("py"))
        along_y = F.struct(F.floor(px0 + dx * i / n + 0.5).cast("int").alias("px"),
                           (py0 + F.signum(dy).cast("int") * i).alias("py"))
        return F.when(x_major, along_x).otherwise(along_y)

    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), step)).otherwise(
        F.array().cast("array<struct<px:int,py:int>>")
    )


# ---------------------------------------------------------------------------
# Colours and PNG encoding
# ---------------------------------------------------------------------------


def clamp_scale(v: Column, lo: float, hi: float) -> Column:
    """floor(255 (min(max(v, lo), hi) - lo) / (hi - lo)) as a 0..255 level."""
    c = F.least(F.greatest(v, F.lit(lo)), F.lit(hi))
    return F.floor(F.lit(255.0) * (c - F.lit(lo)) / F.lit(hi - lo)).cast("int")


# Eight heat bands from cool to hot as RGBA.
BAND_COLOURS = [
    (0, 0, 255, 96), (0, 128, 255, 128), (0, 255, 255, 160), (0, 255, 128, 176),
    (128, 255, 0, 192), (255, 255, 0, 208), (255, 128, 0, 224), (255, 0, 0, 255),
]


def encode_png(width: int, height: int, rgba: bytes) -> bytes:
    """Minimal RGBA PNG (filter 0 on every row, zlib-compressed)."""
    def chunk(tag: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + tag + data + struct.pack(">I", zlib.crc32(tag + data) & 0xFFFFFFFF)

    stride = width * 4
    raw = b"".join(b"\x00" + rgba[r * stride:(r + 1) * stride] for r in range(height))
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw, 6)) + chunk(b"IEND", b"")


PNG_TILE_SCHEMA = T.StructType([
    T.StructField("level", T.IntegerType()), T.StructField("tile_x", T.IntegerType()),
    T.StructField("tile_y", T.IntegerType()), T.StructField("n_pixels", T.LongType()),
    T.StructField("png", T.BinaryType()),
])


def png_tiles(pixels: DataFrame, tile_size: int = 256, flip_y: bool = True) -> DataFrame:
    """One PNG per ``(level, tile_x, tile_y)`` group of ``(px, py, band)`` pixel rows.

    Rows are grouped per tile (at most tile_size^2 pixels per group, so a
    group's memory is bounded) and encoded on executors.  With ``flip_y``, pixel
    row 0 is drawn at the bottom of the image.
    """

    palette = np.array(BAND_COLOURS, dtype=np.uint8)

    def encode(pdf: pd.DataFrame) -> pd.DataFrame:
        img = np.zeros((tile_size, tile_size, 4), dtype=np.uint8)
        px = pdf["px"].to_numpy(dtype=np.int64)
        py = pdf["py"].to_numpy(dtype=np.int64)
        rows = (tile_size - 1 - py) if flip_y else py
        img[rows, px] = palette[np.clip(pdf["band"].to_numpy(dtype=np.int64), 0, 7)]
        buf = img.tobytes()
        return pd.DataFrame({
            "level": [int(pdf["level"].iloc[0])], "tile_x": [int(pdf["tile_x"].iloc[0])],
            "tile_y": [int(pdf["tile_y"].iloc[0])], "n_pixels": [len(pdf)],
            "png": [encode_png(tile_size, tile_size, bytes(buf))],
        })

    return pixels.groupBy("level", "tile_x", "tile_y").applyInPandas(encode, PNG_TILE_SCHEMA)


def write_tile_files(tiles: DataFrame, folder: str, ext: str, payload: str) -> None:
    """Write one file per tile under ``folder/level/tile_x/tile_y.ext`` from executors.

    Works for folders every executor can reach as a file path (local or a
    shared mount); elsewhere keep the tile table itself, which holds the bytes.
    """
    base = folder[len("file:"):] if folder.startswith("file:") else folder

    def write_part(it):
        import os
        for pdf in it:
            for lv, tx, ty, data in zip(pdf["level"], pdf["tile_x"], pdf["tile_y"], pdf[payload]):
                d = os.path.join(base, str(int(lv)), str(int(tx)))
                os.makedirs(d, exist_ok=True)
                mode = "wb" if isinstance(data, (bytes, bytearray)) else "w"
                with open(os.path.join(d, f"{int(ty)}.{ext}"), mode) as fh:
                    fh.write(data)
            yield pd.DataFrame({"n": [len(pdf)]})

    tiles.select("level", "tile_x", "tile_y", payload).mapInPandas(write_part, "n long").agg(F.sum("n")).collect()
