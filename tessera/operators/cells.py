"""Grid cells: the equi-join key behind every spatial join.

A shape is replicated to every cell of a uniform grid that its closed bounding
box meets; a point falls in exactly one cell (``floor(x / size)``).  Joining on
the cell pair ``(cx, cy)`` turns a spatial join into a hash join that Spark can
broadcast, shuffle and split for skew; the exact predicate then runs only on
candidate pairs.  Cells are classified against a polygon so that points in
interior cells skip the exact test and exterior cells are dropped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import geometry as G

CELL_X, CELL_Y = "_cx", "_cy"


def grid_range(low, high, cells: int):
    """Grid indices from ``low`` to ``high`` on an axis of ``cells`` cells; both ends are moved into the grid."""
    inside = lambda v: F.least(F.greatest(F.floor(v), F.lit(0)), F.lit(cells - 1)).cast("int")
    return F.sequence(inside(low), inside(high))


def cell_of(v: Column, size: float) -> Column:
    """Index of the half-open grid interval holding ``v``."""
    return F.floor(v / F.lit(float(size))).cast("long")


def with_point_cell(df: DataFrame, x: str, y: str, size: float) -> DataFrame:
    return df.withColumn(CELL_X, cell_of(F.col(x), size)).withColumn(CELL_Y, cell_of(F.col(y), size))


def choose_cell_size(df: DataFrame, xmin: str = "xmin", ymin: str = "ymin", xmax: str = "xmax",
                     ymax: str = "ymax", per_side: float = 8, floor_size: float = 1e-6) -> float:
    """Cell side from the shapes' typical extent: the median box side / ``per_side``.

    Runs one small aggregate; only a single number reaches the driver.
    """
    side = F.greatest(F.col(xmax) - F.col(xmin), F.col(ymax) - F.col(ymin))
    row = df.agg(F.percentile_approx(side, 0.5).alias("m")).first()
    m = row["m"] if row and row["m"] is not None else None
    if not m or not math.isfinite(m) or m <= 0:
        return 0.01
    return max(m / per_side, floor_size)


def explode_box_cells(df: DataFrame, size: float, xmin: str = "xmin", ymin: str = "ymin",
                      xmax: str = "xmax", ymax: str = "ymax") -> DataFrame:
    """One row per grid cell met by each row's closed bounding box."""
    return (
        df.withColumn(CELL_X, F.explode(F.sequence(cell_of(F.col(xmin), size), cell_of(F.col(xmax), size))))
        .withColumn(CELL_Y, F.explode(F.sequence(cell_of(F.col(ymin), size), cell_of(F.col(ymax), size))))
    )


# Up to this many (cell, segment) checks, cells are classified in one narrow
# stage with higher-order functions; beyond it, with scalar exploded rows
# (a few more stages, but no per-cell pass over every segment of a polygon).
NARROW_CLASSIFY_WORK = 1_000_000


def polygon_cells(df: DataFrame, segs: str, size: float, xmin: str = "xmin", ymin: str = "ymin",
                  xmax: str = "xmax", ymax: str = "ymax", materialized: bool = False) -> DataFrame:
    """Cells of each polygon with ``_inside``: True when the closed cell lies in
    the polygon's interior, False when an edge meets the cell (the exact test
    is needed there).  Cells outside the polygon are dropped; interior cells
    carry no segment list, which keeps the broadcast side small."""
    from tessera.session import work_dir

    work_dir(df.sparkSession)
    poly = df if materialized else df.checkpoint(eager=True)
    ncells = (F.floor(F.col(xmax) / size) - F.floor(F.col(xmin) / size) + 1) * (
        F.floor(F.col(ymax) / size) - F.floor(F.col(ymin) / size) + 1)
    work = poly.agg(F.sum(ncells * F.size(F.col(segs)))).first()[0] or 0
    if work <= NARROW_CLASSIFY_WORK:
        return _polygon_cells_narrow(poly, segs, size, xmin, ymin, xmax, ymax)
    return _polygon_cells_scalar(poly, segs, size)


def _polygon_cells_narrow(df: DataFrame, segs: str, size: float, xmin: str, ymin: str, xmax: str,
                          ymax: str) -> DataFrame:
    """One stage: explode each polygon's box cells; an edge meeting the cell
    makes it a boundary cell, otherwise the cell centre decides."""
    c = explode_box_cells(df, size, xmin, ymin, xmax, ymax)
    s = F.lit(float(size))
    bx0, by0 = F.col(CELL_X) * s, F.col(CELL_Y) * s
    bx1, by1 = (F.col(CELL_X) + 1) * s, (F.col(CELL_Y) + 1) * s
    touched = F.exists(F.col(segs), lambda e: G.segment_meets_box(e, bx0, by0, bx1, by1))
    centre_in = G.parity_inside(F.col(segs), (bx0 + bx1) / 2, (by0 + by1) / 2)
    c = c.withColumn("_touched", touched).withColumn("_inside", ~F.col("_touched") & centre_in)
    c = c.filter(F.col("_touched") | F.col("_inside"))
    return c.withColumn(segs, F.when(~F.col("_inside"), F.col(segs))).drop("_touched")


def _polygon_cells_scalar(df: DataFrame, segs: str, size: float) -> DataFrame:
    """Scalar, code-generated work on exploded rows:

    * touched cells: every segment is exploded to the cells of its box and
      kept where the segment meets the closed cell;
    * interior cells: every segment is exploded to the cell rows whose centre
      line it crosses; per (polygon, row) the crossings are sorted (a window
      bounded by the polygon's size) and paired, and the cells whose centres
      lie between a pair are inside (even-odd rule, holes excluded);
      touched cells are removed from them.

    """
    poly = df.withColumn("_pid", F.monotonically_increasing_id()).checkpoint(eager=True)
    s = F.lit(float(size))
    seg = poly.select("_pid", F.explode(F.col(segs)).alias("_s"))
    e = F.col("_s")
    sx0, sx1 = F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])
    sy0, sy1 = F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])
    t = (
        seg.withColumn(CELL_X, F.explode(F.sequence(cell_of(sx0, size), cell_of(sx1, size))))
        .withColumn(CELL_Y, F.explode(F.sequence(cell_of(sy0, size), cell_of(sy1, size))))
    )
    bx0, by0 = F.col(CELL_X) * s, F.col(CELL_Y) * s
    t = t.filter(G.segment_meets_box(e, bx0, by0, bx0 + s, by0 + s)).select("_pid", CELL_X, CELL_Y).distinct()
    # row crossings of the cell-centre lines y = (j + 0.5) * size
    j0 = F.ceil(sy0 / s - 0.5).cast("long")
    j1 = F.floor(sy1 / s - 0.5).cast("long")
    c = seg.withColumn(CELL_Y, F.explode(F.sequence(j0, F.greatest(j1, j0 - 1))))
    yc = (F.col(CELL_Y) + 0.5) * s
    c = c.filter((e["y1"] > yc) != (e["y2"] > yc)).select(
        "_pid", CELL_Y, (e["x1"] + (yc - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])).alias("_xc"))
    w = Window.partitionBy("_pid", CELL_Y).orderBy("_xc")
    c = c.withColumn("_k", F.row_number().over(w)).withColumn("_xn", F.lead("_xc").over(w))
    c = c.filter((F.col("_k") % 2 == 1) & F.col("_xn").isNotNull())
    i0 = F.ceil(F.col("_xc") / s - 0.5).cast("long")
    i1 = F.floor(F.col("_xn") / s - 0.5).cast("long")
    inside = c.filter(i1 >= i0).select("_pid", CELL_Y, F.explode(F.sequence(i0, i1)).alias(CELL_X))
    interior = inside.join(t, ["_pid", CELL_X, CELL_Y], "left_anti").withColumn("_inside", F.lit(True))
    touched = t.withColumn("_inside", F.lit(False))
    cells = touched.unionByName(interior.select("_pid", CELL_X, CELL_Y, "_inside"))
    out = cells.join(poly, "_pid").withColumn(segs, F.when(~F.col("_inside"), F.col(segs)))
    return out.drop("_pid")


def row_spans(segments: DataFrame, key: str, seg: str = "s", size: float = 1.0) -> DataFrame:
    """Interior spans of polygons on the centre lines of grid rows.

    ``segments`` holds one row per boundary segment (``key``, ``seg``).  For
    every row j the line y = (j + 0.5) * size is cut by the segments that
    straddle it; sorted crossings, paired in order, bound the stretches inside
    the polygon (even-odd rule, holes excluded).  Returns (key, row, x0, x1).
    Each window partition is one polygon row of cells, so its size is bounded
    by the polygon, not the data."""
    e = F.col(seg)
    s = F.lit(float(size))
    sy0, sy1 = F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])
    j0 = F.ceil(sy0 / s - 0.5).cast("long")
    j1 = F.floor(sy1 / s - 0.5).cast("long")
    c = segments.filter(j1 >= j0).withColumn("row", F.explode(F.sequence(j0, j1)))
    yc = (F.col("row") + 0.5) * s
    c = c.filter((e["y1"] > yc) != (e["y2"] > yc)).select(
        key, "row", (e["x1"] + (yc - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])).alias("x0"))
    w = Window.partitionBy(key, "row").orderBy("x0")
    c = c.withColumn("_k", F.row_number().over(w)).withColumn("x1", F.lead("x0").over(w))
    return c.filter((F.col("_k") % 2 == 1) & F.col("x1").isNotNull()).drop("_k")


def owner_cell_filter(ax0: Column, ay0: Column, bx0: Column, by0: Column, size: float) -> Column:
    """Keep a candidate pair only in the cell holding the lower-left corner of the
    two boxes' overlap, so a pair replicated to many cells is emitted once."""
    return (cell_of(F.greatest(ax0, bx0), size) == F.col(CELL_X)) & (
        cell_of(F.greatest(ay0, by0), size) == F.col(CELL_Y)
    )
