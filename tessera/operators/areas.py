"""Areas as shapes in Spark: clips, buffers and unions with their rings.

A clip or buffer is worked out per row. A union is worked out per tile of a grid, and
its boundary is then traced across the tiles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions import polygons as P
from tessera.operators.cells import CELL_X, CELL_Y, choose_cell_size, explode_box_cells
from tessera.operators.dissolve import ring_summary, rings_by_key, trace_rings
from tessera.session import work_dir

BOX = ["xmin", "ymin", "xmax", "ymax"]
TILE = 8.0173  # side of a union's tile in median sides of its shapes; an odd number keeps borders off the corners of regular blocks
ROUNDING = 2.0 ** -46  # of the largest coordinate: points closer than this are one


def flat_segments(segs: Column) -> Column:
    """A segment list as one array of numbers, four per segment."""
    return F.flatten(F.transform(segs, lambda s: F.array(s["x1"], s["y1"], s["x2"], s["y2"])))


def _geometry(polygons: list[list[np.ndarray]]) -> dict | None:
    if not polygons:
        return None
    parts = [[[{"x": x, "y": y} for x, y in ring.tolist()] for ring in polygon] for polygon in polygons]
    return {"kind": "POLYGON" if len(parts) == 1 else "MULTIPOLYGON", "parts": parts}


_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_SHAPE = pa.struct([("kind", pa.string()), ("parts", pa.list_(pa.list_(pa.list_(_POINT))))])


@F.arrow_udf(G.GEOMETRY)
def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array([_geometry(P.overlay([np.reshape(x, (-1, 4)), np.reshape(y, (-1, 4))], 2)) for x, y in pairs], _SHAPE)


def shared_area(a: Column, b: Column) -> Column:
    """The polygon or multipolygon that two areas share, from their flat segments with the area on the left; its kind is
    null where they only touch or do not meet."""
    return _shared.asNondeterministic()(a, b)


def _buffers(shapes: pa.Array, distance: float, error: float) -> pa.Array:
    out = [pa.array([], _SHAPE)]
    for shape in shapes:  # one at a time: as Python objects, a batch of shapes takes many times its size
        rings = [P.oriented_segments([[*member[:1], ring]])[len(member[0]) - 1:] if k else P.oriented_segments([[ring]])
                 for member in shape.as_py() for k, ring in enumerate(member)]
        rings = [r[(r[:, :2] != r[:, 2:]).any(axis=1)] for r in rings]
        out.append(pa.array([_geometry(P.overlay([P.buffer_outline([r for r in rings if len(r)], distance, error)]))], _SHAPE))
    return pa.concat_arrays(out)


def buffered(geom: Column, distance: float, error: float) -> Column:
    """All points within ``distance`` of a polygonal geometry; corners are drawn with straight lines that stray by at most ``error``."""
    @F.arrow_udf(G.GEOMETRY)
    def buffer(shapes: pa.Array) -> pa.Array:
        return _buffers(shapes, distance, error)

    return buffer.asNondeterministic()(geom["parts"])


def union_summary(shapes: DataFrame, key: str, id_: str) -> DataFrame:
    """Per ``key``: area, polygons and holes of the union of its shapes (``geom``); they may overlap or share parts of sides.

    Polygons that meet only at points count separately, and a hole is a gap that one polygon encloses alone. Shapes are
    united in the tiles of a grid, and the boundaries found there are traced across tiles; no task holds more than a tile
    or one ring.
    """
    work_dir(shapes.sparkSession)
    held = G.with_bbox(shapes, "geom").select(key, id_, *BOX, flat_segments(G.segments(G.oriented(F.col("geom")))).alias("flat")).checkpoint()
    size = choose_cell_size(held, per_side=1) * TILE
    far = held.agg(F.max(F.greatest(*(F.abs(c) for c in BOX)))).first()[0] or 1.0
    near = far * ROUNDING

    def boundary(rows: pd.DataFrame) -> pd.DataFrame:
        x, y = int(rows[CELL_X].iloc[0]), int(rows[CELL_Y].iloc[0])
        edges = P.union_edges([np.reshape(f, (-1, 4)) for f in rows["flat"]], (x * size, y * size, (x + 1) * size, (y + 1) * size), near)
        found = pd.DataFrame(edges, columns=["x1", "y1", "x2", "y2"])
        found.insert(0, key, rows[key].iloc[[0] * len(edges)].to_numpy())
        return found

    kind = shapes.schema[key].dataType.simpleString()
    edges = explode_box_cells(held, size).select(key, CELL_X, CELL_Y, "flat").groupBy(key, CELL_X, CELL_Y).applyInPandas(
        boundary, f"{key} {kind}, x1 double, y1 double, x2 double, y2 double")
    return rings_by_key(ring_summary(trace_rings(edges, [key]), [key]).where(F.abs("area") > near * near), [key])
