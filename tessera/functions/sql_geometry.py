"""Whole geometries in SQL: constructors, predicates, measures, transforms and aggregates as temporary functions.

Shapes are values of the library's geometry type. Every function gives null for null. The two
aggregates hold one group in one task; for very large groups, unite per part of the group first and then the results.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tessera.functions import polygons as P
from tessera.functions.geometry import GEOMETRY
from tessera.functions.kernels import hull_indices
from tessera.session import ship_package
from tessera.sources.wkb import decode_wkb

_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
SHAPE = pa.struct([("kind", pa.string()), ("parts", pa.list_(pa.list_(pa.list_(_POINT))))])
EARTH_RADIUS = 6378137.0
_AS_JSON = (r"\s+", " "), (r"(-?[\d.]+(?:E[-+]?\d+)?) (-?[\d.]+(?:E[-+]?\d+)?)", r"[\1,\2]"), (r"\(", "["), (r"\)", "]")


def _shape(kind: str, coordinates: list) -> dict | None:
    """A geometry from nested coordinates as in GeoJSON; null if they do not fit the kind."""
    try:
        point = lambda p: {"x": float(p[0]), "y": float(p[1])}
        lines = {"POINT": lambda c: [[[c]]], "MULTIPOINT": lambda c: [[[p]] for p in c], "LINESTRING": lambda c: [[c]],
                 "MULTILINESTRING": lambda c: [[x] for x in c], "POLYGON": lambda c: [c], "MULTIPOLYGON": lambda c: c}[kind](coordinates)
        parts = [[[point(p) for p in line] for line in member] for member in lines]
    except (KeyError, TypeError, ValueError, IndexError):
        return None
    least = 4 if kind.endswith("POLYGON") else 2 if kind.endswith("LINESTRING") else 1
    fits = parts and all(member and all(len(x) >= least and (least < 4 or x[0] == x[-1]) for x in member) for member in parts)
    return {"kind": kind, "parts": parts} if fits else None


def from_text(wkt: str) -> dict | None:
    kind, _, rest = wkt.upper().replace("(", " (", 1).strip().partition(" ")
    for pattern, into in _AS_JSON:
        rest = re.sub(pattern, into, rest.strip())
    try:
        found = json.loads(rest)
    except ValueError:
        return None
    return _shape(kind, found[0] if kind == "POINT" and found else found)


def from_geojson(text: str) -> dict | None:
    """The geometry of one Feature, or a bare geometry."""
    try:
        value = json.loads(text)
        value = value["geometry"] if value["type"] == "Feature" else value
        return _shape(value["type"].upper(), value["coordinates"])
    except (ValueError, KeyError, TypeError, AttributeError):
        return None


def from_wkb(text: str) -> dict | None:
    """An area from hexadecimal well-known binary."""
    try:
        return decode_wkb(bytes.fromhex(text))
    except ValueError:
        return None


def _polygons(found: list[list[np.ndarray]]) -> dict | None:
    parts = [[[{"x": x, "y": y} for x, y in ring.tolist()] for ring in polygon] for polygon in found]
    return {"kind": "POLYGON" if len(parts) == 1 else "MULTIPOLYGON", "parts": parts} if parts else None


def _area(g: dict) -> float:
    if not g["kind"].endswith("POLYGON"):
        return 0.0
    rings = ((k, np.array([(p["x"], p["y"]) for p in ring])) for member in g["parts"] for k, ring in enumerate(member))
    return float(sum(abs(P.ring_area(ring)) * (-1 if k else 1) for k, ring in rings))


def _vertices(g: dict) -> np.ndarray:
    return np.array([(p["x"], p["y"]) for m in g["parts"] for r in m for p in r])


def _hull(g: dict) -> dict | None:
    xy = _vertices(g)
    corners = xy[hull_indices(xy[:, 0], xy[:, 1])]
    return _shape("POLYGON", [[*corners.tolist(), corners[0].tolist()]]) if len(corners) > 2 else None


def _transform(g: dict, target: str) -> dict:
    """Longitude and latitude to the named system; only web Mercator is known."""
    if target.upper() != "EPSG:3857":
        raise ValueError(f"unsupported target system {target}")
    move = lambda p: {"x": math.radians(p["x"]) * EARTH_RADIUS, "y": math.log(math.tan(math.pi / 4 + math.radians(p["y"]) / 2)) * EARTH_RADIUS}
    return {"kind": g["kind"], "parts": [[[move(p) for p in r] for r in m] for m in g["parts"]]}


def _box(xy: np.ndarray) -> dict:
    (x0, y0), (x1, y1) = xy.min(axis=0).tolist(), xy.max(axis=0).tolist()
    return {"kind": "POLYGON", "parts": [[[{"x": x, "y": y} for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]]]}


def _cells(g: dict, size: float) -> list[str]:
    """Names of the grid cells that the box of a shape meets: the key by which SQL joins find neighbours."""
    low, high = np.floor(_vertices(g).min(axis=0) / size).astype(int), np.floor(_vertices(g).max(axis=0) / size).astype(int)
    return [f"{i}:{j}" for i in range(low[0], high[0] + 1) for j in range(low[1], high[1] + 1)]


FUNCTIONS: dict[str, tuple[Callable, object, pa.DataType]] = {
    "st_geom_from_text": (from_text, GEOMETRY, SHAPE),
    "st_geom_from_wkb": (from_wkb, GEOMETRY, SHAPE),
    "st_geom_from_geojson": (from_geojson, GEOMETRY, SHAPE),
    "st_area": (_area, "double", pa.float64()),
    "st_length": (lambda g: float(np.hypot(*(lambda s: s[:, 2:] - s[:, :2])(P.segments_of(g)).T).sum()), "double", pa.float64()),
    "st_is_simple": (P.rings_simple, "boolean", pa.bool_()),
    "st_convex_hull": (_hull, GEOMETRY, SHAPE),
    "st_transform": (_transform, GEOMETRY, SHAPE),
    "st_intersection": (lambda a, b: _polygons(P.overlay([P.segments_of(a), P.segments_of(b)], 2)), GEOMETRY, SHAPE),
    "st_union": (lambda a, b: _polygons(P.overlay([P.segments_of(a), P.segments_of(b)])), GEOMETRY, SHAPE),
    "st_intersects": (P.intersects, "boolean", pa.bool_()),
    "st_covers": (P.covers, "boolean", pa.bool_()),
    "st_cells": (_cells, "array<string>", pa.list_(pa.string())),
}
AGGREGATES: dict[str, Callable[[list[dict]], dict | None]] = {
    "st_union_agg": lambda shapes: _polygons(P.overlay([P.segments_of(g) for g in shapes])),
    "st_envelope_agg": lambda shapes: _box(np.concatenate([_vertices(g) for g in shapes])),
}


def _by_row(function: Callable, result: pa.DataType) -> Callable:
    def run(*columns: pa.Array) -> pa.Array:
        return pa.array([None if None in row else function(*row) for row in zip(*(c.to_pylist() for c in columns), strict=True)], result)

    one = lambda a: run(a)
    two = lambda a, b: run(a, b)
    chosen = two if function.__code__.co_argcount == 2 else one
    chosen.__annotations__ = dict.fromkeys([*chosen.__code__.co_varnames, "return"], pa.Array)
    return chosen


def _by_group(function: Callable) -> Callable:
    def run(shapes: pa.Array) -> pa.Scalar:
        held = [g for g in shapes.to_pylist() if g is not None]
        return pa.scalar(function(held) if held else None, SHAPE)

    run.__annotations__ = {"shapes": pa.Array, "return": pa.Scalar}
    return run


def register_geometry_functions(spark: SparkSession) -> list[str]:
    """Make all functions callable from this session's SQL; returns their names."""
    ship_package(spark)
    for name, (function, kind, result) in FUNCTIONS.items():
        spark.udf.register(name, F.arrow_udf(_by_row(function, result), kind))
    for name, function in AGGREGATES.items():
        spark.udf.register(name, F.arrow_udf(_by_group(function), GEOMETRY))
    return [*FUNCTIONS, *AGGREGATES]


def drop_geometry_functions(spark: SparkSession) -> None:
    """Remove them again."""
    for name in [*FUNCTIONS, *AGGREGATES]:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
