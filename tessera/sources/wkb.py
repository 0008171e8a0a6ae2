"""Well-known binary (hex or raw) decoding into the geometry struct.

Decoding walks variable-length records, so it runs as a vectorised pandas UDF
on executors (Arrow batches in and out); everything after decoding is Spark
expressions.  Each geometry states its own byte order.
"""

from __future__ import annotations

import binascii
import struct

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.geometry import GEOMETRY

_KINDS = {1: "POINT", 2: "LINESTRING", 3: "POLYGON", 4: "MULTIPOINT", 5: "MULTILINESTRING", 6: "MULTIPOLYGON"}


class _Reader:
    __slots__ = ("buf", "pos")

    def __init__(self, buf: bytes):
        self.buf = buf
        self.pos = 0

    def take(self, fmt: str):
        size = struct.calcsize(fmt)
        if self.pos + size > len(self.buf):
            raise ValueError("truncated")
        out = struct.unpack_from(fmt, self.buf, self.pos)
        self.pos += size
        return out


def _points(rd: _Reader, order: str, n: int) -> list[dict]:
    if n < 0 or rd.pos + 16 * n > len(rd.buf):
        raise ValueError("truncated")
    vals = struct.unpack_from(f"{order}{2 * n}d", rd.buf, rd.pos)
    rd.pos += 16 * n
    return [{"x": vals[2 * i], "y": vals[2 * i + 1]} for i in range(n)]


def _geometry(rd: _Reader) -> tuple[int, list]:
    (bo,) = rd.take("B")
    if bo not in (0, 1):
        raise ValueError("byte order")
    order = "<" if bo == 1 else ">"
    (code,) = rd.take(order + "I")
    if code == 1:
        return 1, [[_points(rd, order, 1)]]
    if code == 2:
        (n,) = rd.take(order + "I")
        return 2, [[_points(rd, order, n)]]
    if code == 3:
        (nr,) = rd.take(order + "I")
        rings = []
        for _ in range(nr):
            (n,) = rd.take(order + "I")
            rings.append(_points(rd, order, n))
        return 3, [rings]
    if code in (4, 5, 6):
        (nm,) = rd.take(order + "I")
        members = []
        for _ in range(nm):
            sub, parts = _geometry(rd)
            if sub != code - 3:
                raise ValueError("member type")
            members.extend(parts)
        return code, members
    raise ValueError("unsupported type")


def decode_wkb(data: bytes, kinds: tuple[str, ...] = ("POLYGON", "MULTIPOLYGON")) -> dict | None:
    """Decode one WKB value; None unless it is exactly one complete geometry of ``kinds``
    with finite coordinates and, for polygons, closed rings of at least four vertices."""
    try:
        rd = _Reader(data)
        code, parts = _geometry(rd)
    except (ValueError, struct.error):
        return None
    if rd.pos != len(data):
        return None
    kind = _KINDS[code]
    if kind not in kinds:
        return None
    for member in parts:
        for ring in member:
            for p in ring:
                if p["x"] != p["x"] or p["y"] != p["y"]:
                    return None
            if kind in ("POLYGON", "MULTIPOLYGON"):
                if len(ring) < 4 or ring[0] != ring[-1]:
                    return None
    if kind in ("POLYGON", "MULTIPOLYGON") and any(len(m) == 0 for m in parts):
        return None
    return {"kind": kind, "parts": parts}


def _hex_bytes(s) -> bytes | None:
    if s is None or not isinstance(s, str):
        return None
    try:
        return binascii.unhexlify(s.strip())
    except (binascii.Error, ValueError):
        return None


@F.pandas_udf(GEOMETRY)
def _decode_hex_polygonal(col: pd.Series) -> pd.DataFrame:
    out = [decode_wkb(b) if b is not None else None for b in (_hex_bytes(s) for s in col)]
    return pd.DataFrame({
        "kind": [o["kind"] if o else None for o in out],
        "parts": [o["parts"] if o else None for o in out],
    })


_DECODE_ONCE = _decode_hex_polygonal.asNondeterministic()


def from_hex_wkb(col: Column) -> Column:
    """Geometry (POLYGON or MULTIPOLYGON) from hex WKB text; null when undecodable.

    The decoder is marked non-deterministic so Catalyst keeps it in one place
    instead of copying it into every filter pushed below it (one decode per row)."""
    g = _DECODE_ONCE(col)
    return F.when(g["kind"].isNotNull(), g)


def _wkb_point_bytes(order: str, x: float, y: float) -> bytes:
    return struct.pack(order + "dd", x, y)


def encode_wkb(geom: dict) -> bytes:
    """Little-endian WKB of a geometry dict (``kind``, ``parts``)."""
    kind = geom["kind"]
    code = {v: k for k, v in _KINDS.items()}[kind]
    out = bytearray(struct.pack("<BI", 1, code))
    parts = geom["parts"]

    def rings_bytes(rings):
        b = bytearray(struct.pack("<I", len(rings)))
        for r in rings:
            b += struct.pack("<I", len(r))
            for p in r:
                b += _wkb_point_bytes("<", p["x"], p["y"])
        return b

    if kind == "POINT":
        p = parts[0][0][0]
        out += _wkb_point_bytes("<", p["x"], p["y"])
    elif kind == "LINESTRING":
        r = parts[0][0]
        out += struct.pack("<I", len(r))
        for p in r:
            out += _wkb_point_bytes("<", p["x"], p["y"])
    elif kind == "POLYGON":
        out += rings_bytes(parts[0])
    else:
        out += struct.pack("<I", len(parts))
        sub = {"MULTIPOINT": "POINT", "MULTILINESTRING": "LINESTRING", "MULTIPOLYGON": "POLYGON"}[kind]
        for m in parts:
            out += encode_wkb({"kind": sub, "parts": [m]})
    return bytes(out)
