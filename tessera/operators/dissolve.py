"""Dissolving polygons without a geometry library, as Spark jobs.

1. Rings are oriented (shells counter-clockwise, holes clockwise), so every
   directed edge has the area on its left.
2. Edges shared by two polygons appear once in each direction and cancel in
   a ``groupBy`` on the undirected edge; what is left is the boundary of the
   union (an enclave's shell cancels the hole it fills).
3. At each boundary vertex the outgoing edge of every incoming edge is the
   first one clockwise from the way back; rings touching at a single point
   are thereby traced apart.
4. Rings are labelled by pointer jumping (each round doubles the stride, so
   about log2(edges) self-joins), split where they touch themselves, then summed:
   a ring's signed area says whether it is an outer ring (a piece) or a hole.

No group is larger than one ring.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions.polygons import ring_area, simple_rings
from tessera.session import work_dir


def _pt(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def boundary_edges(shapes: DataFrame, keys: list[str], geom: str = "geom") -> DataFrame:
    """Directed edges of the union boundary per ``keys``: (keys..., x1, y1, x2, y2)."""
    s = shapes.select(*keys, F.explode(G.segments(G.oriented(F.col(geom)))).alias("s")).select(
        *keys, "s.x1", "s.y1", "s.x2", "s.y2")
    a = _pt(F.col("x1"), F.col("y1"))
    b = _pt(F.col("x2"), F.col("y2"))
    fwd = a < b
    s = s.withColumn("p", F.least(a, b)).withColumn("q", F.greatest(a, b)).withColumn("d", F.when(fwd, 1).otherwise(-1))
    net = s.groupBy(*keys, "p", "q").agg(F.sum("d").alias("net"))
    net = net.filter(F.col("net") != 0)
    return net.select(
        *keys,
        F.when(F.col("net") > 0, F.col("p.x")).otherwise(F.col("q.x")).alias("x1"),
        F.when(F.col("net") > 0, F.col("p.y")).otherwise(F.col("q.y")).alias("y1"),
        F.when(F.col("net") > 0, F.col("q.x")).otherwise(F.col("p.x")).alias("x2"),
        F.when(F.col("net") > 0, F.col("q.y")).otherwise(F.col("p.y")).alias("y2"),
    )


def trace_rings(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Ring label of every boundary edge: (keys..., id, ring, x1, y1, x2, y2)."""
    spark = edges.sparkSession
    work_dir(spark)
    e = edges.withColumn("id", F.xxhash64(*keys, "x1", "y1", "x2", "y2") if keys else F.xxhash64("x1", "y1", "x2", "y2"))
    e = e.checkpoint()
    inc = e.select(*keys, F.col("id").alias("in_id"), F.col("x2").alias("vx"), F.col("y2").alias("vy"),
                   F.atan2(F.col("y1") - F.col("y2"), F.col("x1") - F.col("x2")).alias("back"))
    out = e.select(*keys, F.col("id").alias("out_id"), F.col("x1").alias("vx"), F.col("y1").alias("vy"),
                   F.atan2(F.col("y2") - F.col("y1"), F.col("x2") - F.col("x1")).alias("fwd"))
    two_pi = 2 * math.pi
    turn = F.pmod(F.col("back") - F.col("fwd"), F.lit(two_pi))
    turn = F.when(turn <= 0, F.lit(two_pi)).otherwise(turn)
    cand = inc.join(out, [*keys, "vx", "vy"]).withColumn("turn", turn)
    w = Window.partitionBy(*keys, "in_id").orderBy("turn", "out_id")
    nxt = cand.withColumn("r", F.row_number().over(w)).filter(F.col("r") == 1).select(
        F.col("in_id").alias("id"), F.col("out_id").alias("jump"))
    p = nxt.withColumn("lab", F.least("id", "jump")).checkpoint()
    total = e.count()
    for _ in range(max(1, math.ceil(math.log2(max(total, 2)))) + 1):
        q = p.select(F.col("id").alias("jump"), F.col("jump").alias("jump2"), F.col("lab").alias("lab2"))
        p = p.join(q, "jump").select("id", F.col("jump2").alias("jump"), F.least("lab", "lab2").alias("lab")).checkpoint()
    return e.join(p.select("id", F.col("lab").alias("ring")), "id")


def ring_summary(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Signed area of every simple ring. A traced ring that touches itself, as where a hole meets the outline at
    a single vertex, is split there; one task holds one traced ring at a time."""
    def split(rows: pd.DataFrame) -> pd.DataFrame:
        areas = [ring_area(ring) for rings in simple_rings(rows[["x1", "y1", "x2", "y2"]].to_numpy()) for ring in rings]
        return pd.concat([rows[keys].iloc[[0] * len(areas)].reset_index(drop=True), pd.DataFrame({"area": areas})], axis=1)

    fields = [f"`{k}` {edges.schema[k].dataType.simpleString()}" for k in keys]
    return edges.groupBy(*keys, "ring").applyInPandas(split, ", ".join([*fields, "area double"]))


def rings_by_key(rings: DataFrame, keys: list[str]) -> DataFrame:
    """Area, outer rings and holes per ``keys`` from signed ring areas."""
    return rings.groupBy(*keys).agg(
        F.sum("area").alias("area"), F.count(F.when(F.col("area") > 0, 1)).cast("int").alias("n_polygons"),
        F.count(F.when(F.col("area") < 0, 1)).cast("int").alias("n_holes"))


def dissolve_summary(shapes: DataFrame, keys: list[str], geom: str = "geom") -> DataFrame:
    """Per ``keys``: area of the union, number of pieces (outer rings) and holes."""
    b = boundary_edges(shapes, keys, geom)
    if b.isEmpty():
        cols = [*(F.lit(None).alias(k) for k in keys), F.lit(None).cast("double").alias("area"),
                F.lit(None).cast("int").alias("n_polygons"), F.lit(None).cast("int").alias("n_holes")]
        return shapes.sparkSession.range(1).select(*cols) if not keys else shapes.select(*keys).limit(0).select(*cols)
    return rings_by_key(ring_summary(trace_rings(b, keys), keys), keys)
