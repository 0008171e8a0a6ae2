"""Jobs at the edge of their input: shapes on and outside the grid, uneven line parts, late files, short lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.cells import grid_range
from tessera.plans import  shapes
from tessera.sources.delimited import read_delimited_points


def test_simplified_edges_with_parts_of_unequal_length(spark, tmp_path):
    wkt = "MULTILINESTRING((-74.0 40.7, -73.99 40.70001, -73.98 40.7, -73.97 40.75), (-73.9 40.6, -73.8 40.7))"
    spark.createDataFrame([(1, "Main", "local", wkt)], "edge_id long, street_name string, road_class string, wkt string").write.parquet(
        f"{tmp_path}/street_edges.parquet")
    assert [tuple(r) for r in shapes.edge_simplify(spark, str(tmp_path)).collect()] == [(1, 6, 5)]


def test_simplified_edges_of_the_whole_table(spark, sf001):
    rows = shapes.edge_simplify(spark, sf001).collect()
    assert rows and all(2 <= r.n_after <= r.n_before for r in rows)


def test_grid_range_stays_inside_the_grid(spark):
    ends = [(0.5, 2.5), (-3.0, -1.0), (4.0, 4.0), (5.0, 9.0)]
    found = spark.createDataFrame(ends, "a double, b double").select(grid_range(F.col("a"), F.col("b"), 4)).collect()
    assert [r[0] for r in found] == [[0, 1, 2], [0], [3], [3]]


def test_short_lines_are_kept(spark, tmp_path):
    (tmp_path / "points.csv").write_text("a,1.5,2.5\nshort\nb,,3\n")
    rows = read_delimited_points(spark, str(tmp_path / "points.csv"), ",", 1, 2).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(1.5, 2.5, "a"), (None, None, "short"), (None, 3.0, "b")], key=str)
