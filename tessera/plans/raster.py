"""Raster time-series jobs over daily land-surface temperature tiles: latest
delivery per tile and day, valued cells, value ranges, water masking, gap
filling, period roll-ups, window statistics, point series, mean frames and
time filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import raster as RS
from tessera.sources.tables import read_table
from tessera.session import checked_broadcast, fresh_dir, write_parquet


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.latest_deliveries(read_table(spark, data_dir, "raster_tiles"))


def raster_latest_tiles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Keep the latest valid delivery per (tile, day), written partitioned by day.

    Days are overwritten one partition at a time (dynamic overwrite), so a
    rerun that sees a late reprocessed granule replaces only that day's
    tiles.  Granules with a wrong array length go to ``out/invalid``."""
    base = out or fresh_dir(spark, "raster_latest")
    tiles = read_table(spark, data_dir, "raster_tiles")
    write_parquet(RS.invalid_granules(tiles), f"{base}/invalid")
    lt = RS.latest_deliveries(tiles)
    (lt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
     .parquet(f"{base}/tiles"))
    stored = spark.read.parquet(f"{base}/tiles")
    return stored.select(
        "tile_id", "day", "granule_id", "deliveries",
        F.size(F.filter("values", lambda v: v != F.col("fill"))).cast("int").alias("valid_cells"))


def raster_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    c = RS.explode_cells(latest(spark, data_dir))
    lon, lat = RS.cell_lonlat(F.col("h"), F.col("v"), F.col("row"), F.col("col"), F.col("resolution"))
    return c.select("tile_id", "day", "row", "col", lon.alias("lon"), lat.alias("lat"), F.col("value").cast("int"))


def raster_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and non-fill count per tile and overall, from per-row array stats."""
    t = latest(spark, data_dir).select("tile_id", F.filter("values", lambda v: v != F.col("fill")).alias("ok"))
    t = t.select("tile_id", F.array_min("ok").alias("mn"), F.array_max("ok").alias("mx"), F.size("ok").alias("n"))
    return t.rollup("tile_id").agg(F.min("mn").alias("min_value"), F.max("mx").alias("max_value"),
                                   F.sum("n").cast("long").alias("cells"))


def masked_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest tiles with water cells set to fill; ``water`` is null without a mask."""
    lt = latest(spark, data_dir)
    res_rows = lt.select("resolution").distinct().collect()
    masks = read_table(spark, data_dir, "water_masks")
    out = None
    for (res,) in res_rows:
        cm = checked_broadcast(RS.coarsen_mask(masks, int(res)))
        part = lt.filter(F.col("resolution") == res).join(cm, "tile_id", "left")
        out = part if out is None else out.unionByName(part)
    masked = F.when(F.col("water").isNull(), F.col("values")).otherwise(
        F.zip_with("values", "water", lambda v, w: F.when(w, F.col("fill")).otherwise(v)))
    return out.withColumn("values", masked)


def raster_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    m = masked_tiles(spark, data_dir)
    return m.select(
        "tile_id", "day",
        F.coalesce(F.size(F.filter("water", lambda w: w)), F.lit(0)).cast("int").alias("water_cells"),
        F.size(F.filter("values", lambda v: v != F.col("fill"))).cast("int").alias("valid_cells"))


def raster_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled values of the land gaps of every masked tile: tile_id, day, row, col, value."""
    m = masked_tiles(spark, data_dir)
    c = RS.explode_cells(m.withColumn("water", F.coalesce("water", F.array_repeat(F.lit(False), F.size("values")))),
                         keep_fill=True)
    c = c.withColumn("land", ~F.element_at("water", F.col("pos") + 1)).withColumn(
        "value", F.when(F.col("value") != F.col("fill"), F.col("value")))
    f = RS.fill_gaps(c.select("tile_id", "day", "row", "col", "value", "land"), ["tile_id", "day"])
    return f.filter(F.col("value").isNull() & F.col("land") & F.col("filled").isNotNull()).select(
        "tile_id", "day", "row", "col", F.col("filled").alias("value"))


def raster_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """min, max, sum and count per tile quarter (and whole tile, q = -1) by day,
    month and year.  Cells are aggregated once per (tile, day, quarter); months,
    years and whole tiles are rolled up from that small table."""
    c = RS.explode_cells(latest(spark, data_dir))
    half = (F.col("resolution") / 2).cast("int")
    c = c.withColumn("q", 2 * (F.col("row") / half).cast("int") + (F.col("col") / half).cast("int"))
    daily = c.groupBy("tile_id", "day", "q").agg(
        F.min("value").alias("mn"), F.max("value").alias("mx"), F.sum("value").alias("s"), F.count(F.lit(1)).alias("n"))
    daily = daily.unionByName(daily.groupBy("tile_id", "day").agg(
        F.lit(-1).alias("q"), F.min("mn").alias("mn"), F.max("mx").alias("mx"), F.sum("s").alias("s"), F.sum("n").alias("n")))
    periods = F.array(
        F.struct(F.lit("day").alias("k"), F.col("day").alias("p")),
        F.struct(F.lit("month").alias("k"), F.trunc("day", "month").alias("p")),
        F.struct(F.lit("year").alias("k"), F.trunc("day", "year").alias("p")),
    )
    x = daily.select("*", F.explode(periods).alias("per"))
    return x.groupBy("tile_id", F.col("per.k").alias("period_kind"), F.col("per.p").alias("period_start"), "q").agg(
        F.min("mn").cast("int").alias("min_value"), F.max("mx").cast("int").alias("max_value"),
        F.sum("s").cast("long").alias("sum_value"), F.sum("n").cast("long").alias("cells"))


def raster_window_stats(spark: SparkSession, data_dir: str, rows=(125, 160), cols=(365, 410),
                        days=("2024-02-01", "2024-06-30"), res_hint: int = 30) -> DataFrame:
    """Statistics over a tile-space window and a closed day range.  Tiles and days
    are pruned on plain columns before any cell is exploded."""
    r0, r1 = rows
    c0, c1 = cols
    t = latest(spark, data_dir).filter(F.col("day").between(F.lit(days[0]).cast("date"), F.lit(days[1]).cast("date")))
    res = F.col("resolution")
    t = t.filter((F.col("v") * res <= r1) & ((F.col("v") + 1) * res - 1 >= r0)
                 & (F.col("h") * res <= c1) & ((F.col("h") + 1) * res - 1 >= c0))
    c = RS.explode_cells(t)
    gr = F.col("v") * res + F.col("row")
    gc = F.col("h") * res + F.col("col")
    c = c.filter(gr.between(r0, r1) & gc.between(c0, c1))
    return c.agg(F.min("value").cast("int").alias("min_value"), F.max("value").cast("int").alias("max_value"),
                 F.sum("value").cast("long").alias("sum_value"), F.count(F.lit(1)).alias("cells"))


def raster_point_series(spark: SparkSession, data_dir: str, cells=((15, 15), (0, 29))) -> DataFrame:
    t = latest(spark, data_dir)
    out = None
    for r, c in cells:
        v = F.when((F.lit(r) < F.col("resolution")) & (F.lit(c) < F.col("resolution")),
                   F.element_at("values", (F.lit(r) * F.col("resolution") + F.lit(c) + 1).cast("int")))
        part = t.select("tile_id", F.lit(r).alias("row"), F.lit(c).alias("col"), "day", v.alias("value"), "fill")
        part = part.filter(F.col("value").isNotNull() & (F.col("value") != F.col("fill"))).drop("fill")
        out = part if out is None else out.unionByName(part)
    return out


def raster_mean_frames(spark: SparkSession, data_dir: str, frame_days: int = 7) -> DataFrame:
    """Mean non-fill value per cell over frames of ``frame_days`` consecutive dates of each tile."""
    t = latest(spark, data_dir)
    t = t.withColumn("frame", ((F.dense_rank().over(Window.partitionBy("tile_id").orderBy("day")) - 1) / frame_days).cast("int"))
    starts = t.groupBy("tile_id", "frame").agg(F.min("day").alias("frame_start"))
    c = RS.explode_cells(t)
    m = c.groupBy("tile_id", "frame", "row", "col").agg(F.avg("value").alias("mean_value"),
                                                       F.count(F.lit(1)).cast("int").alias("n_values"))
    return m.join(starts, ["tile_id", "frame"]).select("tile_id", "frame", "row", "col", "frame_start", "mean_value",
                                                      "n_values")


def raster_time_filter(spark: SparkSession, data_dir: str, start: str = "2024-03-10", end: str = "2024-05-20") -> DataFrame:
    """Granules whose calendar month overlaps the closed range, flagged by day
    containment and by whole-month containment."""
    s = dt.date.fromisoformat(start)
    e = dt.date.fromisoformat(end)
    t = read_table(spark, data_dir, "raster_tiles")
    ms = F.trunc("day", "month")
    me = F.last_day("day")
    lo, hi = F.lit(s), F.lit(e)
    overlap = (ms <= hi) & (me >= lo)
    return t.filter(overlap).select("granule_id", "tile_id", "day", F.col("day").between(lo, hi).alias("in_range"),
                                    ((ms >= lo) & (me <= hi)).alias("month_inside"))


# Reference SQL (DuckDB, tables as views by name) for the jobs with a closed form.
MONTH_OVERLAP_SQL = """
SELECT granule_id, tile_id, day, day BETWEEN DATE '2024-03-10' AND DATE '2024-05-20' AS in_range,
       date_trunc('month', day) >= DATE '2024-03-10' AND last_day(day) <= DATE '2024-05-20' AS month_inside
FROM raster_tiles
WHERE date_trunc('month', day) <= DATE '2024-05-20' AND last_day(day) >= DATE '2024-03-10'
"""

LATEST_TILE_RANGES_SQL = """
WITH v AS (SELECT * FROM raster_tiles WHERE len("values") = resolution * resolution),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY tile_id, day ORDER BY ingested_at DESC, granule_id DESC) = 1),
s AS (SELECT tile_id, list_filter("values", lambda x: x <> fill) AS ok FROM l)
SELECT tile_id, CAST(min(list_min(ok)) AS INTEGER) AS min_value, CAST(max(list_max(ok)) AS INTEGER) AS max_value,
       sum(len(ok))::BIGINT AS cells
FROM s GROUP BY ROLLUP (tile_id)
"""

LATEST_DELIVERIES_SQL = """
WITH d AS (SELECT tile_id, day, count(*)::INTEGER AS deliveries FROM raster_tiles GROUP BY ALL),
l AS (SELECT * FROM raster_tiles WHERE len("values") = resolution * resolution
      QUALIFY row_number() OVER (PARTITION BY tile_id, day ORDER BY ingested_at DESC, granule_id DESC) = 1)
SELECT l.tile_id, l.day, l.granule_id, d.deliveries,
       len(list_filter(l."values", lambda x: x <> l.fill))::INTEGER AS valid_cells
FROM l JOIN d USING (tile_id, day)
"""

POINT_SERIES_SQL = """
WITH l AS (SELECT * FROM raster_tiles WHERE len("values") = resolution * resolution
           QUALIFY row_number() OVER (PARTITION BY tile_id, day ORDER BY ingested_at DESC, granule_id DESC) = 1),
c AS (SELECT * FROM (VALUES (15, 15), (0, 29)) t(r, c))
SELECT tile_id, CAST(c.r AS INTEGER) AS row, CAST(c.c AS INTEGER) AS col, day, "values"[c.r * resolution + c.c + 1] AS value
FROM l, c
WHERE c.r < resolution AND c.c < resolution AND "values"[c.r * resolution + c.c + 1] <> fill
"""

WINDOW_STATS_SQL = """
WITH l AS (SELECT * FROM raster_tiles WHERE len("values") = resolution * resolution
           QUALIFY row_number() OVER (PARTITION BY tile_id, day ORDER BY ingested_at DESC, granule_id DESC) = 1),
c AS (SELECT v * resolution + (i - 1) // resolution AS grow, h * resolution + (i - 1) % resolution AS gcol,
             "values"[i] AS value, fill
      FROM l, range(1, 1 + resolution * resolution) t(i)
      WHERE day BETWEEN DATE '2024-02-01' AND DATE '2024-06-30')
SELECT CAST(min(value) AS INTEGER) AS min_value, CAST(max(value) AS INTEGER) AS max_value,
       sum(value)::BIGINT AS sum_value, count(value) AS cells
FROM c WHERE value <> fill AND grow BETWEEN 125 AND 160 AND gcol BETWEEN 365 AND 410
"""
