"""Raster time series as tables.

A tile row holds a square ``values`` array (row-major, north row first) for
one (tile, day).  Per-tile statistics use array functions on the row (no
explode); per-cell work explodes cells with their position; neighbourhood
work uses windows partitioned by one tile row or column, so every window
partition is bounded by the tile resolution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_deliveries(tiles: DataFrame) -> DataFrame:
    """Per (tile_id, day): the valid granule with the greatest ingested_at (then
    granule_id), the number of granules delivered, and its fields.

    A granule is valid when its array holds resolution^2 entries.  The choice
    is a grouped max over a struct (partially aggregated on the map side), not
    a sort."""
    valid = F.size("values") == F.col("resolution") * F.col("resolution")
    best = F.max(F.when(valid, F.struct("ingested_at", "granule_id", "h", "v", "resolution", "fill", "values")))
    g = tiles.groupBy("tile_id", "day").agg(F.count(F.lit(1)).alias("deliveries"), best.alias("b"))
    return g.filter(F.col("b").isNotNull()).select(
        "tile_id", "day", F.col("deliveries").cast("int"), F.col("b.granule_id").alias("granule_id"),
        F.col("b.ingested_at").alias("ingested_at"), F.col("b.h").alias("h"), F.col("b.v").alias("v"),
        F.col("b.resolution").alias("resolution"), F.col("b.fill").alias("fill"), F.col("b.values").alias("values"))


def invalid_granules(tiles: DataFrame) -> DataFrame:
    return tiles.filter(F.size("values") != F.col("resolution") * F.col("resolution")).select(
        "granule_id", "tile_id", "day", "resolution", F.size("values").alias("n_values"))


def explode_cells(tiles: DataFrame, keep_fill: bool = False) -> DataFrame:
    """One row per cell: ``row``, ``col`` and ``value`` (fill cells dropped unless asked)."""
    c = tiles.select("*", F.posexplode("values").alias("pos", "value")).drop("values")
    c = c.withColumn("row", (F.col("pos") / F.col("resolution")).cast("int")).withColumn(
        "col", (F.col("pos") % F.col("resolution")).cast("int"))
    return c if keep_fill else c.filter(F.col("value") != F.col("fill"))


def cell_lonlat(h: Column, v: Column, row: Column, col: Column, res: Column) -> tuple[Column, Column]:
    """Sinusoidal tile grid: lat = 90 - 10v - 10 row/res; lon = (10h - 180 + 10 col/res) / cos(lat)."""
    lat = F.lit(90.0) - v * 10.0 - F.lit(10.0) * row / res
    lon = (h * 10.0 - F.lit(180.0) + F.lit(10.0) * col / res) / F.cos(F.radians(lat))
    return lon, lat


def coarsen_mask(masks: DataFrame, tile_res: int) -> DataFrame:
    """Water flag per tile cell from a finer mask: water when the land flags of
    its s x s block number fewer than s*s // 2 (s = mask resolution / tile resolution)."""
    def cell_water(idx: Column) -> Column:
        s = (F.col("resolution") / F.lit(tile_res)).cast("int")
        r = (idx / F.lit(tile_res)).cast("int")
        c = idx % F.lit(tile_res)
        offs = F.sequence(F.lit(0), s * s - 1)
        land = F.aggregate(
            offs, F.lit(0),
            lambda acc, o: acc + F.when(
                ~F.element_at(F.col("is_water"), ((r * s + (o / s).cast("int")) * F.col("resolution") + c * s + o % s + 1).cast("int")),
                1).otherwise(0),
        )
        return land < (s * s / 2).cast("int")

    return masks.select("tile_id", F.transform(F.sequence(F.lit(0), F.lit(tile_res * tile_res - 1)), cell_water).alias("water"))


def fill_gaps(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Fill gap cells (``value`` null, ``land`` true) from the nearest valid cells
    left/right in the tile row and up/down in the tile column.

    Each axis interpolates linearly between its two neighbours (or copies the
    only one); the two estimates are blended by inverse distance, all in
    integer arithmetic.  Windows are partitioned by tile row or tile column."""
    row_w = Window.partitionBy(*keys, "row").orderBy("col")
    col_w = Window.partitionBy(*keys, "col").orderBy("row")
    ok = F.col("value").isNotNull()
    c = cells.withColumn("_vc", F.when(ok, F.col("col"))).withColumn("_vr", F.when(ok, F.col("row")))
    before = Window.unboundedPreceding
    after = Window.unboundedFollowing
    c = (
        c.withColumn("lv", F.last("value", True).over(row_w.rowsBetween(before, -1)))
        .withColumn("lc", F.last("_vc", True).over(row_w.rowsBetween(before, -1)))
        .withColumn("rv", F.first("value", True).over(row_w.rowsBetween(1, after)))
        .withColumn("rc", F.first("_vc", True).over(row_w.rowsBetween(1, after)))
        .withColumn("uv", F.last("value", True).over(col_w.rowsBetween(before, -1)))
        .withColumn("ur", F.last("_vr", True).over(col_w.rowsBetween(before, -1)))
        .withColumn("dv", F.first("value", True).over(col_w.rowsBetween(1, after)))
        .withColumn("dr", F.first("_vr", True).over(col_w.rowsBetween(1, after)))
    )

    def interp(a, ai, b, bi, i):
        both = a.isNotNull() & b.isNotNull()
        lin = a + F.floor((b - a) * (i - ai) / (bi - ai)).cast("long")
        return F.when(both, lin).when(a.isNotNull(), a).when(b.isNotNull(), b)

    def dist(ai, bi, i):
        return F.least(F.coalesce(i - ai, F.lit(1 << 30)), F.coalesce(bi - i, F.lit(1 << 30)))

    hv = interp(F.col("lv"), F.col("lc"), F.col("rv"), F.col("rc"), F.col("col"))
    vv = interp(F.col("uv"), F.col("ur"), F.col("dv"), F.col("dr"), F.col("row"))
    dh = dist(F.col("lc"), F.col("rc"), F.col("col"))
    dv = dist(F.col("ur"), F.col("dr"), F.col("row"))
    blend = F.when(hv.isNotNull() & vv.isNotNull(), F.floor((hv * dv + vv * dh) / (dh + dv)).cast("long")) \
        .when(hv.isNotNull(), hv).when(vv.isNotNull(), vv)
    filled = F.when(ok, F.col("value")).when(F.col("land"), blend)
    return c.withColumn("filled", filled.cast("int")).select(*keys, "row", "col", "value", "land", "filled")


def swath_to_points(swaths: DataFrame, *, lon: str = "lons", lat: str = "lats", variables: list[str],
                    offset: int = 0, stride: int = 1, keys: list[str] | None = None) -> DataFrame:
    """One point per sampled entry of explicit longitude / latitude arrays:
    entries offset, offset + stride, ...; each variable array is sampled at the
    same index."""
    keys = keys or []
    arrays = [F.col(lon).alias("lon"), F.col(lat).alias("lat")] + [F.col(v).alias(v) for v in variables]
    z = swaths.select(*keys, F.posexplode(F.arrays_zip(*arrays)).alias("idx", "e"))
    z = z.filter((F.col("idx") >= offset) & (((F.col("idx") - offset) % stride) == 0))
    return z.select(*keys, "idx", F.col("e.lon").alias("lon"), F.col("e.lat").alias("lat"),
                    *[F.col(f"e.{v}").alias(v) for v in variables])
