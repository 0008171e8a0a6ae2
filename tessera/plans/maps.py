"""Map jobs: pickup pixels, the multilevel heat pyramid, blur, bands, colour
ramp, kernel density, street line drawings, the zone choropleth, layer
overlay and PNG / SVG tiles.

The image covers the benchmark window, 1000 by 800 pixels, py counting up
from the bottom.  The big input (pickups) is reduced to per-pixel counts in
its first aggregate; every later step works on pixel tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.operators import raster_image as R
from tessera.operators.cells import grid_range, row_spans
from tessera.plans import inputs as I
from tessera.plans.benchmark import zone_pickup_counts
from tessera.session import checked_broadcast, fresh_dir, write_parquet

# Image over the benchmark window: origin (lon, lat), span (degrees), size (pixels).
X0, Y0, SPAN_X, SPAN_Y = -74.25, 40.5, 0.55, 0.4
WIDTH, HEIGHT = 1000, 800
# Square pyramid extent: lower-left corner and side (degrees), levels, tile side.
PYR_X0, PYR_Y0, PYR_SIDE = -74.25, 40.5, 0.55
PYR_LEVELS = 6
TILE = 256


def _in_image(x: str, y: str):
    return F.col(x).between(X0, X0 + SPAN_X) & F.col(y).between(Y0, Y0 + SPAN_Y)


def pickup_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    p = I.pickups(spark, data_dir).select("pickup_lon", "pickup_lat").filter(_in_image("pickup_lon", "pickup_lat"))
    p = p.select(R.pixel_of(F.col("pickup_lon"), X0, SPAN_X, WIDTH).alias("px"),
                 R.pixel_of(F.col("pickup_lat"), Y0, SPAN_Y, HEIGHT).alias("py"))
    return p.groupBy("px", "py").agg(F.count(F.lit(1)).alias("count"))


def pickup_heat_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per pixel of 256-pixel tiles at six zoom levels.

    Points are counted once at the finest level; coarser levels are integer
    divisions of the finest pixel (scaling by powers of two is exact), so the
    big table is aggregated once and the other levels come from its result."""
    top = PYR_LEVELS - 1
    wmax = TILE * 2 ** top
    p = I.pickups(spark, data_dir).select("pickup_lon", "pickup_lat").filter(
        F.col("pickup_lon").between(PYR_X0, PYR_X0 + PYR_SIDE) & F.col("pickup_lat").between(PYR_Y0, PYR_Y0 + PYR_SIDE)
    )
    col = F.least(F.floor((F.col("pickup_lon") - F.lit(PYR_X0)) / F.lit(PYR_SIDE) * F.lit(wmax)), F.lit(wmax - 1))
    row = F.least(F.floor((F.lit(PYR_Y0) + F.lit(PYR_SIDE) - F.col("pickup_lat")) / F.lit(PYR_SIDE) * F.lit(wmax)),
                  F.lit(wmax - 1))
    fine = p.select(col.alias("c"), row.alias("r")).groupBy("c", "r").agg(F.count(F.lit(1)).alias("n"))
    lv = fine.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(top))))
    shift = F.pow(F.lit(2), F.lit(top) - F.col("level")).cast("long")
    lv = lv.select("level", F.floor(F.col("c") / shift).alias("c"), F.floor(F.col("r") / shift).alias("r"), "n")
    return lv.groupBy("level", "c", "r").agg(F.sum("n").alias("count")).select(
        F.col("level").cast("int"), F.floor(F.col("c") / TILE).cast("int").alias("tile_x"),
        F.floor(F.col("r") / TILE).cast("int").alias("tile_y"), (F.col("c") % TILE).cast("int").alias("px"),
        (F.col("r") % TILE).cast("int").alias("py"), F.col("count").cast("long"),
    )


def pickup_blur(spark: SparkSession, data_dir: str, radius: int = 1, sigma: float = 0.5) -> DataFrame:
    k = R.kernel_table(spark, R.gaussian_kernel(radius, sigma))
    b = R.convolve(pickup_pixels(spark, data_dir), k, WIDTH, HEIGHT, value="count")
    return b.filter(F.col("value") > 0)


def pickup_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blurred counts in eight bands: band = min(7, floor(8 value / max))."""
    b = pickup_blur(spark, data_dir)
    m = b.agg(F.max("value")).first()[0]
    if m is None:
        return b.withColumn("band", F.lit(None).cast("int"))
    return b.withColumn("band", F.least(F.lit(7), F.floor(F.lit(8.0) * F.col("value") / F.lit(m))).cast("int"))


def pickup_colorize(spark: SparkSession, data_dir: str, lo: float = 1, hi: float = 500) -> DataFrame:
    p = pickup_pixels(spark, data_dir).filter(F.col("count") > 0)
    return p.select("px", "py", R.clamp_scale(F.col("count").cast("double"), lo, hi).alias("level"))


def pickup_kernel_density(spark: SparkSession, data_dir: str, radius: int = 5, kernel: str = "flat") -> DataFrame:
    """Density of pickups: a flat disc (integer sums) or an unnormalised Gaussian
    (sigma 8) around every point, over offsets [-radius, radius)."""
    weights = R.disc_kernel(radius) if kernel == "flat" else R.gaussian_disc_kernel(radius)
    d = R.convolve(pickup_pixels(spark, data_dir), R.kernel_table(spark, weights), WIDTH, HEIGHT, value="count")
    if kernel == "flat":
        return d.select("px", "py", F.col("value").cast("long").alias("value")).filter(F.col("value") > 0)
    return d.filter(F.col("value") > 0)


def edge_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels drawn by every segment (both ends inside the image) of distinct edges."""
    e = I.edge_shapes(spark, data_dir).select(F.explode("segs").alias("s"))
    inside = (F.col("s.x1").between(X0, X0 + SPAN_X) & F.col("s.y1").between(Y0, Y0 + SPAN_Y)
              & F.col("s.x2").between(X0, X0 + SPAN_X) & F.col("s.y2").between(Y0, Y0 + SPAN_Y))
    e = e.filter(inside).select(
        R.pixel_of(F.col("s.x1"), X0, SPAN_X, WIDTH).alias("a"), R.pixel_of(F.col("s.y1"), Y0, SPAN_Y, HEIGHT).alias("b"),
        R.pixel_of(F.col("s.x2"), X0, SPAN_X, WIDTH).alias("c"), R.pixel_of(F.col("s.y2"), Y0, SPAN_Y, HEIGHT).alias("d"),
    )
    px = e.select(F.explode(R.segment_pixels(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).alias("p"))
    return px.groupBy(F.col("p.px").alias("px"), F.col("p.py").alias("py")).agg(F.count(F.lit(1)).alias("count"))


def zone_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pixel whose centre lies strictly inside a zone row's pixel-snapped
    polygon takes the zone's pickup count.

    Snapped vertices are whole pixel numbers, so every pixel row's centre line
    y = py + 0.5 misses all vertices; the polygon's spans on that line
    (``row_spans``) give the inside pixels directly, with centres on an edge
    excluded.  No per-pixel polygon test is run."""
    counts = zone_pickup_counts(spark, data_dir)
    z = I.zone_rows(spark, data_dir).filter(F.col("geom").isNotNull()).withColumn(
        "_row", F.monotonically_increasing_id())

    def snap(p):
        return F.struct(
            F.floor((p["x"] - F.lit(X0)) / F.lit(SPAN_X) * F.lit(WIDTH)).cast("double").alias("x"),
            F.floor((p["y"] - F.lit(Y0)) / F.lit(SPAN_Y) * F.lit(HEIGHT)).cast("double").alias("y"),
        )

    snapped = F.transform(F.col("geom.parts"), lambda m: F.transform(m, lambda r: F.transform(r, snap)))
    z = z.select("_row", "zone_id", F.struct(F.col("geom.kind").alias("kind"), snapped.alias("parts")).alias("g"))
    segs = z.select("_row", F.explode(G.segments(F.col("g"))).alias("s"))
    spans = row_spans(segs, "_row")
    lo = F.greatest(F.floor(F.col("x0") - 0.5) + 1, F.lit(0))
    hi = F.least(F.ceil(F.col("x1") - 0.5) - 1, F.lit(WIDTH - 1))
    px = spans.filter((F.col("row") >= 0) & (F.col("row") < HEIGHT) & (hi >= lo)).select(
        "_row", F.col("row").cast("int").alias("py"), F.explode(F.sequence(lo, hi)).alias("px"))
    px = px.join(checked_broadcast(z.select("_row", "zone_id")), "_row").join(checked_broadcast(counts), "zone_id")
    return px.select(F.col("px").cast("int"), "py", "zone_id", F.col("pickups").alias("value"))


def map_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street pixels drawn over heat-map pixels; the front layer wins."""
    back = pickup_heat_map(spark, data_dir).select("px", "py", "band")
    front = edge_pixels(spark, data_dir).select("px", "py", F.lit(True).alias("street"))
    j = back.join(front, ["px", "py"], "full_outer")
    street = F.coalesce(F.col("street"), F.lit(False))
    return j.select("px", "py", "band", street.alias("street"),
                    F.when(street, "street").otherwise("heat").alias("layer"))


def heat_pyramid_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pyramid pixels with a band per level: min(7, floor(8 count / level max))."""
    p = pickup_heat_pyramid(spark, data_dir)
    mx = p.groupBy("level").agg(F.max("count").alias("m"))
    # one row per zoom level: a literal bound
    return p.join(F.broadcast(mx), "level").withColumn(
        "band", F.least(F.lit(7), F.floor(F.lit(8.0) * F.col("count") / F.col("m"))).cast("int"))


def pickup_heat_png_tiles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The heat pyramid as one PNG per tile under ``out/level/tile_x/tile_y.png``.

    Returns the tile table (level, tile_x, tile_y, n_pixels, png bytes), also
    stored as Parquet beside the files."""
    base = out or fresh_dir(spark, "heat_png_tiles")
    tiles = write_parquet(R.png_tiles(heat_pyramid_bands(spark, data_dir)), f"{base}/tiles.parquet")
    if "://" not in base or base.startswith("file:"):
        R.write_tile_files(tiles, f"{base}/png", "png", "png")
    return tiles


def png_tiles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The 1000 x 800 heat map cut into 256-pixel tiles, one PNG each, y flipped."""
    base = out or fresh_dir(spark, "png_tiles")
    hm = pickup_heat_map(spark, data_dir).select(
        F.lit(0).alias("level"), F.floor(F.col("px") / TILE).cast("int").alias("tile_x"),
        F.floor(F.col("py") / TILE).cast("int").alias("tile_y"), (F.col("px") % TILE).alias("px"),
        (F.col("py") % TILE).alias("py"), "band")
    tiles = write_parquet(R.png_tiles(hm, TILE, flip_y=True), f"{base}/tiles.parquet")
    if "://" not in base or base.startswith("file:"):
        R.write_tile_files(tiles, f"{base}/png", "png", "png")
    return tiles


def svg_tiles(spark: SparkSession, data_dir: str, tiles_per_side: int = 4, out: str | None = None) -> DataFrame:
    """Zones and streets as SVG documents, one per tile of a grid over the image
    extent, one element per shape whose box meets the tile (y flipped)."""
    base = out or fresh_dir(spark, "svg_tiles")
    tw, th = SPAN_X / tiles_per_side, SPAN_Y / tiles_per_side
    size = 256

    def shapes(df, cls):
        return G.with_bbox(df, "geom").select(F.lit(cls).alias("cls"), F.col("id"), "geom", "xmin", "ymin", "xmax", "ymax")

    z = shapes(I.zone_rows(spark, data_dir).filter(F.col("geom").isNotNull()).withColumn("id", F.col("zone_id")), "zone")
    e = shapes(I.edge_shapes(spark, data_dir).withColumn("id", F.col("edge_id")), "street")
    s = z.unionByName(e).filter((F.col("xmax") >= X0) & (F.col("xmin") <= X0 + SPAN_X)
                                & (F.col("ymax") >= Y0) & (F.col("ymin") <= Y0 + SPAN_Y))
    s = s.withColumn("tile_x", F.explode(grid_range((F.col("xmin") - X0) / tw, (F.col("xmax") - X0) / tw, tiles_per_side)))
    s = s.withColumn("tile_y", F.explode(grid_range((F.col("ymin") - Y0) / th, (F.col("ymax") - Y0) / th, tiles_per_side)))

    def pt(p):
        sx = (p["x"] - (F.lit(X0) + F.col("tile_x") * tw)) / tw * size
        sy = F.lit(size) - (p["y"] - (F.lit(Y0) + F.col("tile_y") * th)) / th * size
        return F.format_string("%.2f,%.2f", sx, sy)

    path = F.array_join(F.transform(G.rings_of(F.col("geom")), lambda r: F.concat(
        F.lit("M"), F.array_join(F.transform(r, pt), " L"))), " ")
    elem = F.when(F.col("cls") == "zone", F.format_string('<path class="zone" id="z%d" d="%s Z"/>', F.col("id"), path)) \
        .otherwise(F.format_string('<path class="street" id="s%d" d="%s"/>', F.col("id"), path))
    docs = s.select(F.lit(0).alias("level"), "tile_x", "tile_y", F.col("cls"), F.col("id"), elem.alias("e")).groupBy(
        "level", "tile_x", "tile_y").agg(
        F.count(F.lit(1)).alias("n_elements"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col("cls"), F.col("id"), F.col("e")))),
                                 lambda t: t["e"]), "\n").alias("body"))
    docs = docs.withColumn("svg", F.concat(
        F.lit(f'<svg xmlns="http://www.w3.org/2000/svg" width="{size}" height="{size}">\n'), F.col("body"),
        F.lit("\n</svg>\n"))).drop("body")
    tiles = write_parquet(docs, f"{base}/tiles.parquet")
    if "://" not in base or base.startswith("file:"):
        R.write_tile_files(tiles, f"{base}/svg", "svg", "svg")
    return tiles


# Reference SQL (DuckDB, tables as views by name) for the jobs with a closed form.
PICKUP_PIXEL_COUNTS_SQL = """
SELECT CAST(least(floor((pickup_lon + 74.25) / 0.55 * 1000), 999) AS INTEGER) AS px,
       CAST(least(floor((pickup_lat - 40.5) / 0.4 * 800), 799) AS INTEGER) AS py,
       count(*) AS count
FROM pickups
WHERE pickup_lon BETWEEN -74.25 AND -73.7 AND pickup_lat BETWEEN 40.5 AND 40.9
GROUP BY ALL
"""

HEAT_PYRAMID_SQL = """
WITH p AS (
  SELECT z AS level, 256 * (2 ^ z)::BIGINT AS w, pickup_lon AS x, pickup_lat AS y
  FROM pickups, range(0, 6) t(z)
  WHERE pickup_lon BETWEEN -74.25 AND -73.7 AND pickup_lat BETWEEN 40.5 AND 41.05),
c AS (
  SELECT level, least(floor((x + 74.25) / 0.55 * w), w - 1)::BIGINT AS col,
         least(floor((40.5 + 0.55 - y) / 0.55 * w), w - 1)::BIGINT AS row FROM p)
SELECT CAST(level AS INTEGER) AS level, CAST(col // 256 AS INTEGER) AS tile_x, CAST(row // 256 AS INTEGER) AS tile_y,
       CAST(col % 256 AS INTEGER) AS px, CAST(row % 256 AS INTEGER) AS py, count(*) AS count
FROM c GROUP BY ALL
"""
