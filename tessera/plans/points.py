"""Jobs over the trip feed: ingest, keys and projections, ranges, extents,
distinct kNN and kNN set algebra, sampling and shuffling, and the joins of
pickups with zones, landmarks, points of interest and street edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import crs
from tessera.functions import curves as C
from tessera.functions import geometry as G
from tessera.operators.cells import CELL_X, CELL_Y, explode_box_cells, with_point_cell
from tessera.operators.joins import approx_knn_join, knn_join, point_distance_join, point_polygon_probe
from tessera.plans import inputs as I
from tessera.plans.benchmark import pickup_zone_pairs
from tessera.session import checked_broadcast, fresh_dir, write_parquet


def _out(spark, out, name):
    return out or fresh_dir(spark, name)


def _distinct_trips(spark, data_dir) -> DataFrame:
    """One row per trip_id (rows equal in trip_id are exact copies)."""
    return I.pickups(spark, data_dir).dropDuplicates(["trip_id"])


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------


def trim_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def ingest_reason():
    """First failing check of a trip row, or null when the row is good."""
    x0, y0, x1, y1 = I.FRAME
    lon, lat = F.col("pickup_lon"), F.col("pickup_lat")
    return (
        F.when(lon.isNull() | lat.isNull(), "no_location")
        .when((lon == 0) & (lat == 0), "zero_location")
        .when(~(lon.between(x0, x1) & lat.between(y0, y1)), "outside_city")
        .when(F.col("dropoff_ts") < F.col("pickup_ts"), "time_order")
    )


def pickup_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Drop resent copies, tag each row with its first failing check, write good
    rows to ``out/clean`` and bad rows with their reason to ``out/quarantine``.

    Both tables are overwritten as a whole, so a rerun on the same input
    leaves them unchanged."""
    base = _out(spark, out, "pickup_ingest")
    rows = _distinct_trips(spark, data_dir).withColumn("reason", ingest_reason()).withColumn(
        "payment_norm", F.lower(trim_ws(F.col("payment"))))
    rows = write_parquet(rows, f"{base}/_tagged")
    write_parquet(rows.filter(F.col("reason").isNull()).drop("reason"), f"{base}/clean")
    write_parquet(rows.filter(F.col("reason").isNotNull()), f"{base}/quarantine")
    return rows.select("trip_id", "reason", "payment_norm")


# ---------------------------------------------------------------------------
# Keys and projections
# ---------------------------------------------------------------------------


def pickup_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per 25-bit geohash, with distinct 35-bit cells inside each.

    The 35-bit value is computed once; its top 25 bits are the 25-bit geohash."""
    p = I.located_pickups(spark, data_dir).select(C.geohash_bits(F.col("pickup_lon"), F.col("pickup_lat"), 35).alias("h35"))
    p = p.withColumn("h25", F.shiftright("h35", 10))
    g = p.groupBy("h25").agg(F.count(F.lit(1)).alias("pickups"), F.count_distinct("h35").alias("distinct_cells_35"))
    n = 5
    chars = [F.substr(F.lit(C.GEOHASH_ALPHABET), (F.shiftright("h25", 5 * (n - 1 - i)).bitwiseAND(F.lit(31)) + 1).cast("int"),
                      F.lit(1)) for i in range(n)]
    return g.select(F.concat(*chars).alias("geohash"), "pickups", "distinct_cells_35")


def _frame_keys(df: DataFrame) -> DataFrame:
    x0, y0, x1, y1 = I.FRAME
    df = df.filter(I.in_box("pickup_lon", "pickup_lat", I.FRAME))
    return df.withColumn("i", C.grid_index(F.col("pickup_lon"), x0, 0.57, 16)).withColumn(
        "j", C.grid_index(F.col("pickup_lat"), y0, 0.43, 16))


def pickup_curve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _frame_keys(_distinct_trips(spark, data_dir).select("trip_id", "pickup_lon", "pickup_lat"))
    return p.select("trip_id", F.col("i").cast("int"), F.col("j").cast("int"), C.morton(F.col("i"), F.col("j")).alias("z"))


def pickup_mercator_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _distinct_trips(spark, data_dir).filter(
        F.col("pickup_lon").isNotNull() & (F.col("pickup_lat") > -90) & (F.col("pickup_lat") < 90))
    return p.select("trip_id", F.col("pickup_lon").alias("x"), crs.mercator_degrees_y(F.col("pickup_lat")).alias("y"))


def trip_straight_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _distinct_trips(spark, data_dir).dropna(subset=["pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"])
    a, b, c, d = (F.col(n) for n in ("pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat"))
    return p.select("trip_id", F.hypot(c - a, d - b).alias("dist_deg"), crs.haversine_m(a, b, c, d).alias("dist_m"))


# ---------------------------------------------------------------------------
# Ranges, extents, distinct counts
# ---------------------------------------------------------------------------


def pickup_box_range_3d(spark: SparkSession, data_dir: str, box=((-74.1, -74.0), (40.65, 40.75), (10.0, 30.0))) -> DataFrame:
    (a0, a1), (b0, b1), (c0, c1) = box
    p = I.pickups(spark, data_dir).filter(
        F.col("pickup_lon").between(a0, a1) & F.col("pickup_lat").between(b0, b1) & F.col("fare").between(c0, c1))
    return p.select("trip_id", "pickup_lon", "pickup_lat", "fare")


def pickup_circle_range(spark: SparkSession, data_dir: str, centre=I.QUERY_POINT, radius: float = 0.01) -> DataFrame:
    """Pickups within ``radius`` of ``centre``; the box test reaches the scan first."""
    cx, cy = centre
    p = I.pickups(spark, data_dir).filter(
        F.col("pickup_lon").between(cx - radius, cx + radius) & F.col("pickup_lat").between(cy - radius, cy + radius))
    p = p.withColumn("distance", F.hypot(F.col("pickup_lon") - cx, F.col("pickup_lat") - cy))
    return p.filter(F.col("distance") <= radius).select("trip_id", "distance")


def table_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, located rows and box per UTC day, plus an overall row (day null)."""
    p = I.pickups(spark, data_dir)
    located = F.col("pickup_lon").isNotNull() & F.col("pickup_lat").isNotNull()
    lon = F.when(located, F.col("pickup_lon"))
    lat = F.when(located, F.col("pickup_lat"))
    return p.withColumn("day", crs.utc_day(F.col("pickup_ts"))).rollup("day").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(located, 1)).alias("located"),
        F.min(lon).alias("xmin"), F.min(lat).alias("ymin"), F.max(lon).alias("xmax"), F.max(lat).alias("ymax"),
    )


def distinct_pickup_locations(spark: SparkSession, data_dir: str, hot_cab: int = 900000000001) -> DataFrame:
    p = I.located_pickups(spark, data_dir)
    loc = F.struct((F.col("pickup_lon") + 0.0).alias("x"), (F.col("pickup_lat") + 0.0).alias("y"))
    hot = F.col("cab_id") == hot_cab
    a = p.agg(
        F.count(F.lit(1)).alias("all_rows"), F.count_distinct(loc).alias("all_locs"),
        F.count(F.when(hot, 1)).alias("hot_rows"), F.count_distinct(F.when(hot, loc)).alias("hot_locs"),
    )
    return a.select(F.explode(F.array(
        F.struct(F.lit("all").alias("scope"), F.col("all_rows").alias("rows"), F.col("all_locs").alias("locations")),
        F.struct(F.lit("hot_cab").alias("scope"), F.col("hot_rows").alias("rows"), F.col("hot_locs").alias("locations")),
    )).alias("r")).select("r.*")


# ---------------------------------------------------------------------------
# kNN over distinct trips
# ---------------------------------------------------------------------------


def top_k_distinct(df: DataFrame, key: str, distance: str, k: int) -> DataFrame:
    """The k nearest distinct ``key`` values (rows equal in ``key`` are copies),
    ties by ``key``, with rank 1..k.

    Takes the top n rows by (distance, key) with TakeOrderedAndProject (a
    bounded per-task heap, no full sort) and keeps the first row of each key;
    n doubles until k distinct keys are found or the table is exhausted."""
    n = max(4 * k, 16)
    while True:
        top = df.orderBy(F.col(distance), F.col(key)).limit(n).collect()
        seen, rows = set(), []
        for r in top:
            if r[key] not in seen:
                seen.add(r[key])
                rows.append(r)
        if len(rows) >= k or len(top) < n:
            break
        n *= 4
    rows = rows[:k]
    schema = df.select(key, distance).schema
    spark = df.sparkSession
    out = spark.createDataFrame([(r[key], r[distance]) for r in rows], schema)
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.col(distance), F.col(key))).cast("int"))


def pickup_knn_nd(spark: SparkSession, data_dir: str, target=(-73.973010, 40.763201, 0.02), k: int = 10) -> DataFrame:
    tx, ty, tz = target
    p = I.pickups(spark, data_dir).dropna(subset=["pickup_lon", "pickup_lat", "fare"])
    d = F.sqrt(F.pow(F.col("pickup_lon") - tx, 2) + F.pow(F.col("pickup_lat") - ty, 2) + F.pow(F.col("fare") / 1000 - tz, 2))
    top = top_k_distinct(p.select("trip_id", d.alias("distance")), "trip_id", "distance", k)
    return top.select("rank", "trip_id", "distance")


def _nearest_trips(spark, data_dir, point, k) -> DataFrame:
    qx, qy = point
    p = I.located_pickups(spark, data_dir).select(
        "trip_id", F.hypot(F.col("pickup_lon") - qx, F.col("pickup_lat") - qy).alias("distance"))
    return top_k_distinct(p, "trip_id", "distance", k).select("trip_id")


def pickup_knn_set_ops(spark: SparkSession, data_dir: str, a_point=I.QUERY_POINT, b_point=(-73.98, 40.76),
                       k: int = 50) -> DataFrame:
    """Set algebra over two kNN answers, each computed on the whole table:
    'and' (intersection), 'a_not_b' (difference) and 'b_only'."""
    a = _nearest_trips(spark, data_dir, a_point, k).withColumn("in_a", F.lit(True))
    b = _nearest_trips(spark, data_dir, b_point, k).withColumn("in_b", F.lit(True))
    j = a.join(b, "trip_id", "full_outer")
    op = F.when(F.col("in_a") & F.col("in_b"), "and").when(F.col("in_a"), "a_not_b").otherwise("b_only")
    return j.select("trip_id", op.alias("op"))


# ---------------------------------------------------------------------------
# Sampling and permutation
# ---------------------------------------------------------------------------


def pickup_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42,
                  as_box: bool = False) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (seeded Bernoulli)."""
    p = I.pickups(spark, data_dir).select("trip_id", "pickup_lon", "pickup_lat").sample(False, fraction, seed)
    if as_box:
        p = p.select("trip_id", "pickup_lon", "pickup_lat", F.col("pickup_lon").alias("xmin"),
                     F.col("pickup_lat").alias("ymin"), F.col("pickup_lon").alias("xmax"), F.col("pickup_lat").alias("ymax"))
    return p


def pickup_shuffle(spark: SparkSession, data_dir: str, seed: int = 7, out: str | None = None) -> DataFrame:
    """Random permutation: rows hashed to partitions by a seeded random key and
    sorted by it within each partition, then written as Parquet."""
    cols = ["trip_id", "cab_id", "pickup_ts", "pickup_lon", "pickup_lat", "fare"]
    p = I.pickups(spark, data_dir).select(*cols).withColumn("_r", F.rand(seed))
    n = max(p.rdd.getNumPartitions(), 1)
    p = p.repartition(n, "_r").sortWithinPartitions("_r").drop("_r")
    return write_parquet(p, _out(spark, out, "pickup_shuffle"))


# ---------------------------------------------------------------------------
# Zone joins
# ---------------------------------------------------------------------------


def trip_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by (pickup zone, drop-off zone): two broadcast cell probes in a row,
    no shuffle of the trips besides removing resent copies."""
    zones = I.zone_shapes(spark, data_dir)
    t = _distinct_trips(spark, data_dir).select("trip_id", "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "fare")
    t = t.filter(F.col("pickup_lon").isNotNull() & F.col("dropoff_lon").isNotNull())
    pu = point_polygon_probe(t, zones, x="pickup_lon", y="pickup_lat", key="zone_id", out="pu_zone_id")
    od = point_polygon_probe(pu, zones, x="dropoff_lon", y="dropoff_lat", key="zone_id", out="do_zone_id")
    return od.groupBy("pu_zone_id", "do_zone_id").agg(F.count(F.lit(1)).alias("trips"), F.avg("fare").alias("mean_fare"))


def zone_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _distinct_trips(spark, data_dir).select("trip_id", "pickup_lon", "pickup_lat", "pickup_ts")
    pairs = pickup_zone_pairs(spark, data_dir, pickups=t)
    c = pairs.groupBy("zone_id", crs.utc_hour_of_day(F.col("pickup_ts")).alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("zone_id").orderBy(F.col("trips").desc(), F.col("hour"))
    return c.withColumn("busiest", F.row_number().over(w) == 1)


def zone_pickup_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covered pickups per km^2 of web-Mercator area, ranked within each borough."""
    counts = pickup_zone_pairs(spark, data_dir).groupBy("zone_id").agg(F.count(F.lit(1)).alias("pickups"))
    z = I.zone_rows(spark, data_dir).filter(F.col("geom").isNotNull())
    proj = crs.transform_geometry(F.col("geom"), "EPSG:4326", "EPSG:3857")
    area = z.groupBy("zone_id").agg(F.sum(G.area(proj)).alias("m2"), F.max("borough").alias("borough"))
    d = counts.join(area.filter(F.col("borough").isNotNull()), "zone_id").withColumn(
        "density", F.col("pickups") / (F.col("m2") / 1e6))
    w = Window.partitionBy("borough").orderBy(F.col("density").desc())
    return d.select("zone_id", "borough", "density", F.rank().over(w).cast("int").alias("rank"))


def zone_pickup_groups(spark: SparkSession, data_dir: str, salt_buckets: int = 16) -> DataFrame:
    """Each zone with its sorted distinct trip ids.

    De-duplication runs per (zone, hash bucket of trip_id), so a busy zone's
    work is split over ``salt_buckets`` tasks before the final merge."""
    pairs = pickup_zone_pairs(spark, data_dir).select("zone_id", "trip_id")
    part = pairs.groupBy("zone_id", F.pmod(F.xxhash64("trip_id"), F.lit(salt_buckets)).alias("_b")).agg(
        F.collect_set("trip_id").alias("_ids"))
    g = part.groupBy("zone_id").agg(F.array_sort(F.flatten(F.collect_list("_ids"))).alias("trip_ids"))
    return g.select("zone_id", "trip_ids", F.size("trip_ids").cast("int").alias("n_trips"))


def pickup_zone_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pickups row with each zone strictly containing it, or one null row."""
    p = I.pickups(spark, data_dir).select("trip_id", "pickup_lon", "pickup_lat")
    j = point_polygon_probe(p, I.zone_shapes(spark, data_dir), x="pickup_lon", y="pickup_lat", key="zone_id",
                            mode="strict", how="left", out="zone_id")
    return j.select("trip_id", "zone_id")


def pickup_boundary_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips lying exactly on a ring of a zone, with the zones touched."""
    p = I.located_pickups(spark, data_dir).select("trip_id", "pickup_lon", "pickup_lat")
    j = point_polygon_probe(p, I.zone_shapes(spark, data_dir), x="pickup_lon", y="pickup_lat", key="zone_id",
                            mode="boundary", out="zone_id")
    return j.select("trip_id", "zone_id").dropDuplicates()


def pickup_zone_pairs_wkt(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Join pairs exported as tab-separated text: trip_id, zone_id, point WKT."""
    pairs = pickup_zone_pairs(spark, data_dir).select(
        "trip_id", "zone_id",
        F.concat(F.lit("POINT ("), G.format_coord(F.col("pickup_lon")), F.lit(" "), G.format_coord(F.col("pickup_lat")),
                 F.lit(")")).alias("point_wkt"))
    path = _out(spark, out, "pickup_zone_pairs_wkt")
    pairs.write.mode("overwrite").option("sep", "\t").csv(path)
    return spark.read.schema("trip_id long, zone_id long, point_wkt string").option("sep", "\t").csv(path)


# ---------------------------------------------------------------------------
# Landmark windows and circles
# ---------------------------------------------------------------------------


def _window_probe(spark, data_dir, windows: DataFrame, key: str) -> DataFrame:
    """Pickups rows (non-null points) paired with every closed window box holding them."""
    wb = windows.select(key, "xmin", "ymin", "xmax", "ymax")
    size = max(float(wb.agg(F.percentile_approx(F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")), 0.5)).first()[0] or 0.01) / 2, 1e-5)
    cells = checked_broadcast(explode_box_cells(wb, size))
    p = with_point_cell(I.located_pickups(spark, data_dir).select("trip_id", "pickup_lon", "pickup_lat"),
                        "pickup_lon", "pickup_lat", size)
    j = p.join(cells, [CELL_X, CELL_Y])
    return j.filter(F.col("pickup_lon").between(F.col("xmin"), F.col("xmax"))
                    & F.col("pickup_lat").between(F.col("ymin"), F.col("ymax"))).drop(CELL_X, CELL_Y)


def landmark_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups inside each decodable landmark's bounding box (0 when none)."""
    lm = G.with_bbox(I.landmark_rows(spark, data_dir).filter(F.col("geom").isNotNull()), "geom")
    hits = _window_probe(spark, data_dir, lm, "landmark_id").groupBy("landmark_id").agg(F.count(F.lit(1)).alias("n"))
    return lm.select("landmark_id").join(hits, "landmark_id", "left").select(
        "landmark_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("pickups"))


def landmark_circle_counts(spark: SparkSession, data_dir: str, min_radius: float = 0.002) -> DataFrame:
    """Pickups within a circle around each landmark: centred on its box, radius
    max(min_radius, half the box diagonal)."""
    lm = G.with_bbox(I.landmark_rows(spark, data_dir).filter(F.col("geom").isNotNull()), "geom")
    cx = (F.col("xmin") + F.col("xmax")) / 2
    cy = (F.col("ymin") + F.col("ymax")) / 2
    r = F.greatest(F.lit(min_radius), F.hypot(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")) / 2)
    c = lm.select("landmark_id", cx.alias("cx"), cy.alias("cy"), r.alias("radius"))
    c = c.select("landmark_id", "cx", "cy", "radius", (F.col("cx") - F.col("radius")).alias("xmin"),
                 (F.col("cy") - F.col("radius")).alias("ymin"), (F.col("cx") + F.col("radius")).alias("xmax"),
                 (F.col("cy") + F.col("radius")).alias("ymax"))
    size = max(float(c.agg(F.percentile_approx(F.col("radius"), 0.5)).first()[0] or 0.01), 1e-5)
    cells = checked_broadcast(explode_box_cells(c, size).drop("xmin", "ymin", "xmax", "ymax"))
    p = with_point_cell(I.located_pickups(spark, data_dir).select("pickup_lon", "pickup_lat"), "pickup_lon", "pickup_lat", size)
    j = p.join(cells, [CELL_X, CELL_Y]).filter(
        F.hypot(F.col("pickup_lon") - F.col("cx"), F.col("pickup_lat") - F.col("cy")) <= F.col("radius"))
    return j.groupBy("landmark_id", "radius").agg(F.count(F.lit(1)).alias("pickups"))


# ---------------------------------------------------------------------------
# Points of interest and street edges
# ---------------------------------------------------------------------------


def poi_pickup_distance_join(spark: SparkSession, data_dir: str, radius: float = 0.001) -> DataFrame:
    poi = I.amenity_nodes(spark, data_dir).select("node_id", "lon", "lat")
    p = I.pickups(spark, data_dir).select("trip_id", "pickup_lon", "pickup_lat")
    j = point_distance_join(poi, p, radius, sx="lon", sy="lat", lx="pickup_lon", ly="pickup_lat")
    return j.select("node_id", "trip_id", "distance")


def poi_pickup_knn_join(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    poi = I.amenity_nodes(spark, data_dir).select("node_id", "lon", "lat")
    trips = I.located_pickups(spark, data_dir).select("trip_id", "pickup_lon", "pickup_lat").dropDuplicates(["trip_id"])
    return knn_join(poi, trips, k, left_key="node_id", lx="lon", ly="lat", right_key="trip_id",
                    rx="pickup_lon", ry="pickup_lat")


def pickup_nearest_edge(spark: SparkSession, data_dir: str, radius: float = 0.001) -> DataFrame:
    """Each trip snapped to its nearest street edge within ``radius`` (ties to the smaller edge_id).

    Edges are split into their segments; each segment's box grown by the
    radius is replicated to cells of twice the radius.  A trip probes one
    cell, the point-to-segment distance is plain (code-generated) arithmetic,
    and the minimum per trip is a map-side partial aggregate."""
    segs = I.edge_shapes(spark, data_dir).select("edge_id", F.explode("segs").alias("s"))
    s = F.col("s")
    segs = segs.select(
        "edge_id", "s", (F.least(s["x1"], s["x2"]) - radius).alias("xmin"), (F.least(s["y1"], s["y2"]) - radius).alias("ymin"),
        (F.greatest(s["x1"], s["x2"]) + radius).alias("xmax"), (F.greatest(s["y1"], s["y2"]) + radius).alias("ymax"))
    size = 2 * radius
    cells = checked_broadcast(explode_box_cells(segs, size).drop("xmin", "ymin", "xmax", "ymax"))
    t = with_point_cell(_distinct_trips(spark, data_dir).select("trip_id", "pickup_lon", "pickup_lat")
                        .filter(F.col("pickup_lon").isNotNull() & F.col("pickup_lat").isNotNull()),
                        "pickup_lon", "pickup_lat", size)
    j = t.join(cells, [CELL_X, CELL_Y]).withColumn(
        "distance", G.point_segment_distance(F.col("s"), F.col("pickup_lon"), F.col("pickup_lat")))
    j = j.filter(F.col("distance") <= radius)
    best = j.groupBy("trip_id").agg(F.min(F.struct("distance", "edge_id")).alias("b"))
    return best.select("trip_id", F.col("b.edge_id").alias("edge_id"), F.col("b.distance").alias("distance"))


def pickup_approx_knn_join(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Approximate 5 nearest trips per point of interest from Z-order neighbours
    on three shifted curves."""
    poi = I.amenity_nodes(spark, data_dir).select("node_id", "lon", "lat")
    trips = I.located_pickups(spark, data_dir).select("trip_id", "pickup_lon", "pickup_lat").dropDuplicates(["trip_id"])
    return approx_knn_join(poi, trips, k, left_key="node_id", lx="lon", ly="lat", right_key="trip_id",
                           rx="pickup_lon", ry="pickup_lat")


def trips_in_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ends of every trip in metres, each in the UTM zone of its own longitude; positions outside UTM's range give nulls."""
    trips = I.pickups(spark, data_dir).dropDuplicates(["trip_id"])
    ends = {end: crs.to_own_utm(F.col(f"{end}_lon"), F.col(f"{end}_lat")) for end in ("pickup", "dropoff")}
    return trips.select("trip_id", *(c.alias(end) for end, c in ends.items())).select(
        "trip_id", *(F.col(f"{end}.{name}").alias(f"{end}_{name}") for end in ends for name in ("epsg", "easting", "northing")))


# Reference SQL (DuckDB, tables as views by name) for the jobs with a closed form.
PICKUP_BOX_3D_SQL = """
SELECT trip_id, pickup_lon, pickup_lat, fare FROM pickups
WHERE pickup_lon BETWEEN -74.1 AND -74.0 AND pickup_lat BETWEEN 40.65 AND 40.75 AND fare BETWEEN 10 AND 30
"""

PICKUPS_IN_CIRCLE_SQL = """
SELECT trip_id, distance FROM (
  SELECT trip_id, sqrt((pickup_lon + 73.973010) ^ 2 + (pickup_lat - 40.763201) ^ 2) AS distance
  FROM pickups WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL)
WHERE distance <= 0.01
"""

DAILY_EXTENTS_SQL = """
SELECT CAST(timezone('UTC', pickup_ts) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL) AS located,
       min(pickup_lon) FILTER (WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL) AS xmin,
       min(pickup_lat) FILTER (WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL) AS ymin,
       max(pickup_lon) FILTER (WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL) AS xmax,
       max(pickup_lat) FILTER (WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL) AS ymax
FROM pickups GROUP BY ROLLUP (CAST(timezone('UTC', pickup_ts) AS DATE))
"""

DISTINCT_LOCATIONS_SQL = """
SELECT 'all' AS scope, count(*) AS rows, count(DISTINCT (pickup_lon + 0.0, pickup_lat + 0.0)) AS locations
FROM pickups WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL
UNION ALL
SELECT 'hot_cab', count(*), count(DISTINCT (pickup_lon + 0.0, pickup_lat + 0.0))
FROM pickups WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND cab_id = 900000000001
"""

TRIP_DISTANCES_SQL = """
SELECT trip_id,
       sqrt((dropoff_lon - pickup_lon) ^ 2 + (dropoff_lat - pickup_lat) ^ 2) AS dist_deg,
       2 * 6371008.8 * asin(least(1.0, sqrt(sin(radians(dropoff_lat - pickup_lat) / 2) ^ 2
           + cos(radians(pickup_lat)) * cos(radians(dropoff_lat)) * sin(radians(dropoff_lon - pickup_lon) / 2) ^ 2))) AS dist_m
FROM (SELECT DISTINCT ON (trip_id) * FROM pickups)
WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL
"""

MERCATOR_DEGREES_SQL = """
SELECT trip_id, pickup_lon AS x, -(180 / pi()) * ln(tan(pi() / 4 - radians(pickup_lat) / 2)) AS y
FROM (SELECT DISTINCT ON (trip_id) * FROM pickups)
WHERE pickup_lon IS NOT NULL AND pickup_lat > -90 AND pickup_lat < 90
"""

INGEST_REASONS_SQL = """
SELECT trip_id,
       CASE WHEN pickup_lon IS NULL OR pickup_lat IS NULL THEN 'no_location'
            WHEN pickup_lon = 0 AND pickup_lat = 0 THEN 'zero_location'
            WHEN NOT (pickup_lon BETWEEN -74.26 AND -73.69 AND pickup_lat BETWEEN 40.49 AND 40.92) THEN 'outside_city'
            WHEN dropoff_ts < pickup_ts THEN 'time_order' END AS reason,
       lower(regexp_replace(payment, '^\\s+|\\s+$', '', 'g')) AS payment_norm
FROM (SELECT DISTINCT ON (trip_id) * FROM pickups)
"""


def zone_dropoff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs per zone (boundary points count), distinct trips only: the
    destination side of the zone counts, one broadcast cell probe per trip."""
    t = _distinct_trips(spark, data_dir).select("trip_id", "dropoff_lon", "dropoff_lat")
    pairs = point_polygon_probe(t, I.zone_shapes(spark, data_dir), x="dropoff_lon", y="dropoff_lat", key="zone_id",
                                out="zone_id")
    return pairs.groupBy("zone_id").agg(F.count(F.lit(1)).alias("dropoffs"))


def landmark_category_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups rows covered by landmarks, per landmark category: rows (a row in
    two landmarks of one category counts once for it) and distinct trips."""
    lm = I.landmark_shapes(spark, data_dir).select("landmark_id", "category", "segs", "xmin", "ymin", "xmax", "ymax")
    p = I.pickups(spark, data_dir).select("trip_id", "pickup_lon", "pickup_lat")
    pairs = point_polygon_probe(p, lm.select("category", "segs", "xmin", "ymin", "xmax", "ymax"), x="pickup_lon",
                                y="pickup_lat", key="category", out="category")
    return pairs.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("trip_id").alias("trips"))
