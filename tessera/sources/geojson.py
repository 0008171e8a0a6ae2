"""GeoJSON text to rows.

Each document is parsed once into Spark's VARIANT type (``try_parse_json``
gives null for empty or malformed text); fields are then read with
``try_variant_get``, so Features, FeatureCollections and bare geometries of
any nesting depth share one plan with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import well_formed

GEOMETRY_TYPES = ("Point", "LineString", "Polygon", "MultiPoint", "MultiLineString", "MultiPolygon",
                  "GeometryCollection")


def count_positions(coords_json: Column) -> Column:
    """Number of coordinate positions in a GeoJSON ``coordinates`` text: each
    position is an array opening directly on a number."""
    return F.coalesce(F.regexp_count(coords_json, F.lit(r"\[\s*[-+0-9.]")), F.lit(0)).cast("int")


def features(df: DataFrame, body: str = "body", keys: list[str] | None = None) -> DataFrame:
    """One row per feature of each document: ``position`` (index in a collection,
    else 0), ``feature`` (variant of the Feature, or of the bare geometry) and
    ``bare`` (true for a bare geometry).  Documents that do not parse are left
    out; see ``unparsed``."""
    keys = keys or []
    v = df.select(*keys, F.try_parse_json(F.col(body)).alias("_v")).filter(F.col("_v").isNotNull())
    t = F.try_variant_get("_v", "$.type", "string")
    coll = v.filter(t == "FeatureCollection").select(
        *keys, F.posexplode(F.try_variant_get("_v", "$.features", "array<variant>")).alias("position", "feature"),
        F.lit(False).alias("bare"))
    single = v.filter(F.coalesce(t, F.lit("")) != "FeatureCollection").select(
        *keys, F.lit(0).alias("position"), F.col("_v").alias("feature"), (F.coalesce(t, F.lit("")) != "Feature").alias("bare"))
    return coll.unionByName(single)


def geometry(value: Column) -> Column:
    """The geometry struct of a GeoJSON geometry (a variant): its first two coordinates, parts and rings in stored order.

    Null for a null value, a collection, coordinates of another depth than the type asks for, rings with under
    four positions or rings that do not end where they start.
    """
    point = lambda p: F.struct(F.try_element_at(p, F.lit(1)).alias("x"), F.try_element_at(p, F.lit(2)).alias("y"))
    line = lambda ps: F.transform(ps, point)
    rings = lambda rs: F.transform(rs, line)

    def coordinates(depth: int) -> Column:
        return F.try_variant_get(value, "$.coordinates", "array<" * depth + "double" + ">" * depth)

    kind = F.upper(F.try_variant_get(value, "$.type", "string"))
    parts = (F.when(kind == "POINT", F.array(F.array(F.array(point(coordinates(1))))))
             .when(kind == "MULTIPOINT", F.transform(coordinates(2), lambda p: F.array(F.array(point(p)))))
             .when(kind == "LINESTRING", F.array(F.array(line(coordinates(2)))))
             .when(kind == "MULTILINESTRING", F.transform(coordinates(3), lambda ps: F.array(line(ps))))
             .when(kind == "POLYGON", F.array(rings(coordinates(3))))
             .when(kind == "MULTIPOLYGON", F.transform(coordinates(4), rings)))
    found = F.struct(kind.alias("kind"), parts.alias("parts"))
    return F.when(F.coalesce((F.size(parts) > 0) & F.forall(parts, lambda m: F.size(m) > 0) & well_formed(found), F.lit(False)), found)


def feature_geometries(feats: DataFrame, keys: list[str]) -> DataFrame:
    """Position, id as text and geometry of every feature; geometry is null where there is none or it is not valid."""
    f = F.col("feature")
    shape = F.when(F.col("bare"), f).otherwise(F.try_variant_get(f, "$.geometry", "variant"))
    return feats.withColumn("_g", shape).select(
        *keys, F.col("position").cast("int"), F.when(~F.col("bare"), F.try_variant_get(f, "$.id", "string")).alias("feature_id"), geometry(F.col("_g")).alias("geom"))


def unparsed(df: DataFrame, body: str = "body") -> DataFrame:
    """Rows whose text is empty or not valid JSON."""
    return df.filter(F.try_parse_json(F.col(body)).isNull())


def feature_summary(feats: DataFrame, keys: list[str]) -> DataFrame:
    """Geometry type, id as text, ``properties.name`` and position count per feature."""
    f = F.col("feature")
    geom = F.when(F.col("bare"), f).otherwise(F.try_variant_get(f, "$.geometry", "variant"))
    return feats.withColumn("_g", geom).select(
        *keys, F.col("position").cast("int"),
        F.try_variant_get("_g", "$.type", "string").alias("geom_type"),
        F.when(~F.col("bare"), F.try_variant_get(f, "$.id", "string")).alias("feature_id"),
        F.when(~F.col("bare"), F.try_variant_get(f, "$.properties.name", "string")).alias("name"),
        count_positions(F.to_json(F.try_variant_get("_g", "$.coordinates", "variant"))).alias("n_points"),
    )
