"""OpenStreetMap XML to node, way and relation tables.

Spark's XML source reads each ``node``, ``way`` and ``relation`` element as a
row (``rowTag``); schemas are given so tag and member lists always load as
arrays.  Files split across tasks like any text source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TAG = T.ArrayType(T.StructType([T.StructField("_k", T.StringType()), T.StructField("_v", T.StringType())]))

XML_SCHEMAS = {
    "node": T.StructType([
        T.StructField("_id", T.LongType()), T.StructField("_lat", T.DoubleType()), T.StructField("_lon", T.DoubleType()),
        T.StructField("tag", _TAG)]),
    "way": T.StructType([
        T.StructField("_id", T.LongType()),
        T.StructField("nd", T.ArrayType(T.StructType([T.StructField("_ref", T.LongType())]))),
        T.StructField("tag", _TAG)]),
    "relation": T.StructType([
        T.StructField("_id", T.LongType()),
        T.StructField("member", T.ArrayType(T.StructType([
            T.StructField("_type", T.StringType()), T.StructField("_ref", T.LongType()),
            T.StructField("_role", T.StringType())]))),
        T.StructField("tag", _TAG)]),
}


def _tags(c):
    return F.transform(F.coalesce(c, F.array()), lambda t: F.struct(t["_k"].alias("k"), t["_v"].alias("v")))


def read_osm_xml(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """``{"nodes": ..., "ways": ..., "relations": ...}`` with the same columns as
    the OSM tables (node_id, lat, lon, tags; way_id, node_refs, tags;
    relation_id, members, tags)."""
    def load(tag):
        return spark.read.format("xml").option("rowTag", tag).option("attributePrefix", "_").schema(
            XML_SCHEMAS[tag]).load(path)

    nodes = load("node").select(F.col("_id").alias("node_id"), F.col("_lat").alias("lat"), F.col("_lon").alias("lon"),
                                _tags(F.col("tag")).alias("tags"))
    ways = load("way").select(F.col("_id").alias("way_id"),
                              F.transform(F.coalesce("nd", F.array()), lambda n: n["_ref"]).alias("node_refs"),
                              _tags(F.col("tag")).alias("tags"))
    rels = load("relation").select(
        F.col("_id").alias("relation_id"),
        F.transform(F.coalesce("member", F.array()), lambda m: F.struct(
            m["_type"].alias("type"), m["_ref"].alias("ref"), m["_role"].alias("role"))).alias("members"),
        _tags(F.col("tag")).alias("tags"))
    return {"nodes": nodes, "ways": ways, "relations": rels}


def xml_escape(c):
    """Escape text for an XML attribute value."""
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def osm_xml_lines(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """One XML element per row of the three OSM tables, as a ``value`` text column."""
    def tags(c):
        return F.array_join(F.transform(c, lambda t: F.format_string('<tag k="%s" v="%s"/>', xml_escape(t["k"]),
                                                                     xml_escape(t["v"]))), "")

    n = nodes.select(F.format_string('<node id="%d" lat="%s" lon="%s">%s</node>', "node_id", F.col("lat").cast("string"),
                                     F.col("lon").cast("string"), tags(F.col("tags"))).alias("value"))
    w = ways.select(F.format_string('<way id="%d">%s%s</way>', "way_id", F.array_join(
        F.transform("node_refs", lambda r: F.format_string('<nd ref="%d"/>', r)), ""), tags(F.col("tags"))).alias("value"))
    r = relations.select(F.format_string('<relation id="%d">%s%s</relation>', "relation_id", F.array_join(F.transform(
        "members", lambda m: F.format_string('<member type="%s" ref="%d" role="%s"/>', xml_escape(m["type"]), m["ref"],
                                             xml_escape(F.coalesce(m["role"], F.lit(""))))), ""),
        tags(F.col("tags"))).alias("value"))
    return n.unionByName(w).unionByName(r)


def write_osm_xml(nodes: DataFrame, ways: DataFrame, relations: DataFrame, path: str) -> None:
    """Write the three tables as OSM XML: every part file is a complete
    ``<osm>`` document with one element per line, written by its own task."""
    import pandas as pd

    def wrap(it):
        yield pd.DataFrame({"value": ['<?xml version="1.0" encoding="UTF-8"?>', '<osm version="0.6">']})
        for pdf in it:
            yield pdf
        yield pd.DataFrame({"value": ["</osm>"]})

    osm_xml_lines(nodes, ways, relations).mapInPandas(wrap, "value string").write.mode("overwrite").text(path)
