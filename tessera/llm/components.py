"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as ``(node, root)``.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and loops do not matter. Each step turns every neighbourhood into a
    star around its smallest node, first for the larger neighbours, then for
    the smaller ones, so chains shorten by a constant factor and a node with
    very many neighbours is only ever a minimum and a join key. The links of a
    step are checkpointed. No links give no rows.
    """
    work_dir(links.sparkSession)
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a != b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        links = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest).where("a != b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        state = now
