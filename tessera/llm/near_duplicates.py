"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes gives two signature values, its minimum
and its maximum, so half as many permutations are evaluated. Bands of equal
values say which documents have a similar one at all. Among those, similar sets must
share one of their rarest shingles, so texts around one common passage never meet.
Links are decided on the full shingle sets; signatures decide only what is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import hashed_words, mix, shingle_sets
from tessera.session import checked_broadcast, ship_package, work_dir

PERMUTATIONS = 64
BAND_VALUES = 4  # 32 bands of 4 values: a pair at similarity 0.8 shares none with probability 5e-8
LEADERS = 64  # growth of the number of leaders from step to step
BLOCK = 2048  # shingles per step of the signature kernel
OUTSIDE = 64  # a set's shingles outside its pivot are kept up to this number; with more, only their number is used

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 1 << 63, (PERMUTATIONS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, (PERMUTATIONS, 1), dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of every permutation, then maximum of every permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), BLOCK):
        block = _FACTORS * shingles[at:at + BLOCK] + _SHIFTS
        np.minimum(low, block.min(axis=1), out=low)
        np.maximum(high, block.max(axis=1), out=high)
    return np.concatenate([low, high])


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _bands(values: np.ndarray) -> np.ndarray:
    values = values.reshape(-1, BAND_VALUES)
    weights = np.arange(1, 2 * BAND_VALUES, 2, dtype=np.uint64)
    return mix((values * weights).sum(axis=1, dtype=np.uint64) + np.arange(len(values), dtype=np.uint64)).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)])))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs``: doc_id, ``text_id`` (a hash of the text), set size ``n_shingles``, ``set_id`` (equal for equal
    sets) and ``bands``; the last two are null for empty sets."""
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(*hashed_words(batch.column(2)), words)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([_bands(mix(signature(s))) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "text_id", "n_shingles", "set_id", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text").mapInArrow(
        kernel, "doc_id long, text_id long, n_shingles long, set_id long, bands array<long>")


def shingles(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs`` with a word: ``set_id`` and the full set of shingle hashes."""
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(*hashed_words(batch.column(0)), words) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in sets], pa.int64()),
                                              _lists([s.view(np.int64) for s in sets])], ["set_id", "shingles"])

    return docs.select("text").mapInArrow(kernel, "set_id long, shingles array<long>")


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which similar ``sets`` (set_id, shingles) must meet: rows of bucket, set_id, n and shared.

    ``n`` is a set's size and ``shared`` how many of its shingles another set has too. If all sets
    order their shingles from rare to frequent, two similar ones have a common shingle before
    the last ``percent`` of either. Shingles of one set only use up places there but make no bucket.
    """
    single = sets.select("set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    often = single.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1")
    by_set = single.join(often, "shingle").groupBy("set_id", "n").agg(F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("found"))
    by_set = by_set.withColumn("shared", F.size("found")).where(f"100L * shared >= {percent}L * n")
    places = F.expr(f"int(shared - ({percent}L * n + 99) div 100 + 1)")
    return by_set.select(F.explode(F.slice("found", F.lit(1), places)).alias("at"), "set_id", "n", "shared").select(
        F.col("at.shingle").alias("bucket"), "set_id", "n", "shared")


def _intersections(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``both``, the size of the intersection of their full sets, ``total``, the sum of their sizes,
    and ``outside``, the shingles of a that b lacks, if these are few."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = sets.join(checked_broadcast(named), "set_id", "left_semi")
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb"))
    return pairs.join(right, "b").join(left, "a").select(
        "a", "b", F.size(F.array_intersect("sa", "sb")).alias("both"), (F.size("sa") + F.size("sb")).alias("total"), "sa", "sb").withColumn(
        "outside", F.when(F.size("sa") - F.col("both") <= OUTSIDE, F.array_except("sa", "sb"))).drop("sa", "sb")


def _joined(roots: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """``roots`` (node, root) after linking the compared pairs that are similar enough."""
    links = compared.where(f"{100 + percent}L * both >= {percent}L * total").select("a", "b")
    if links.isEmpty():
        return roots
    for side in "ab":
        links = links.join(roots.withColumnRenamed("node", side), side).drop(side).withColumnRenamed("root", f"root_{side}")
    found = connected_components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    return roots.join(found.toDF("root", "lower"), "root", "left").select("node", F.coalesce("lower", "root").alias("root")).checkpoint()


def _linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) of every set that can be similar to another; linked sets have the same root.

    First every set is compared with one pivot, the set it meets that has the largest share of
    common shingles: in a family of copies, the least edited one. That links most of a family
    at once. Then leaders of every bucket, 64, 4096 and so on, are compared with its other members,
    until each bucket is in one component or all its pairs were seen. A pair is left out
    only if it is connected already, or if it is proved too different: two sets share at most
    the smaller of their parts within a common pivot plus what both have outside of it.
    """
    entries = rare_shingles(sets, percent).checkpoint()
    rank = F.struct((F.col("shared") / F.col("n")).alias("share"), "n", "set_id")
    leaders = entries.groupBy("bucket").agg(F.max(rank).alias("leader"))
    pivots = entries.join(leaders, "bucket").groupBy("set_id", "n", "shared").agg(F.max("leader").getField("set_id").alias("pivot")).checkpoint()
    measured = _intersections(pivots.where("set_id != pivot").select(F.col("set_id").alias("a"), F.col("pivot").alias("b")), sets).checkpoint()
    roots = _joined(pivots.select(F.col("set_id").alias("node"), F.col("set_id").alias("root")), measured, percent)
    known = pivots.join(measured.select(F.col("a").alias("set_id"), "both", "outside"), "set_id", "left").select(
        "set_id", "pivot", F.coalesce("both", "shared").alias("inner"),
        F.when(F.col("set_id") == F.col("pivot"), F.array().cast("array<long>")).otherwise(F.col("outside")).alias("outside")).checkpoint()
    entries = entries.join(known, "set_id")
    seen = measured.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    enough = lambda common: f"{100 + percent}L * ({common}) >= {percent}L * (n + l.n)"
    by_number = "if(pivot = l.pivot, least(inner, l.inner) + least(shared - inner, l.shared - l.inner), least(shared, l.shared))"
    by_content = "least(inner, l.inner) + size(array_intersect(outside, l.outside))"
    possible = f"root != l.root and {enough(by_number)} and (pivot != l.pivot or outside is null or l.outside is null or {enough(by_content)})"
    step = 1
    while True:
        members = entries.join(roots, entries.set_id == roots.node).drop("node")
        open_buckets = members.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y")
        members = members.join(open_buckets.select("bucket"), "bucket", "left_semi").checkpoint()
        if members.isEmpty():
            return roots
        leaders = members.groupBy("bucket", F.expr(f"pmod(xxhash64(set_id, {step}), {LEADERS ** step})").alias("part")).agg(
            F.max(F.struct((F.col("shared") / F.col("n")).alias("share"), "n", "set_id", "shared", "pivot", "inner", "outside", "root")).alias("l")).select("bucket", "l")
        pairs = (members.join(leaders, "bucket")
                 .where(possible)
                 .select(F.least("set_id", "l.set_id").alias("a"), F.greatest("set_id", "l.set_id").alias("b")).distinct()
                 .join(seen, ["a", "b"], "left_anti").checkpoint())
        if not pairs.isEmpty():
            seen = seen.union(pairs)
            roots = _joined(roots, _intersections(pairs, sets).checkpoint(), percent)
        entries = members.drop("root").join(leaders.select("bucket", "l.set_id"), ["bucket", "set_id"], "left_anti")
        step += 1


def _classes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of ``docs``: doc_id, text_id, n_shingles, ``class`` (equal for linked texts, null without words) and component_id."""
    ship_package(docs.sparkSession)
    work_dir(docs.sparkSession)
    signed = signatures(docs, words).checkpoint()
    nodes = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    bands = nodes.select(F.explode("bands").alias("band"), "set_id")
    crowded = bands.groupBy("band").agg(F.min("set_id").alias("x"), F.max("set_id").alias("y")).where("x != y").select("band")
    similar = checked_broadcast(bands.join(crowded, "band", "left_semi").select("set_id").distinct())
    at = F.struct(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), "text_id")  # one row of each set is read again
    texts = signed.join(similar, "set_id", "left_semi").groupBy("set_id").agg(F.min(at).alias("at")).select("at.*")
    named = docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    sets = (shingles(named.join(checked_broadcast(texts), ["doc_id", "text_id"], "left_semi"), words)
            .dropDuplicates(["set_id"]).checkpoint())
    roots = _linked_sets(sets, percent)
    member_of = nodes.join(roots, nodes.set_id == roots.node, "left").select("set_id", F.coalesce("root", "set_id").alias("class"), "first_id")
    lowest = member_of.groupBy("class").agg(F.min("first_id").alias("component_id"))
    return signed.join(member_of.join(lowest, "class").select("set_id", "class", "component_id"), "set_id", "left").select(
        "doc_id", "text_id", "n_shingles", "class", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns per row:
    doc_id, n_shingles, component_id (smallest doc_id reachable over links) and
    kept (doc_id = component_id). Null and wordless texts are linked with
    nothing and kept; repeated rows share a component; no rows give no rows.
    """
    return _classes(docs, words, percent).select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table on runs of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Different texts under one doc_id count as different documents. Rows repeated with
    id and text are reduced to one of them; rows without a doc_id or without words stay.
    """
    rows = _classes(docs, 5, 80).where("doc_id is not null and class is not null").checkpoint()
    first = rows.groupBy("class").agg(F.min(F.struct("doc_id", "text_id")).alias("first"))
    dropped = rows.join(first, "class").where("struct(doc_id, text_id) != first").select("doc_id", "text_id").distinct()
    repeated = rows.groupBy("doc_id", "text_id").count().where("count > 1").select("doc_id", "text_id")
    named = docs.withColumns({"_kept_doc_id": F.col("doc_id").cast("long"), "_kept_text_id": F.xxhash64("text")})
    by = lambda ids: ids.toDF("_kept_doc_id", "_kept_text_id")
    left = named.join(checked_broadcast(by(dropped)), ["_kept_doc_id", "_kept_text_id"], "left_anti")
    repeated = checked_broadcast(by(repeated))
    return left.join(repeated, ["_kept_doc_id", "_kept_text_id"], "left_anti").union(
        left.join(repeated, ["_kept_doc_id", "_kept_text_id"], "left_semi").dropDuplicates(["_kept_doc_id", "_kept_text_id"])).select(docs.columns)
