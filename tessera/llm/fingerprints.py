"""Order-independent fingerprints of texts that add up paragraph by paragraph.

Each paragraph (line) is hashed to a wide vector, and a text's fingerprint is the
sum of its paragraphs' vectors, every place modulo a power of two. Paragraphs can
therefore be added or removed without the rest of the text, and their order does
not matter. The first places are plain hashes and tell texts apart. The others
count hash bits over neighbouring words; their difference grows with the number
of words that differ, which gives a likeness of two texts from fingerprints alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 4  # 64-bit hashes of a paragraph, each summed as two places modulo 2 ** 32
COUNTERS = 16  # sums that each count two hash bits, modulo 2 ** 32
LOW, BOTH = 0xFFFFFFFF, (1 << 32) + 1


def _feature_sums() -> list[Column]:
    first = F.col("place") == 0
    halves = [part for k in range(HASHES) for part in (F.col(f"hash{k}").bitwiseAND(LOW), F.shiftrightunsigned(f"hash{k}", 32))]
    return [
        *[F.sum(F.when(first, part).otherwise(F.lit(0))).alias(f"s{i}") for i, part in enumerate(halves)],
        *[F.sum(F.coalesce(F.shiftright("pair", k).bitwiseAND(F.lit(BOTH)), F.lit(0))).alias(f"c{k}") for k in range(COUNTERS)],
        F.count("pair").alias("pairs"),
    ]


def fingerprint_vectors(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``vector`` (array<long>): the summed places, then the number of word pairs.

    Takes ``keys`` and ``text``. A null text is empty, and an empty text is one
    empty paragraph. Rows that share their keys are parts of one text and are
    added. No rows give no rows.
    """
    lines = texts.select(*keys, F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line"))
    words = F.array_remove(F.split("line", r"[\t-\r ]+"), "")
    hashed = lines.select(*keys, words.alias("words"), *[F.xxhash64("line", F.lit(k)).alias(f"hash{k}") for k in range(HASHES)])
    next_words = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    pairs = F.zip_with("words", next_words, lambda a, b: F.xxhash64(a, b))
    features = hashed.select(*keys, *[f"hash{k}" for k in range(HASHES)], F.posexplode_outer(pairs).alias("place", "pair"))
    features = features.withColumn("place", F.coalesce("place", F.lit(0)))
    sums = features.groupBy(*keys).agg(*_feature_sums())
    places = [F.col(f"s{i}").bitwiseAND(LOW) for i in range(2 * HASHES)]
    for k in range(COUNTERS):
        places += [F.col(f"c{k}").bitwiseAND(LOW), F.shiftrightunsigned(f"c{k}", 32)]
    return sums.select(*keys, F.array(*places, F.col("pairs")).alias("vector"))


def add(a: str | Column, b: str | Column) -> Column:
    """The vector of two texts put together, for example after inserting paragraphs."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(LOW))


def remove(a: str | Column, b: str | Column) -> Column:
    """The vector of the first text without the paragraphs of the second."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(LOW))


def as_text(vector: str | Column) -> Column:
    """The fingerprint as hexadecimal digits, eight for each place."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated likeness (0 to 1) of two texts from their vectors; 1 for equal vectors, null if one is null."""
    size = 2 * HASHES + 2 * COUNTERS + 1
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    # A counter holds the ones among the pairs' hash bits; twice that less the pairs is a sum of random signs.
    signs = lambda v: [2 * v[i] - v[size - 1] for i in range(2 * HASHES, size - 1)]
    apart = sum(((x - y) * (x - y) for x, y in zip(signs(a), signs(b), strict=True)), F.lit(0))
    whole = sum((x * x + y * y for x, y in zip(signs(a), signs(b), strict=True)), F.lit(0))
    return F.when(a == b, 1.0).when(a.isNotNull() & b.isNotNull(), F.greatest(F.lit(0.0), 1 - apart / F.greatest(whole, F.lit(1))))
