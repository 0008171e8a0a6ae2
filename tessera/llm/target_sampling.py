"""Draw the documents that look most like a target collection, by hashed word n-gram importance.

Every run of one or two words falls into one of 10,000 buckets by its CRC. How much
more often the target uses a bucket than all documents do is the gain of its
runs; a document weighs the mean gain of its runs, and noise drawn from its id turns
the highest scores into a random draw in proportion to importance.

No run of words is ever assembled or hashed by itself. One scan of a text keeps its
running CRC before and after every word. CRCs are linear over GF(2), so the CRC of any
run is the running CRC at its end plus the one at its start, shifted by the length
of the run.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import row_groups
from tessera.session import ship_package, work_dir

BUCKETS = 10_000
GROUP_BYTES = 1 << 20  # text scanned at a time
LEAST_WORDS = 20  # shorter documents are never drawn

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile(rb" [^ ]+")
_BYTE_STEP = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)  # CRCs of single bytes, less that of zero


def _after_zero(crc: np.ndarray) -> np.ndarray:
    """The effect of a CRC on the CRC of what follows it, one byte later."""
    return _BYTE_STEP[crc & np.uint32(255)] ^ (crc >> np.uint32(8))


def _shift_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """For shifts by 0 to 63 bytes, and by 64, 128, 256 ... bytes: the shifted value of each byte of a CRC."""
    table = (np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32)[:, None] * np.uint32(8)))
    short = [table]
    for _ in range(64):
        short.append(_after_zero(short[-1]))
    long = [short.pop()]
    while len(long) < 26:  # up to 2^31 bytes
        long.append(_apply(long[-1], long[-1]))
    return np.concatenate([t.reshape(-1) for t in short]), long


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (table[0][crc & np.uint32(255)] ^ table[1][crc >> np.uint32(8) & np.uint32(255)]
            ^ table[2][crc >> np.uint32(16) & np.uint32(255)] ^ table[3][crc >> np.uint32(24)])


_SHORT_SHIFTS, _LONG_SHIFTS = _shift_tables()


def shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What each CRC contributes to the running CRC ``length`` bytes later."""
    at = (length & 63) << 10
    out = (_SHORT_SHIFTS[at + (crc & np.uint32(255))] ^ _SHORT_SHIFTS[at + 256 + (crc >> np.uint32(8) & np.uint32(255))]
           ^ _SHORT_SHIFTS[at + 512 + (crc >> np.uint32(16) & np.uint32(255))] ^ _SHORT_SHIFTS[at + 768 + (crc >> np.uint32(24))])
    rest = length >> 6
    for table in _LONG_SHIFTS:
        if not rest.any():
            break
        odd = np.flatnonzero(rest & 1)
        out[odd] = _apply(table, out[odd])
        rest = rest >> 1
    return out


def run_crcs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every word and of every two neighbouring words joined by a space, and the text that each belongs to."""
    step = lambda crc, word: crc32(word, crc)
    running, sizes, counts = [], [], []
    for text in texts:
        words = _WORD.findall(b" " + text.translate(_WORD_BYTES))  # every word with the one space before it
        running.append(np.fromiter(accumulate(words, step, initial=0), np.uint32, len(words) + 1))
        sizes.append(np.fromiter(map(len, words), np.int64, len(words)))
        counts.append(len(words))
    owner = np.repeat(np.arange(len(texts)), counts)
    size = np.concatenate([*sizes, np.zeros(0, np.int64)]) - 1
    before = np.concatenate([*(r[:-1] for r in running), np.zeros(0, np.uint32)])
    end = np.concatenate([*(r[1:] for r in running), np.zeros(0, np.uint32)])
    start = ~_after_zero(~before ^ np.uint32(32))  # after the space
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    return end ^ shifted(start, size), end[pair + 1] ^ shifted(start[pair], size[pair] + 1 + size[pair + 1]), owner, owner[pair]


def _groups(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, ...]]]:
    for first, count in row_groups(batch.column(column), GROUP_BYTES):
        part = batch.slice(first, count)
        yield part, run_crcs([(t or "").encode() for t in part.column(column).to_pylist()])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, (words, pairs, _, _) in _groups(batch, 0):
                total += np.bincount(words % BUCKETS, minlength=BUCKETS) + np.bincount(pairs % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    out = np.zeros(BUCKETS, np.int64)
    for row in docs.select("text").mapInArrow(kernel, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs")).collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(everything: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its smoothed share in the target over that in all documents, floored."""
    total, wanted = int(everything.sum()) + len(everything), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * total / ((s + 1) * wanted))) for s, t in zip(everything.tolist(), target.tolist(), strict=True)])


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_features (its word runs) and weight (their floored mean gain; 0 without any)."""
    gains = np.asarray(gains, np.int64)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, (words, pairs, owner, pair_owner) in _groups(batch, 1):
                n = len(part)
                n_words, n_pairs = np.bincount(owner, minlength=n), np.bincount(pair_owner, minlength=n)
                sums = np.zeros(n, np.int64)
                for crcs, of in ((words, n_words), (pairs, n_pairs)):
                    upto = np.append(0, np.cumsum(gains[crcs % BUCKETS]))
                    last = np.cumsum(of)
                    sums += upto[last] - upto[last - of]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, (n_words, n_words + n_pairs, sums // np.maximum(n_words + n_pairs, 1)))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(kernel, "doc_id long, n_words long, n_features long, weight long")


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``rank`` from 1 in the given order, without bringing all of them into one task.

    Rows are dealt to tasks by ranges of the order; the number of rows in the ranges
    before its own completes a row's place in its range.
    """
    work_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = sorted(dealt.groupBy("_range").count().collect())
    before = dict(zip((r[0] for r in sizes), accumulate((r[1] for r in sizes), initial=0), strict=False))
    starts = F.broadcast(rows.sparkSession.createDataFrame(list(before.items()), "_range int, _before long"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.withColumn("rank", place).join(starts, "_range").withColumn("rank", F.col("rank") + F.col("_before")).drop("_range", "_before")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least 20 words, in proportion to their likeness to the ``target`` texts.

    Returns per row of ``docs``: doc_id, n_features, weight, score (weight plus noise
    from ``seed`` and doc_id) and rank (1 for the first drawn; null if not drawn). Ties
    go to the smaller doc_id. Null and empty texts weigh 0 and are never drawn; repeated
    rows count and are drawn each; with no target texts, documents of rare words weigh
    most; no rows give no rows.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(F.coalesce(uniform, F.lit(0.5)))))
    scored = document_weights(docs, gains).withColumn("score", F.col("weight") + noise).withColumn("fit", F.col("n_words") >= LEAST_WORDS)
    order = F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id")
    placed = ranked(scored, *order)
    wanted = placed.where("fit").count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("fit") & (F.col("rank") <= wanted), F.col("rank")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by likeness to the benchmark texts."""
    return draw_like_target(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
