"""Compress vectors to one byte per part, by codebooks fitted to all of them.

Vectors become integers and are cut into equal parts; every part is replaced by the
number of its nearest codebook entry. The nearest entry is found by slicing and
intersecting: per dimension, the entries' coordinates are sorted and carry prefix
masks, one bit for each entry. The exact distance to one entry gives a radius; in each
dimension two binary searches cut out the coordinates within it, as the difference of
two prefix masks. The intersection of all masks holds every entry that can be
nearest, and only those are measured.

Sums of integers do not depend on their order, so codes are the same on any cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checked_broadcast, ship_package, work_dir

SCALE = 4096  # steps per unit
LARGEST = 1 << 26  # components are held within this, in steps, so that squared distances fit 64 bits
BLOCK = 8192  # vectors measured at a time


class Codebook:
    """Entries of one part position, at most 64, with their sorted coordinates and prefix masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        self.masks = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0, out=self.masks[1:])
        self.widest = int(np.argmax(self.sorted[-1] - self.sorted[0])) if entries.size else 0

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        """Per part, the mask of all entries that can be nearest."""
        column = self.sorted[:, self.widest]
        near = np.searchsorted((column[1:] + column[:-1]) // 2, parts[:, self.widest])
        first = np.argsort(self.entries[:, self.widest], kind="stable")[near]
        radius = np.sqrt(((parts - self.entries[first]) ** 2).sum(axis=1)).astype(np.int64) + 1
        mask = np.full(len(parts), np.iinfo(np.uint64).max, np.uint64)
        for k in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, k], parts[:, k] - radius, "left")
            high = np.searchsorted(self.sorted[:, k], parts[:, k] + radius, "right")
            mask &= self.masks[high, k] & ~self.masks[low, k]
        return mask

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry (ties to the lower) and squared distance to it."""
        mask = self.candidates(parts)
        index, least = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for number, entry in enumerate(self.entries):
            open_ = np.flatnonzero(mask >> np.uint64(number) & np.uint64(1))
            distance = ((parts[open_] - entry) ** 2).sum(axis=1)
            better = distance < least[open_]
            index[open_[better]], least[open_[better]] = number, distance[better]
        return index, least


def _usable(vector: str) -> Column:
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def _integers(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have ``size`` components, and these as integers."""
    rows = np.flatnonzero(np.asarray(column.value_lengths()) == size)
    flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return rows, np.floor(np.clip(flat * SCALE, -LARGEST, LARGEST)).astype(np.int64)


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Integer codebooks fitted to the ``vector`` column, as an array of part, entry and position.

    They start as the vectors with the smallest ``vec_id``. In every round each part
    goes to its nearest entry, which then becomes the floored mean of its parts; an entry
    without parts stays. Only sums per entry leave the tasks, so what reaches the driver depends
    on the size of the codebooks alone. No vectors give an empty array.
    """
    ids = vectors.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries)
    chosen = vectors.join(F.broadcast(ids), "vec_id").groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    size = len(chosen[0].vector) if chosen else 0
    if not size or size % parts:
        return np.zeros((parts, 0, 0), np.int64)
    _, start = _integers(pa.array([r.vector for r in chosen], pa.list_(pa.float64())), size)
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()

    def sums(books: np.ndarray) -> DataFrame:
        def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = [Codebook(book) for book in books]
            total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for at in range(0, len(batch), BLOCK):
                    _, whole = _integers(batch.column(0).slice(at, BLOCK), size)
                    for p, (search, cut) in enumerate(zip(searches, np.split(whole, parts, axis=1), strict=True)):
                        index, _ = search.nearest(cut)
                        count[p] += np.bincount(index, minlength=len(search.entries))
                        np.add.at(total[p], index, cut)
            part, entry = np.nonzero(count)
            values = np.concatenate([count[part, entry][:, None], total[part, entry]], axis=1)
            place = np.tile(np.arange(values.shape[1]), len(part))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part, values.shape[1])), pa.array(np.repeat(entry, values.shape[1])),
                                              pa.array(place), pa.array(values.reshape(-1))], ["part", "entry", "place", "value"])

        return vectors.select("vector").mapInArrow(kernel, "part long, entry long, place long, value long")

    for _ in range(rounds):
        found = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for part, entry, place, value in sums(books).groupBy("part", "entry", "place").agg(F.sum("value")).collect():
            found[part, entry, place] = value
        used = found[:, :, 0] > 0
        books[used] = found[used][:, 1:] // found[used][:, :1]
    return books


def compress(vector: Column | str, books: np.ndarray) -> Column:
    """``code`` (two hexadecimal digits per part) and ``error`` (squared distance to what the code stands for, in steps).

    Both are null for a vector of another length than the codebooks'.
    """
    parts, size = len(books), books.shape[0] * books.shape[2]

    @F.arrow_udf("code string, error long")
    def codes(column: pa.Array) -> pa.Array:
        searches = [Codebook(book) for book in books]
        text, total = np.full(len(column), None, object), np.zeros(len(column), np.int64)
        for at in range(0, len(column) if size else 0, BLOCK):
            rows, whole = _integers(column.slice(at, BLOCK), size)
            found = [search.nearest(cut) for search, cut in zip(searches, np.split(whole, parts, axis=1), strict=True)]
            digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            text[rows + at] = [digits[k:k + 2 * parts] for k in range(0, len(digits), 2 * parts)]
            total[rows + at] = sum(distance for _, distance in found)
        missing = np.equal(text, None)
        return pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(total, mask=missing.astype(bool))], ["code", "error"])

    return codes.asNondeterministic()(vector)  # measured once, though two fields are read


def restore(code: Column | str, books: np.ndarray) -> Column:
    """The vector that a code stands for; null for null."""
    @F.arrow_udf("array<double>")
    def vectors(column: pa.Array) -> pa.Array:
        pick = np.arange(len(books))
        return pa.array([None if c is None else (books[pick, list(bytes.fromhex(c))] / SCALE).reshape(-1) for c in column.to_pylist()], pa.list_(pa.float64()))

    return vectors(code)


def compressed_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of the rows of ``vectors`` (vec_id, embedding, label), with what each label loses.

    Rows whose embedding is null or holds null or non-finite components are left out. Returns
    vec_id, code, error, label_error (sum of errors of rows with an equal label, null being one)
    and codebooks_sha256 (digest of all codebook integers, comma-joined). Embeddings of another length
    than that of the smallest vec_id, or one that 8 does not divide, have null code and error; repeated
    rows are coded each; no rows give no rows.
    """
    ship_package(vectors.sparkSession)
    work_dir(vectors.sparkSession)
    usable = vectors.where(_usable("embedding")).select("vec_id", "label", F.col("embedding").alias("vector"))
    books = fit_codebooks(usable)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    coded = usable.select("vec_id", "label", compress("vector", books).alias("found")).select("vec_id", "label", "found.*").checkpoint()
    totals = checked_broadcast(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings."""
    return compressed_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
