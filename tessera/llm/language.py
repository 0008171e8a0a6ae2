"""Language of whole texts by prediction by partial matching.

For every language a tree of byte contexts of up to three bytes holds what
followed them in labelled texts. A byte unseen in a context costs an escape and is
looked up in the next shorter one. With these statistics frozen, the code length
of a text in each language is exact, and the shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import text_bytes
from tessera.session import ship_package

TRAIN_TEXTS = 2000  # labelled texts per language that the trees are built from, chosen by hash
LEAST_SEEN = 8  # a three-byte context seen less often is left to the two-byte one
SLICE = 1 << 18


def _histories(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes one, two and three places before each byte; 0 before the start of a text."""
    out = []
    for back in (1, 2, 3):
        before = np.zeros_like(data)
        before[back:] = data[:-back]
        for k in range(back):
            before[(starts + k)[starts + k < len(data)]] = 0
        out.append(before)
    return tuple(out)


def count_sequences(texts: DataFrame) -> DataFrame:
    """``lang``, ``sequence`` (four bytes as an integer, the last one being coded) and ``n`` over all texts."""
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, a, b in zip(batch.column(0).to_pylist(), offsets[:-1], offsets[1:], strict=True):
                if b > a:
                    own = data[a:b].astype(np.int64)
                    one, two, three = _histories(own, np.zeros(1, np.int64))
                    by_lang.setdefault(lang, []).append(three << 24 | two << 16 | one << 8 | own)
            for lang, parts in by_lang.items():
                found, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)], ["lang", "sequence", "n"])

    counts = texts.select("lang", "text").mapInArrow(kernel, "lang string, sequence long, n long")
    return counts.groupBy("lang", "sequence").agg(F.sum("n").alias("n"))


class ContextTrees:
    """Code lengths in bits of every byte after every kept context, for all languages at once."""

    def __init__(self, langs: np.ndarray, sequences: np.ndarray, counts: np.ndarray):
        self.langs, lang = np.unique(langs, return_inverse=True)
        used = np.unique(np.concatenate([sequences >> shift & 255 for shift in (0, 8, 16, 24)]))
        self.symbol = np.full(256, len(used), np.int64)  # the last symbol stands for all bytes never seen
        self.symbol[used] = np.arange(len(used))
        a = self.size = len(used) + 1
        three, two, one, own = (self.symbol[sequences >> shift & 255] for shift in (24, 16, 8, 0))
        long_context = (three * a + two) * a + one
        kept = np.flatnonzero(np.bincount(long_context, counts, a ** 3) >= LEAST_SEEN)
        # A context is a row: first all of two bytes, then the kept ones of three.
        self.row = np.tile(np.arange(a * a, dtype=np.int32), a)
        self.row[kept] = a * a + np.arange(len(kept), dtype=np.int32)
        self.bits = np.empty((a * a + len(kept), a, len(self.langs)), np.float32)
        for k in range(len(self.langs)):
            mine = lang == k
            n, s, o, t = counts[mine], own[mine], one[mine], two[mine]
            table = lambda context, rows: np.bincount(context * a + s, n, rows * a).reshape(rows, a)
            escape = lambda seen, lower: self._level(seen, lower)
            p = escape(table(np.zeros_like(s), 1), np.full((1, a), 1 / 256))
            p = escape(table(o, a), np.broadcast_to(p, (a, a)))
            p = escape(table(t * a + o, a * a), np.tile(p, (a, 1)))
            rows = self.row[long_context[mine]] - a * a
            deep = rows >= 0
            seen = np.bincount(rows[deep] * a + s[deep], n[deep], len(kept) * a).reshape(-1, a)
            self.bits[:a * a, :, k] = -np.log2(p)
            self.bits[a * a:, :, k] = -np.log2(escape(seen, p[kept % (a * a)]))

    @staticmethod
    def _level(seen: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Probabilities in a context: its own counts, or an escape to the shorter context."""
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        weight = np.maximum(total + kinds, 1)
        return np.where(seen > 0, seen / weight, np.where(total > 0, kinds / weight, 1) * lower)

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text in each language."""
        out = np.zeros((len(offsets) - 1, len(self.langs)))
        full = np.flatnonzero(np.diff(offsets))
        starts, end = offsets[full], int(offsets[-1])
        for at in range(int(offsets[0]), end, SLICE):
            stop, lead = min(at + SLICE, end), max(at - 3, int(offsets[0]))
            part = data[lead:stop]
            inside = starts[np.searchsorted(starts, lead):np.searchsorted(starts, stop)] - lead
            one, two, three = (self.symbol[x] for x in _histories(part, inside))
            rows = self.row[(three * self.size + two) * self.size + one]
            bits = self.bits[rows, self.symbol[part]][at - lead:]
            first = int(np.searchsorted(starts, at, "right")) - 1
            begins = starts[first + 1:np.searchsorted(starts, stop)] - at
            sums = np.add.reduceat(bits, np.concatenate([[0], begins]), axis=0, dtype=np.float64)
            out[full[first:first + len(sums)]] += sums
        return out


def fit_languages(labelled: DataFrame) -> ContextTrees | None:
    """Context trees from ``text`` and ``lang``, at most about ``TRAIN_TEXTS`` texts per language; None without any."""
    known = labelled.where("lang is not null and text is not null and text != ''").select("lang", "text")
    share = known.groupBy("lang").count().select("lang", (F.lit(TRAIN_TEXTS) / F.col("count")).alias("share"))
    # One row per language; the trees hold all languages on the driver as well.
    chosen = known.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    table = count_sequences(chosen).toPandas()
    return ContextTrees(table.lang.to_numpy(str), table.sequence.to_numpy(), table.n.to_numpy()) if len(table) else None


def predict_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Per row of ``docs``: doc_id, ``lang_pred`` and ``score``, the language's posterior probability.

    Only ``text`` is looked at. Null texts and those without a letter give
    ``und`` with score 0, as do all texts without trees. Ties go to the first
    language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = ["und"] * len(batch), np.zeros(len(batch))
            if shared.value is not None and len(batch):
                bits = shared.value.code_lengths(*text_bytes(batch.column(1)))
                best = bits.argmin(axis=1)
                posterior = 1 / np.exp2(np.minimum(bits.min(axis=1, keepdims=True) - bits, 0)).sum(axis=1)
                letters = np.array(batch.column(2).to_pylist(), bool)
                langs = np.where(letters, shared.value.langs[best], "und").tolist()
                scores = np.where(letters, posterior, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), "text", has_letter.alias("letters")).mapInArrow(
        kernel, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by checksum of the id, is held out of the fit."""
    ship_package(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
