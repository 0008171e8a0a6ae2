"""Pack tokenised documents into fixed training windows with little padding.

A long document fills whole windows by itself. What remains of each document is
packed in groups by Karmarkar-Karp differencing: partial partitions are merged
so that their imbalances oppose each other, which gives windows of nearly equal
length. When a window overflows, the number of windows rises; when that would
leave too much padding, remainders are cut into shorter pieces and packed again.

Packing happens where the texts are read, so neither texts nor ids are shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package

GROUP = 1024  # documents whose remainders are packed together
SPARE = 0.01  # share of extra windows allowed before remainders are cut
MOST_CACHED = 500_000  # words whose ids a worker remembers, about 100 MB
OFTEN = 3  # uses from which a word stays remembered after a task
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window (0 to ``windows`` - 1) of each item, with nearly equal sums."""
    left, right = [0] * (len(sizes) + 1), [0] * (len(sizes) + 1)  # node 0 is empty, 1 to n are the items
    heap = []
    for item, size in enumerate(sizes.tolist(), 1):
        sums, nodes = np.zeros(windows, np.int64), np.zeros(windows, np.int64)
        sums[-1], nodes[-1] = size, item
        heap.append((-size, item, sums, nodes))
    heapq.heapify(heap)
    order = len(sizes)
    while len(heap) > 1:  # merge the two partitions with the largest imbalance, the large sums of one with the small of the other
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, other, others = heap[0]
        sums, others = sums + other[::-1], others[::-1]
        both = np.flatnonzero((nodes > 0) & (others > 0))
        merged = np.maximum(nodes, others)
        merged[both] = np.arange(len(left), len(left) + len(both))
        left += nodes[both].tolist()
        right += others[both].tolist()
        by_sum = np.argsort(sums, kind="stable")
        sums = sums[by_sum] - sums[by_sum[0]]
        order += 1
        heapq.heapreplace(heap, (-int(sums[-1]), order, sums, merged[by_sum]))
    out = np.zeros(len(sizes), np.int64)
    for window, node in enumerate(heap[0][3].tolist() if heap else []):
        stack = [node]
        while stack:
            node = stack.pop()
            if node > len(sizes):
                stack += left[node], right[node]
            elif node:
                out[node - 1] = window
    return out


def pack(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of the items and their windows: item, start in the item, length, window; no window exceeds ``capacity``."""
    best = -(-int(sizes.sum()) // capacity)
    longest = -(-capacity // 4)  # pieces of up to a quarter window nearly always fit without padding
    while True:
        parts = -(-sizes // longest)
        item = np.repeat(np.arange(len(sizes)), parts)
        start = (np.arange(len(item)) - np.repeat(np.cumsum(parts) - parts, parts)) * longest
        length = np.minimum(longest, sizes[item] - start)
        windows = best
        while windows <= best * (1 + SPARE) + 1 or longest <= 1:
            window = differencing(length, windows)
            if np.bincount(window, length, windows).max(initial=0) <= capacity:
                return item, start, length, window
            windows += 1
        longest //= 2


class Encoder:
    """Token ids of texts, remembered by word.

    If the tokenizer never joins characters across a space or line feed, a text's
    ids are those of its words in order. With any other tokenizer, whole texts are encoded.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer_json), end_id
        words = "", "One", "word,", "two's", "", "12", "é", "x."
        self.by_word = all(self._ids([mark.join(words)])[0] == sum(self._ids(list(words)), []) for mark in " \n")
        self._remember([], np.zeros(0, np.uint32), np.zeros(0, np.int64))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        few = (texts[k:k + 64] for k in range(0, len(texts), 64))  # the library's results are many times larger than their ids
        return [e.ids for part in few for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def _remember(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        encoder = self

        class Codes(dict):
            def __missing__(self, word: str) -> int:
                encoder.new.append(word)
                self[word] = len(self) + 1  # 0 stands for the end of a document
                return self[word]

        self.codes, self.new = Codes(zip(words, range(1, len(words) + 1), strict=True)), []
        self.ids, self.ends = np.append(np.uint32(self.end_id), ids), np.cumsum([0, 1, *lengths])
        self.uses = np.zeros(len(words) + 1, np.int64)

    def forget_rare(self) -> None:
        """Keep only words that were used often; most words of a table are used once."""
        words = [(w, code) for w, code in self.codes.items() if self.uses[code] >= OFTEN]
        codes = np.array([code for _, code in words], np.int64)
        lengths = self.ends[codes + 1] - self.ends[codes]
        self._remember([w for w, _ in words], self._gather(codes, lengths), lengths)

    def _gather(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.ids[np.repeat(self.ends[codes] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]

    def _new_ids(self) -> list[list[int]]:
        """Ids of the new words. Many words go in one text, parted by a digit; words with that digit go alone."""
        mark, found = self._ids(["0"])[0], {}
        joined = [w for w in self.new if "0" not in w] if len(mark) == 1 else []
        groups = [joined[k:k + 256] for k in range(0, len(joined), 256)]
        for group, flat in zip(groups, self._ids([" 0 ".join(g) for g in groups]), strict=True):
            flat.append(mark[0])
            ends = [k for k, i in enumerate(flat) if i == mark[0]]
            if len(ends) == len(group):
                found.update(zip(group, (flat[a + 1:b] for a, b in zip([-1, *ends], ends, strict=False)), strict=True))
        alone = [w for w in self.new if w not in found]
        found.update(zip(alone, self._ids(alone), strict=True))
        return [found[w] for w in self.new]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, the end id last."""
        if not self.by_word:
            return [np.array([*ids, self.end_id], np.uint32) for ids in self._ids(texts)]
        if len(self.codes) > MOST_CACHED:
            self.forget_rare()
        codes, counts = [], []
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            codes += [np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words)), [0]]
            counts.append(len(words) + 1)
        if self.new:
            found = self._new_ids()
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, lengths.sum())])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.new.clear()
        codes = np.concatenate([np.zeros(0, np.int64), *codes])
        uses = np.bincount(codes, minlength=len(self.ends) - 1)
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        lengths = self.ends[codes + 1] - self.ends[codes]
        ids, before = self._gather(codes, lengths), np.cumsum(lengths) - lengths
        last = np.cumsum(counts) - 1
        return np.split(ids, (before[last] + 1)[:-1]) if texts else []


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end_id: int) -> Encoder:
    """One encoder per Python worker, so that later tasks find the frequent words of earlier ones."""
    return Encoder(tokenizer_json, end_id)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Training windows of at most ``capacity`` token ids from ``doc_id`` and ``text``.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens (all ids of the
    document with the end id), sequence_id and offset (its place in the window,
    gapless from 0). Every id lies in one piece. A null or empty text is just the
    end id; repeated rows are packed each; no rows give no windows.
    """
    ship_package(docs.sparkSession)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json, end_id)
        window = TaskContext.get().partitionId() << 32
        waiting: list[tuple[int | None, int, np.ndarray, int]] = []
        ready: list[tuple] = []

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in (c.split()[0] for c in SCHEMA.split(", "))])
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces, strict=True), schema, strict=True)], schema=schema)

        def packed() -> Iterator[tuple]:
            item, start, length, place = pack(np.array([len(w[2]) for w in waiting], np.int64), capacity)
            filled = dict.fromkeys(place.tolist(), 0)
            for i, a, n, p in zip(item.tolist(), start.tolist(), length.tolist(), place.tolist(), strict=True):
                doc_id, before, ids, total = waiting[i]
                yield doc_id, before + a, n, ids[a:a + n].tobytes(), total, window + p, filled[p]
                filled[p] += n

        for batch in batches:
            for at in range(0, len(batch), GROUP):
                part = batch.slice(at, GROUP)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    whole = len(ids) // capacity * capacity
                    if whole:
                        ready += [(doc_id, a, capacity, ids[a:a + capacity].tobytes(), len(ids), window + a // capacity, 0)
                                  for a in range(0, whole, capacity)]
                        window += whole // capacity
                    if whole < len(ids):
                        waiting.append((doc_id, whole, ids[whole:].copy(), len(ids)))
                    if len(waiting) == GROUP:
                        pieces = list(packed())
                        ready += pieces
                        window = max(p[5] for p in pieces) + 1
                        waiting.clear()
                    if len(ready) >= GROUP:
                        yield rows(ready)
                        ready.clear()
        if waiting:
            ready += packed()
        if ready:
            yield rows(ready)
        encoder.forget_rare()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(kernel, SCHEMA)


def read_tokenizer(folder: str, name: str = "word_bpe_49k.json") -> str:
    """The definition of a tokenizer, to be sent to the tasks."""
    with open(f"{folder}/{name}", encoding="utf-8") as file:
        return file.read()


def document_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in windows of 2048 ids, each piece with a checksum of its ids; the tokenizer is in ``$TOKENIZER_DIR``."""
    import os

    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer(os.environ["TOKENIZER_DIR"]))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
