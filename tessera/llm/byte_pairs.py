"""Byte-level BPE: encoding by vectorised pre-tokenisation and cached pair merging, and decoding.

The split pattern of the vocabulary is a small automaton over classes of code
points. Every class acts on the states as a transition function, and functions
compose associatively, so a text is cut into equal rows that are scanned side by
side; composing the functions of whole rows then gives the state in which each row
begins. The slices found are merged once each and remembered.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tessera.llm.words import row_groups
from tessera.session import ship_package

GROUP_BYTES = 1 << 20  # text split at a time
MOST_CACHED = 1 << 17  # slices that a task remembers
LONGEST_CACHED = 64  # bytes of the longest slice remembered
DROPPED = 0x110000  # stands between texts; no code point

# Classes of code points. The last four depend on what follows.
LETTER, NUMBER, OTHER, SPACE, LAST_BLANK, LAST_SPACE, SHORT_FORM, LONG_FORM, BREAK = range(9)
# States: what the token so far is. READY: any next code point begins a token.
READY, LETTERS, NUMBERS, OTHERS, SPACES, BLANK, ONE_MORE, TWO_MORE = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a token begins, by state and class."""
    follow = np.zeros((8, 9), np.uint8)
    begins = np.ones((8, 9), bool)
    for kind, state in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (SPACE, SPACES)):
        follow[:, kind] = state
        begins[state, kind] = False
    begins[BLANK, [LETTER, NUMBER, OTHER]] = False  # one blank belongs to the word after it
    follow[:, LAST_BLANK] = BLANK
    for kind, state in ((SHORT_FORM, ONE_MORE), (LONG_FORM, TWO_MORE)):  # 's or 're, unless the apostrophe continues a token
        follow[:, kind] = state
        follow[[OTHERS, BLANK], kind] = OTHERS
        begins[[OTHERS, BLANK], kind] = False
    follow[ONE_MORE, LETTER], follow[TWO_MORE, LETTER] = READY, ONE_MORE
    begins[[ONE_MORE, TWO_MORE], LETTER] = False
    return follow, begins


_FOLLOW, _BEGINS = _automaton()


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE of every code point, by the Unicode tables of the tokenizer library."""
    import tiktoken

    points = np.r_[0:0xD800, 0xE000:0x110000].astype(np.uint32)
    text = points.tobytes().decode("utf-32-le")
    classes = np.full(DROPPED + 1, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        single = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(single.encode_ordinary(text)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    classes[DROPPED] = BREAK
    return classes


def token_starts(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether a token begins at each code point; texts are parted by ``DROPPED``, which also ends the last one."""
    kinds = classes[points]
    after, later = np.append(points[1:], DROPPED), np.append(points[2:], [DROPPED] * 2)[:len(points)]
    last = (kinds == SPACE) & (classes[after] != SPACE) & (after != DROPPED)
    quote = points == ord("'")
    short = quote & np.isin(after, [ord(c) for c in "stmd"])
    long = quote & (((after == ord("r")) | (after == ord("v"))) & (later == ord("e")) | (after == ord("l")) & (later == ord("l")))
    kinds[last] = LAST_SPACE
    kinds[last & (points == ord(" "))] = LAST_BLANK
    kinds[short], kinds[long] = SHORT_FORM, LONG_FORM

    width = max(1, int(len(kinds) ** 0.5))
    rows = -(-len(kinds) // width)
    table = np.full(rows * width, BREAK, np.uint8)
    table[:len(kinds)] = kinds
    steps = np.ascontiguousarray(table.reshape(rows, width).T)
    row_function = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))  # composed over each row: end state by start state
    for step in steps:
        row_function = _FOLLOW[row_function, step[:, None]]
    state = np.zeros(rows, np.uint8)
    for row in range(1, rows):
        state[row] = row_function[row - 1, state[row - 1]]
    begins = np.empty((width, rows), bool)
    for at, step in enumerate(steps):
        begins[at] = _BEGINS[state, step]
        state = _FOLLOW[state, step]
    return begins.T.reshape(-1)[:len(kinds)]


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one slice: the neighbouring pair of lowest rank, leftmost first, is merged until none has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    end = list(range(1, size + 1))  # where the part that begins here ends; 0 once merged into another
    before = list(range(-1, size - 1))
    heap = [(ranks[piece[a:a + 2]], a, a + 2) for a in range(size - 1) if piece[a:a + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, a, stop = heapq.heappop(heap)
        middle = end[a]
        if not middle or middle >= size or end[middle] != stop:
            continue
        end[a], end[middle] = stop, 0
        if stop < size:
            before[stop] = a
            if (rank := ranks.get(piece[a:end[stop]])) is not None:
                heapq.heappush(heap, (rank, a, end[stop]))
        if a and (rank := ranks.get(piece[before[a]:stop])) is not None:
            heapq.heappush(heap, (rank, before[a], stop))
    ids, a = [], 0
    while a < size:
        ids.append(ranks[piece[a:end[a]]])
        a = end[a]
    return ids


class _Merged(dict):
    """Ids of slices as little-endian unsigned 32-bit integers, remembered for short slices up to a fixed number."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        ids = np.array(merge_pairs(piece, self.ranks), "<u4").tobytes()
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= MOST_CACHED:
                self.clear()
            self[piece] = ids
        return ids


def parse_ranks(definition: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from the lines of a rank file."""
    pairs = (line.split() for line in definition.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of ``text`` per row of ``docs``, by the content of a rank file.

    Returns doc_id, ids (little-endian unsigned 32-bit) and ends (for every id,
    the offset in the text's UTF-8 bytes at which it ends, coded likewise), so any
    run of ids can be traced to its place. Special tokens are ordinary text. Null and
    empty texts have no ids; repeated rows are encoded each; no rows give no rows.
    Memory grows with the longest single text, not with the table.
    """
    ship_package(docs.sparkSession)
    classes = code_point_classes()

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = _Merged(parse_ranks(ranks))
        sizes = np.zeros(max(merged.ranks.values(), default=0) + 1, np.uint32)
        for token, rank in merged.ranks.items():
            sizes[rank] = len(token)
        for batch in batches:
            for first, count in row_groups(batch.column(1), GROUP_BYTES):
                part = batch.slice(first, count)
                texts = [t or "" for t in part.column(1).to_pylist()]
                points = np.full(sum(map(len, texts)) + count, DROPPED, np.uint32)
                at = 0
                for text in texts:
                    points[at:at + len(text)] = np.frombuffer(text.encode("utf-32-le"), np.uint32)
                    at += len(text) + 1
                begins = token_starts(points, classes)
                real = points < DROPPED
                widths = real + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
                widths[~real] = 0
                cuts = (np.cumsum(widths) - widths)[begins]  # byte offsets of tokens and of the ends of texts
                lasts = np.flatnonzero(~real[begins]).tolist()
                cuts = cuts.tolist()
                data = "".join(texts).encode()
                ids, low = [], 0
                for last in lasts:
                    own = cuts[low:last + 1]
                    ids.append(b"".join([merged[data[a:b]] for a, b in zip(own, own[1:], strict=False)]))
                    low = last + 1
                ends = [np.cumsum(sizes[np.frombuffer(x, "<u4")], dtype="<u4").tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(ends, pa.binary())], ["doc_id", "ids", "ends"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(kernel, "doc_id long, ids binary, ends binary")


def decode(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that token ids stand for; null for null. An id outside the vocabulary is an error."""
    @F.arrow_udf(BinaryType())
    def texts(column: pa.Array) -> pa.Array:
        tokens = _tokens(ranks)
        return pa.array([None if x is None else b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in column.to_pylist()], pa.binary())

    return texts(ids)


@lru_cache(maxsize=1)
def _tokens(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(ranks).items()}


def read_ranks(folder: str, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The content of a rank file, to be sent to the tasks."""
    with open(f"{folder}/{name}", "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of ids, and digests of the ids and of the decoded bytes.

    The vocabulary is in ``$TOKENIZER_DIR``."""
    import os

    ranks = read_ranks(os.environ["TOKENIZER_DIR"])
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(decode("ids", ranks), 256).alias("decoded_sha256"))
