"""Vector codes, byte-level tokens and target-like draws against plain versions, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tessera.llm import byte_pairs, target_sampling, vector_codes

DOCS = "doc_id long, text string, ids string, rank long, weight double, n_words string"  # names that the jobs use themselves
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(["the ", "River", " don't", "'s", " we'll ", "é", "漢字 ", "😀", "\n\n", "  ", " 12", "-", "　", "\x1c", "don''t "]) for _ in range(n))


def table(spark, folder, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return [None, "", " \n ", "one", "'s", "a  'll x", "x" * 30_000, "ab" * 5_000 + " " * 3_000, *(made_up(s, 60 + 40 * s) for s in range(60)), made_up(3, 9), made_up(3, 9)]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    out = str(tmp_path_factory.mktemp("texts"))
    table(spark, out, "documents", [*((i, t, "x", 1, 0.5, "y") for i, t in enumerate(texts)), (9, texts[9], "x", 1, 0.5, "y")], DOCS)
    table(spark, out, "benchmark", [(k, t) for k, t in enumerate(["the river don t", None, "", "River river we ll the the", made_up(4, 30)])], "item_id long, text string")
    return out


def test_tokens_equal_the_tokenizer_library(spark, texts, folder):
    import tiktoken

    ranks = byte_pairs.read_ranks(os.environ["TOKENIZER_DIR"])
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_pairs.parse_ranks(ranks), special_tokens={})
    wanted = Counter()
    for i, text in [*enumerate(texts), (9, texts[9])]:
        ids = library.encode_ordinary(text or "")
        wanted[i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, byte_pairs.document_tokens(spark, folder).collect())) == wanted

    encoded = byte_pairs.encode_texts(spark.read.parquet(f"{folder}/documents.parquet").where("doc_id > 2"), ranks)
    for row in encoded.collect():  # every id alone gives back its stretch of the text
        ends = np.frombuffer(row.ends, "<u4").tolist()
        data = texts[row.doc_id].encode()
        assert [data[a:b] for a, b in zip([0, *ends], ends, strict=False)] == library.decode_tokens_bytes(np.frombuffer(row.ids, "<u4").tolist())


def test_draw_equals_a_plain_version(spark, texts, folder):
    def features(text: str | None) -> tuple[int, list[int]]:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        return len(words), [crc32(x.encode()) % 10_000 for x in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]

    rows = [*enumerate(texts), (9, texts[9])]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found = [(i, *features(t)) for i, t in rows]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    total, wanted = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total + 10_000) / ((s[b] + 1) * (wanted + 10_000)))) for b in s}
    scored = []
    for i, n_words, buckets in found:
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words >= 20))
    fit = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0]))
    drawn = {k + 1: r[:4] for k, r in enumerate(fit[:25 * len(fit) // 100])}
    result = target_sampling.documents_like_benchmark(spark, folder).collect()
    assert Counter(r[:4] for r in result) == Counter(r[:4] for r in scored)
    assert {r.rank: r[:4] for r in result if r["rank"]} == drawn and len(drawn) > 10


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(5, 16))
    near = [[float(np.float32(x)) for x in centres[k % 5] + pick.normal(size=16) / 5] for k in range(400)]
    rows = [(1000 - k, v, None if k % 7 == 0 else k % 5) for k, v in enumerate(near)]
    return [*rows, (3, None, 1), (4, [*near[0][:15], None], 1), (5, [*near[0][:15], math.nan], 1), (6, [*near[0][:15], -math.inf], 2), (2000, near[0], 9), (2001, near[0], 9)]


def test_codes_equal_exhaustive_search(spark, vectors, tmp_path):
    table(spark, tmp_path, "embeddings", vectors, "vec_id long, embedding array<float>, label int")
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in vectors if v and all(x is not None and math.isfinite(x) for x in v))
    cut = lambda v: [v[k:k + 2] for k in range(0, 16, 2)]
    books = [[cut(v)[p] for _, v, _ in kept[:16]] for p in range(8)]
    measure = lambda p, x: min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), k) for k, c in enumerate(books[p]))
    for _ in range(6):
        chosen = [[[] for _ in range(16)] for _ in range(8)]
        for _, v, _ in kept:
            for p, x in enumerate(cut(v)):
                chosen[p][measure(p, x)[1]].append(x)
        books = [[[sum(c) // len(own) for c in zip(*own, strict=True)] if own else old for own, old in zip(chosen[p], books[p], strict=True)] for p in range(8)]
    found = [(i, [measure(p, x) for p, x in enumerate(cut(v))], label) for i, v, label in kept]
    lost = Counter()
    for _, parts, label in found:
        lost[label] += sum(d for d, _ in parts)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    wanted = {(i, "".join(f"{k:02x}" for _, k in parts), sum(d for d, _ in parts), lost[label], digest) for i, parts, label in found}
    assert set(map(tuple, vector_codes.embedding_codes(spark, str(tmp_path)).collect())) == wanted


def test_a_search_leaves_few_candidates_and_restores_near_vectors(spark):
    pick = np.random.default_rng(2)
    entries, parts = pick.integers(-5000, 5000, (64, 8)), pick.integers(-5000, 5000, (500, 8))
    book = vector_codes.Codebook(entries)
    index, least = book.nearest(parts)
    every = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert index.tolist() == every.argmin(axis=1).tolist() and least.tolist() == every.min(axis=1).tolist()
    assert np.bitwise_count(book.candidates(entries)).mean() < 2
    frame = spark.createDataFrame([([0.5, -0.25],), ([0.5],)], "vector array<double>")
    books = np.array([[[2048], [0]], [[0], [-1024]]])
    rows = frame.select(vector_codes.compress("vector", books).alias("c")).select("c.*", vector_codes.restore("c.code", books).alias("back")).collect()
    assert [tuple(r) for r in rows] == [("0001", 0, [0.5, -0.25]), (None, None, None)]


def test_no_rows_give_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    assert target_sampling.draw_like_target(none, none).count() == 0
    assert byte_pairs.encode_texts(none, byte_pairs.read_ranks(os.environ["TOKENIZER_DIR"])).count() == 0
    assert vector_codes.compressed_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
