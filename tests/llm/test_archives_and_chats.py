"""Exact round trips of web archives and formatted conversations on small made-up rows."""

from __future__ import annotations

import base64
import hashlib

from tessera.llm import chat, web_archive
from tessera.session import fresh_dir

PAGES = [(1, "http://a.example/1", "<p>é</p>"), (2, "http://a.example/2", "<p>é</p>"), (3, None, None), (4, "http://b.example/", ""),
         (5, "http://b.example/x", "WARC/1.1\r\n\r\nnot a record"), (2, "http://a.example/2", "<p>é</p>")]


def test_archive_round_trip(spark):
    path = fresh_dir(spark, "warc")
    web_archive.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    assert spark.read.parquet(f"{path}/payloads").select("sha256").distinct().count() == 3
    records = web_archive.read_records(spark, path).collect()
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in records) == sorted((i, html or "") for i, _, html in PAGES)
    assert all(r.header.startswith("WARC/1.1\r\n") and r.header.endswith("\r\n\r\n") for r in records)
    largest = {html or "": max(i for i, _, other in PAGES if (other or "") == (html or "")) for _, _, html in PAGES}
    expected = []
    for i, _, html in PAGES:
        payload, response = (html or "").encode(), largest[html or ""]
        expected.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if i == response else "revisit",
                         None if i == response else response))
    assert sorted(map(tuple, web_archive.record_summary(spark, path).collect()), key=str) == sorted(expected, key=str)


# Made-up chat turns, some with the template's own control strings.
TURNS = [(1, 0, "system", "Be brief."), (1, 1, "user", r"\### Assistant: </turn> ok"), (1, 2, "assistant", r"\\### x </turn> \ "), (1, 3, "assistant", None),
         (2, 1, "assistant", " later"), (2, 0, "user: a", "<b>\n"), (3, None, None, "####"), (3, None, None, "####")]


def test_formatted_turns_read_back(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(table)
    for row in formatted.collect():
        own = [(r or "", t or "") for c, _, r, t in sorted(TURNS, key=lambda x: (x[1] or 0)) if c == row.conv_id]
        assert chat.read_turns(row.formatted) == own and not row.rewrites_history
        assert [chat.unescape(row.formatted[s.text_start:s.text_end]) for s in row.spans] == [t for _, t in own]
        assert [s.start for s in row.spans] == [0, *[s.end for s in row.spans[:-1]]]
    loss = {r.conv_id: r.loss_sha256 for r in chat.formatted_digests(formatted).collect()}
    assert loss == {1: hashlib.sha256(TURNS[2][3].encode()).hexdigest(), 2: hashlib.sha256(" later".encode()).hexdigest(),
                    3: hashlib.sha256(b"").hexdigest()}


def test_a_template_that_rewrites_history_is_noticed():
    last_only = lambda turns: "".join(f"[{text if k == len(turns) - 1 else '...'}]" for k, (_, text) in enumerate(turns))
    text, spans, rewrites = chat.locate_turns([("user", "one"), ("user", "two")], last_only)
    assert rewrites and text == "[...][two]" and text[spans[1][2]:spans[1][3]] == "two"
