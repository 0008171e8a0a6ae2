"""Format conversations with a chat template and find each turn in the result.

The template is a black box that renders a list of turns. Successive prefixes of
a conversation are rendered; what each adds to the output before it is the span of
its last turn. A template that changes earlier output is detected that way. A
second render with a one-character text shows where in the span the text lies.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

Turns = list[tuple[str, str]]
PROBE = "\ue000"
CONTROL = r"\\|###|</turn>"  # what the template must not meet inside a text
SCHEMA = ("conv_id long, formatted string, spans array<struct<start: int, end: int, text_start: int, text_end: int, trained: boolean>>, "
          "rewrites_history boolean")


def marked_turns(turns: Turns) -> str:
    """The default template: ``### role: text</turn>``, with a backslash before control strings inside roles and texts."""
    escape = lambda text, strings: re.sub(strings, lambda m: "\\" + m[0], text)
    return "".join(f"### {escape(role, CONTROL + '|:')}: {escape(text, CONTROL)}</turn>\n" for role, text in turns)


def unescape(text: str, strings: str = CONTROL) -> str:
    return re.sub(rf"\\({strings})", r"\1", text)


def read_turns(formatted: str) -> Turns:
    """The turns of a text written by ``marked_turns``."""
    turn = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.S)
    return [(unescape(m[1], CONTROL + "|:"), unescape(m[2])) for m in turn.finditer(formatted)]


def locate_turns(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """The rendered conversation, per turn its span and that of its text, and whether the template rewrote earlier output.

    After a rewrite, the span starts where the output begins to differ.
    """
    before, spans, rewrites = template([]), [], False
    for k, (role, _) in enumerate(turns, 1):
        now, probe = template(turns[:k]), template([*turns[:k - 1], (role, PROBE)])
        start = len(before)
        if not now.startswith(before):
            rewrites = True
            start = next((i for i, (a, b) in enumerate(zip(before, now, strict=False)) if a != b), min(len(before), len(now)))
        place = probe.rfind(PROBE)
        spans.append((start, len(now), place, len(now) - (len(probe) - place - 1)) if place >= 0 else (start, len(now), start, start))
        before = now
    return before, spans, rewrites


def format_conversations(conversations: DataFrame, template: Callable[[Turns], str] = marked_turns, trained_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation with the spans of its turns, in code points.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; rows are ordered by turn,
    ties by role and text; null roles and texts are empty; repeated rows are turns
    each. ``trained`` marks the texts of ``trained_role``, the loss mask. A
    conversation is one training example, so its turns meet in one row. No rows
    give no rows.
    """
    ship_package(conversations.sparkSession)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["start", "end", "text_start", "text_end"]
        kind = pa.list_(pa.struct([*[(n, pa.int32()) for n in names], ("trained", pa.bool_())]))
        for batch in batches:
            rows = []
            for conv_id, turns in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                formatted, spans, rewrites = locate_turns([(t["role"], t["text"]) for t in turns], template)
                rows.append((conv_id, formatted, [dict(zip(names, s, strict=True), trained=t["role"] == trained_role)
                                                  for s, t in zip(spans, turns, strict=True)], rewrites))
            ids, texts, spans, rewrites = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, kind), pa.array(rewrites, pa.bool_())],
                                             ["conv_id", "formatted", "spans", "rewrites_history"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .mapInArrow(kernel, SCHEMA))


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What a formatted table holds, read back from its texts and loss mask, as sizes and digests per conversation."""
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["text_start"]:s["text_end"]]) for s in spans if s["trained"])
                digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
                rows.append((conv_id, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(text)))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "spans").mapInArrow(
        kernel, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
