"""Find credentials in texts with a trigram index over the rules' patterns.

From each rule's pattern comes a Boolean trigram query: any text that matches
must hold all trigrams of at least one clause. An inverted index lists the
documents of each such trigram; intersecting the lists leaves the candidates on
which the pattern itself runs. A pattern without a mandatory trigram, such as a
run of hex digits, is checked on every text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checked_broadcast, work_dir


class Rule(NamedTuple):
    pattern: str
    value: int  # the group that holds the secret itself; it ends the match
    least: int  # a shorter value is no secret


KEY_LINE = r"%s [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----"
BREAK = r"""(?:\\[nrt]|[\x20\t\r\n"'>#*,|+])*+"""  # between the lines of a key, also where it stands in quoted code
# A private key runs to its END line. Without one it ends with its base64 lines; the last of them may be short.
PRIVATE_KEY = (
    "-----" + KEY_LINE % "BEGIN" + r"(?:(?:[^-]++|-{1,4}+(?!-))*+-{5,}+" + KEY_LINE % "END"
    + rf"|(?:{BREAK}(?:Proc-Type|DEK-Info|Version|Comment|Charset):[^\r\n\\]*+)*+(?:{BREAK}[A-Za-z0-9+/=]{{16,}}+)*+"
    + rf"""(?:{BREAK}[A-Za-z0-9+/=]++(?:(?<==)|(?![^\r\n\\"'])))?)""")
RULES = {
    "assign": Rule(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": Rule(r"AKIA[A-Z0-9]+", 0, 18),
    "hex": Rule(r"[0-9a-f]{16,}", 0, 16),
    "private_key": Rule(PRIVATE_KEY, 0, 1),
    "code_host": Rule(r"gh[opsu]_[A-Za-z0-9]{36,}", 0, 40),
    "chat_host": Rule(r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    "signed_token": Rule(r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", 0, 30),
}
BASE_RULES = ["assign", "access", "hex"]
MOST_CLAUSES = 256  # beyond it only the trigrams that all clauses share are asked for, which only adds candidates
MASK = "[secret]"


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Lower-case trigrams that a match must hold, as alternatives; None if a match needs none."""
    def read(items, states: set[tuple[frozenset[str], str]]) -> set[tuple[frozenset[str], str]]:
        for kind, value in items:
            kind = str(kind)
            if kind == "LITERAL":
                c = chr(value).lower()
                states = {(found | {tail[-2:] + c} if len(tail) > 1 else found, tail[-1:] + c) for found, tail in states}
            elif kind == "SUBPATTERN":
                states = read(value[-1], states)
            elif kind == "BRANCH":
                states = set().union(*(read(branch, states) for branch in value[1]))
            elif kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                states = set().union(*(read([item], states) for item in value))
            elif kind == "MAX_REPEAT" and value[:2] == (0, 1):
                states = states | read(value[2], states)
            elif kind == "MAX_REPEAT" and value[0] == value[1] and value[0] < 9:
                states = read(list(value[2]) * value[0], states)
            elif kind != "AT":
                states = {(found, "") for found, _ in states}
            if len(states) > MOST_CLAUSES:
                states = {(frozenset.intersection(*(found for found, _ in states)), "")}
        return states

    clauses = {found for found, _ in read(re._parser.parse(pattern), {(frozenset(), "")})}
    clauses = {c for c in clauses if not any(other < c for other in clauses)}
    return None if frozenset() in clauses else sorted(clauses, key=sorted)


QUERIES = {kind: trigram_query(rule.pattern) for kind, rule in RULES.items()}


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of the given trigrams: ``(trigram, key)``, case ignored, key a hash of doc_id."""
    texts = docs.select(F.xxhash64("doc_id").alias("key"), F.lower(F.coalesce("text", F.lit(""))).alias("low"))
    found = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), t) for t in trigrams]))
    return texts.select(F.explode(found).alias("trigram"), "key")


def candidates(docs: DataFrame) -> DataFrame:
    """Documents that some rule's trigram query selects: ``key`` and ``rules``, one bit per rule."""
    trigrams = sorted({t for query in QUERIES.values() if query for clause in query for t in clause})
    lists = trigram_postings(docs, trigrams).groupBy("key").agg(
        *[F.max(F.col("trigram") == t).alias(f"t{i}") for i, t in enumerate(trigrams)])
    place = {t: i for i, t in enumerate(trigrams)}
    rules = F.lit(0)
    for bit, query in enumerate(QUERIES.values()):
        if query:
            hit = F.lit(False)
            for clause in query:
                both = F.lit(True)
                for t in sorted(clause):
                    both = both & F.col(f"t{place[t]}")
                hit = hit | both
            rules = rules + F.when(hit, 1 << bit).otherwise(0)
    return lists.select("key", rules.alias("rules")).where("rules > 0")


def _with_candidates(docs: DataFrame) -> DataFrame:
    """``row`` (all columns), ``text`` and ``rules``, the rules whose pattern has to run on the text."""
    always = sum(1 << bit for bit, query in enumerate(QUERIES.values()) if query is None)
    found = checked_broadcast(candidates(docs))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id").alias("key"))
    return rows.join(found, "key", "left").select("row", "text", F.coalesce("rules", F.lit(0)).bitwiseOR(always).alias("rules"))


def _runs(kind: str, text: str) -> Column:
    """Whether the rule's pattern occurs in a text on which it has to run."""
    bit = 1 << list(RULES).index(kind)
    return (F.col("rules").bitwiseAND(bit) > 0) & F.col(text).rlike(RULES[kind].pattern)


def _matches(kind: str, text: str) -> Column:
    """Matches in order as structs: the text before each, the whole match, the value."""
    rule = RULES[kind]
    return F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"),
                        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
                        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value)).alias("value"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to every row: array<struct<start, kind, end>>, ordered by start, then by the order of ``RULES``.

    Positions count code points of the whole text, the end is exclusive; kind is
    an index into ``RULES``. Null and empty texts have no spans. Repeated rows
    each get theirs, and other columns keep their values whatever their names.
    """
    work_dir(docs.sparkSession)
    none = F.expr("CAST(array() AS array<struct<start: int, kind: int, end: int>>)")

    def spans_of(kind: str) -> Column:
        def step(state: Column, m: Column) -> Column:
            start = state["at"] + F.length(m["before"])
            end = start + F.coalesce(F.length(m["match"]), F.lit(0))
            span = F.struct(start.alias("start"), F.lit(list(RULES).index(kind)).alias("kind"), end.alias("end"))
            return F.struct(end.alias("at"), F.when(F.length(m["value"]) >= RULES[kind].least, F.array_append(state["spans"], span))
                            .otherwise(state["spans"]).alias("spans"))

        spans = F.aggregate(_matches(kind, "text"), F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
        return F.when(_runs(kind, "text"), spans).otherwise(none)

    return _with_candidates(docs).select("row.*", F.sort_array(F.concat(*map(spans_of, RULES))).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the value of every secret replaced by ``[secret]``; no row is dropped.

    An integer column ``n_chars`` is brought in line with the new text. Null
    texts stay null; texts without a secret are unchanged.
    """
    work_dir(docs.sparkSession)
    rows = _with_candidates(docs)

    def masked(kind: str) -> Column:
        def part(m: Column) -> Column:
            name = F.left(m["match"], F.length(m["match"]) - F.length(m["value"]))
            return F.concat(m["before"], F.when(F.length(m["value"]) >= RULES[kind].least, F.concat(name, F.lit(MASK)))
                            .otherwise(F.coalesce(m["match"], F.lit(""))))

        return F.when(_runs(kind, "text"), F.array_join(F.transform(_matches(kind, "text"), part), "")).otherwise(F.col("text"))

    for kind in sorted(RULES, key=lambda kind: kind != "private_key"):  # keys first, as a mask inside one would hide its rest
        rows = rows.select("row", masked(kind).alias("text"), "rules")
    changed = {"text": F.when(F.col("row.text").isNotNull(), F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("row.n_chars").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*[changed[c].alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds and all spans as ``kind:start:end`` lists."""
    found = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    names = F.array(*map(F.lit, RULES))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == list(RULES).index(kind))).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_RULES))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_RULES],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
