"""Document quality by weak supervision.

Simple rules on a text's form each vote that it is good, that it is bad, or
abstain. No rule decides alone: expectation-maximisation estimates from the
votes of all documents how often each rule is right, and a document is kept when
its posterior probability of being good is at least a half.

All text work is native column expressions. The fit sees only how often each
combination of votes occurs, at most 3 ** len(RULES) rows at any table size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir

SPACES = r"[\t-\r ]+"
WINDOW = 8  # words in a repeated passage
FALSE_ALARMS = 0.001  # at the start of the fit, the share of good texts that a rule calls bad
LEAST_MISSED = 0.6  # a rule looks for one kind of defect and misses at least this share of the bad texts
SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_stops", "n_lines"]

# Each rule: the share it looks at, then the bounds between which it votes good, then the bounds outside which it
# votes bad. Between the two it abstains.
RULES = {
    "symbols": ("n_symbols / n_words", 0.0, 0.05, 0.0, 0.1),
    "repeated_words": ("n_repeat_words / n_words", 0.0, 0.1, 0.0, 0.2),
    "repeated_lines": ("n_dup_lines / n_lines", 0.0, 0.1, 0.0, 0.3),
    "marks": ("n_marks / word_chars", 0.0, 0.08, 0.0, 0.12),  # ASCII punctuation and symbols
    "capitals": ("n_capitals / word_chars", 0.0, 0.15, 0.0, 0.4),
    "sentence_ends": ("n_stops / n_words", 0.01, 0.35, 0.0, 0.6),
    "word_length": ("word_chars / n_words", 3.5, 7.0, 3.0, 10.0),
}


def _base_failed() -> Column:
    return F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")


def text_signals(docs: DataFrame) -> DataFrame:
    """Add a struct column ``signals`` with the counts in ``SIGNALS`` for the column ``text`` (null: empty).

    A word is a run of characters other than ASCII white space. Repeated words
    are those in a window of eight words that occurs at least twice in the text;
    duplicate lines equal an earlier line and hold a word. Other columns keep
    their values whatever their names.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    rows = rows.select("row", "text", "words", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # Hashes of 2, 4 and 8 words in a row: each level joins two hashes of the level below.
    size = F.greatest(F.size("hashes"), F.lit(1))
    for name, below, step in (("pairs", "hashes", 1), ("fours", "pairs", 2), ("eights", "fours", 4)):
        rows = rows.withColumn(name, F.zip_with(below, F.slice(below, step + 1, size), lambda a, b: F.xxhash64(a, b)))
    rows = rows.select("row", "text", "words", F.when(
        F.size("words") > WINDOW, F.slice("eights", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0)))).alias("windows"))
    rows = rows.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    rows = rows.withColumn("starts", F.array_sort(F.transform(
        F.filter("sorted", lambda x, i: F.get("sorted", i - 1)["h"].eqNullSafe(x["h"]) | F.get("sorted", i + 1)["h"].eqNullSafe(x["h"])),
        lambda x: x["i"])))
    covered = F.aggregate(
        F.zip_with("starts", F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1))),
                   lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, x: total + x)
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\t-\r ]"))
    rows = rows.withColumn("lines", lines)
    count = lambda pattern: F.regexp_count("text", F.lit(pattern))
    # Exploding a one-element array keeps filters on the signals above this point; pushed down, each would repeat the work.
    return rows.select("row.*", F.explode(F.array(F.struct(*[c.cast("long").alias(name) for name, c in {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count(r"[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_marks": count(r"[!-/:-@\[-`{-~]"),
        "n_capitals": count(r"\p{Lu}"),
        "n_stops": count(r"[.!?](?=[\t-\r ]|$)"),
        "n_lines": F.size("lines"),
    }.items()]))).alias("signals"))


def rule_votes() -> Column:
    """The rules' votes on the columns in ``SIGNALS``: 1 good, 0 bad, null abstains. A text without words gets no votes."""
    votes = []
    for share, good_from, good_to, bad_below, bad_above in RULES.values():
        value = F.expr(f"CASE WHEN n_words > 0 THEN {share} END")
        votes.append(F.when(value.between(good_from, good_to), 1).when((value < bad_below) | (value > bad_above), 0))
    return F.array(*votes)


def fit_rules(patterns: list[tuple[list[int | None], int]], steps: int = 200) -> tuple[float, list[tuple[float, float]]]:
    """Estimate rule accuracies from vote patterns and their counts.

    Returns the prior log odds of a good text and, per rule, what a good and a
    bad vote add to them. Each rule looks for one kind of defect, so it misses
    many bad texts (``LEAST_MISSED``) but rarely accuses a good one; the fit
    starts from ``FALSE_ALARMS``, which also fixes which class means good. No
    patterns give the starting model.
    """
    rules = len(RULES)
    prior, right, wrong = 0.8, [1 - FALSE_ALARMS] * rules, [0.8] * rules  # P(good vote | good text), P(good vote | bad text)

    def weights() -> tuple[float, list[tuple[float, float]]]:
        return math.log(prior / (1 - prior)), [
            (math.log(a / b), math.log((1 - a) / (1 - b))) for a, b in zip(right, wrong, strict=True)]

    for _ in range(steps if patterns else 0):
        start, votes = weights()
        good_texts, texts = 8.0, 10.0
        by_good = [[10.0, 10.0 + 10 * FALSE_ALARMS] for _ in range(rules)]  # good votes, all votes
        by_bad = [[8.0, 10.0] for _ in range(rules)]
        for pattern, n in patterns:
            odds = start + sum(votes[j][0 if v else 1] for j, v in enumerate(pattern) if v is not None)
            p = 1 / (1 + math.exp(-odds))
            good_texts += n * p
            texts += n
            for j, v in enumerate(pattern):
                if v is not None:
                    by_good[j][0] += n * p * v
                    by_good[j][1] += n * p
                    by_bad[j][0] += n * (1 - p) * v
                    by_bad[j][1] += n * (1 - p)
        before = prior
        prior = good_texts / texts
        right = [a / b for a, b in by_good]
        wrong = [min(max(a / b, LEAST_MISSED), r) for (a, b), r in zip(by_bad, right, strict=True)]  # a good vote never speaks against a text
        if abs(prior - before) < 1e-9:
            break
    return weights()


def good_probability(model: tuple[float, list[tuple[float, float]]]) -> Column:
    """Posterior probability of a good text from the column ``votes``."""
    start, rules = model
    odds = F.lit(start)
    for j, (good, bad) in enumerate(rules):
        odds = odds + F.when(F.col("votes")[j] == 1, good).when(F.col("votes")[j] == 0, bad).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def _patterns(scored: DataFrame) -> list[tuple[list[int | None], int]]:
    """How often each combination of votes occurs among the texts that pass the base rules."""
    return [(r.votes, r["count"]) for r in scored.where(~_base_failed()).groupBy("votes").count().collect()]


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals and verdict for every document.

    ``base_failed`` marks fewer than 20 words or over 30 % repeated words; such
    texts are never kept, others by their posterior probability ``p_good``.
    """
    work_dir(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = text_signals(docs).select("doc_id", "signals.*").withColumn("votes", rule_votes()).checkpoint()
    return scored.withColumn("p_good", good_probability(fit_rules(_patterns(scored)))).select(
        "doc_id", *SIGNALS[:5], _base_failed().alias("base_failed"),
        (~_base_failed() & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not rejected, unchanged.

    The rules are fitted on all rows. Null, empty and very short texts and those
    made of repeated passages are rejected; an empty table stays empty.
    """
    work_dir(docs.sparkSession)
    votes = text_signals(docs.select("text")).select("signals.*").withColumn("votes", rule_votes())
    model = fit_rules(_patterns(votes))
    judged = text_signals(docs.select(F.struct("*").alias("document"), "text"))
    judged = judged.select("document", "signals.*").withColumn("votes", rule_votes())
    return judged.where(~_base_failed() & (good_probability(model) >= 0.5)).select("document.*")
