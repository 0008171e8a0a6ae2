"""Licence notices in texts, found by a trained paragraph classifier.

A sparse logistic regression on words and word pairs scores every line of every
text. It is trained on short notices, on licence texts with hard line breaks and, as
the class ``unknown``, on all ordinary lines of the documents. It looks at the terms of
the notices only, so lines that share these are one training row with their number. The
probability that a family needs is set so that ordinary lines stay below it. Neighbouring
lines that reach it make a paragraph, which is scored again as a whole and so gets its family.
It counts if it names that family or consists mostly of words from its licence text.
"""

from __future__ import annotations

import re
import textwrap
from functools import reduce
from operator import and_, or_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import work_dir

# Names that short notices give a licence, by family.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0"],
    "bsd": ["BSD License", "BSD 3-Clause License", 'BSD 2-Clause "Simplified" License', 'BSD 3-Clause "New" or "Revised" License', "BSD-3-Clause"],
    "cc": ["CC BY 4.0", "CC BY-NC 4.0", "CC BY-SA 4.0", "Creative Commons License", "Creative Commons Attribution 4.0 International License", "CC-BY-4.0"],
    "gpl": ["GNU General Public License", "GNU General Public License, version 3", "GNU Lesser General Public License", "GNU Affero General Public License",
            "GPL", "GPLv3", "LGPL", "AGPL", "GPL-2.0-or-later"],
    "mit": ["MIT License", "MIT License (MIT)", "MIT licence", "MIT"],
    "mpl": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "isc": ["ISC License", "ISC"],
    "boost": ["Boost Software License", "Boost Software License, Version 1.0", "BSL-1.0"],
    "unlicense": ["Unlicense", "Unlicense license"],
}
# What a paragraph must hold to name a family; any case, hyphens and line breaks count as spaces.
NAMED = {
    "apache": r"apache( software)? licen[cs]e|apache v?(ersion )?2|licen[cs]e apache",
    "bsd": r"\bbsd\b",
    "cc": r"creative commons|\bcc by\b",
    "gpl": r"gnu( \w+)? general public|\b[al]?gpl(v?\d)?\b",
    "mit": r"\bmit licen[cs]e|(under|under the|licen[cs]e|identifier) mit\b",
    "mpl": r"mozilla public|\bmpl\b",
    "isc": r"\bisc licen[cs]e|(under|under the|licen[cs]e|identifier) isc\b",
    "boost": r"boost software|\bbsl 1\b",
    "unlicense": r"\bunlicen[cs]e\b",
}
NAME_WORDS = ["apache", "bsd", "creative", "cc", "gnu", "gpl", "gplv", "agpl", "agplv", "lgpl", "lgplv", "mit", "mozilla", "mpl", "isc", "boost", "bsl",
              "unlicense", "unlicence"]  # every name above has one of them
NOTICES = ["{}", "The {}", "License: {}", "SPDX-License-Identifier: {}", "Released under the {}.", "Licensed under {}.", "Licensed under the {}.",
           "This work is licensed under the {}.", "This software is distributed under the terms of the {}.", "The code is available under the {}, see the file LICENSE."]
MENTIONS = ["He wrote a history of the {} for the magazine.", "Lawyers compared the {} with others last year.", "The {} was discussed at the meeting, but nobody had read it.",
            "Many people have heard of the {} and wonder what it means."]
DISCLAIMER = """BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
# The paragraphs of short licences and of the notices that long licences ask for.
TEXTS = {
    "apache": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
               """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License."""],
    "bsd": ["""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission.""",
            'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, ' + DISCLAIMER],
    "cc": ["""This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License. To view a copy of this license,
visit http://creativecommons.org/licenses/by-nc-sa/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."""],
    "gpl": ["""This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
            """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""",
            """You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""],
    "mit": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
            """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""],
    "mpl": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file,
You can obtain one at https://mozilla.org/MPL/2.0/."""],
    "isc": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
above copyright notice and this permission notice appear in all copies."""],
    "boost": ["""Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
https://www.boost.org/LICENSE_1_0.txt)"""],
    "unlicense": ["This is free and unencumbered software released into the public domain.",
                  """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""],
}
FAMILIES = ["unknown", *TEXTS]
OPENING = (r"(?i)^\W*(the |this \w+ is )?(released|licensed|distributed|available) under|^\W*(spdx|permission (is|to)|redistribution and use|this (program|source|software|work)\b"
           r"|the (above|software is)\b|licen[cs]e:)")  # how a notice or a paragraph of a licence begins
LICENCE_WORDS = r"(?i)licen[cs]|redistribut|permission|permitted|warrant"
OTHER = ""  # stands for all words and word pairs that no notice has
FALSE_FINDS = 0.001  # share of ordinary lines that may reach the threshold, also of those with a licence word
JOINS = 0.1  # probability from which a line joins a notice beside it
COVER = 0.7  # share of a paragraph's words and word pairs that must come from a licence text if it names no family
LEAST_TERMS = 12  # words and word pairs that such a paragraph must have


def _words(text: Column) -> Column:
    """Lower-case words of a text; digits and punctuation only separate."""
    return F.array_remove(F.split(F.lower(text), "[^a-z]+"), "")


def _terms(words: Column) -> Column:
    """The words, then the word pairs."""
    return F.concat(words, F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b)))


def _once(value: Column) -> Column:
    """The value as a generated column: Spark works it out once per row, not once per condition that reads it."""
    return F.explode(F.array(value))


def _known(terms: str, vocabulary: list[str]) -> Column:
    """An array of terms with null for those that are not in the vocabulary; SQL text takes a long list far quicker than a column per item."""
    return F.expr(f"transform({terms}, term -> CASE WHEN term IN ({', '.join(map(repr, vocabulary))}) THEN term END)")


def _with_seen(lines: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Rows with a column ``line``, and its ``words`` and ``seen``: its distinct terms that are in the vocabulary, and ``OTHER`` if any is not.

    Both words of a pair in the vocabulary are there too, so only such pairs are put together.
    """
    known, size = F.col("known"), F.size("known")
    beside = F.zip_with(F.slice(known, 1, F.greatest(size - 1, F.lit(0))), F.slice(known, 2, F.greatest(size, F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    lines = lines.select("*", _once(_words(F.col("line"))).alias("words"))
    lines = lines.select("*", _once(_known("words", vocabulary)).alias("known")).withColumn("beside", beside)
    terms = F.array_distinct(F.concat(known, _known("beside", vocabulary)))
    return lines.select("*", _once(F.array_sort(F.transform(terms, lambda term: F.coalesce(term, F.lit(OTHER))))).alias("seen")).drop("known", "beside")


def _distinct_terms(text: str) -> dict[str, None]:
    """The same terms of one text in Python, each once and in order."""
    words = re.findall("[a-z]+", text.lower())
    return dict.fromkeys([*words, *map(" ".join, zip(words, words[1:]))])


def _known_terms(texts: list[str]) -> list[str]:
    """The terms of fixed texts."""
    return list(reduce(or_, map(_distinct_terms, texts)))


def _names(paragraph: Column, pattern: str) -> Column:
    return F.regexp_replace(F.lower(paragraph), r"[^a-z0-9]+", " ").rlike(pattern)


def _covered(terms: Column, family: str) -> Column:
    """Whether enough terms consist mostly of those from a family's licence text."""
    distinct = F.array_distinct(terms)
    share = F.size(F.array_intersect(distinct, F.split(F.lit("\n".join(_known_terms(TEXTS[family]))), "\n"))) / F.greatest(F.size(distinct), F.lit(1))
    return (F.size(terms) >= LEAST_TERMS) & (share >= COVER)


def _examples() -> list[tuple[str, float]]:
    """Lines of known class: short notices, mentions of licences that are no notice, and licence texts broken at usual widths."""
    known = [(frame.format(name), float(FAMILIES.index(family))) for family in NAMES for name in NAMES[family] for frame in NOTICES]
    known += [(frame.format(name), 0.0) for family in NAMES for name in NAMES[family][:2] for frame in MENTIONS]
    for family, texts in TEXTS.items():
        passages = [passage for text in texts for passage in (text, *text.split("\n"))]  # their ends give the short last lines of paragraphs
        known += [(line, float(FAMILIES.index(family))) for passage in passages for width in (60, 66, 70, 74, 78, 10_000) for line in textwrap.wrap(passage, width)]
    return known


def _ordinary_lines(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """All lines that are no notice and no part of one: their terms, whether they hold a licence word, and the number of such lines."""
    lines = _with_seen(docs.select(F.explode(F.split("text", "\n")).alias("line")), vocabulary).where(F.size("words") > 0)
    terms = _terms(F.col("words"))
    # What is quick comes first in each condition and spares most lines the rest.
    named = F.exists("words", lambda word: word.isin(NAME_WORDS)) & _names(F.col("line"), "|".join(NAMED.values()))
    covered = reduce(and_, [F.size("seen") >= COVER * F.size(F.array_distinct(some)) for some in (F.col("words"), terms)]) & reduce(
        or_, [_covered(terms, family) for family in TEXTS])
    part = (F.size("words") > 1) & ~F.array_contains("seen", OTHER)  # such as the short last line of a paragraph
    return lines.where(~(part | named | covered)).groupBy(F.col("seen").alias("terms"), F.col("line").rlike(LICENCE_WORDS).alias("wordy")).agg(F.count("*").alias("n"))


def _chance() -> Column:
    """Probability that a scored line belongs to some family."""
    return 1 - F.get(vector_to_array("probability"), 0)


def train(docs: DataFrame, vocabulary: list[str]) -> tuple[PipelineModel, float]:
    """The classifier of lines, by their column ``terms``, and the probability from which a family counts."""
    examples = [(list(_distinct_terms(line)) + other, label, 1.0) for line, label in _examples() for other in ([], [OTHER])]  # any words may stand beside a notice
    ordinary = _ordinary_lines(docs, vocabulary).checkpoint()
    lines = {row.wordy: row.n for row in ordinary.groupBy("wordy").agg(F.sum("n").alias("n")).collect()}
    # Most lines are ordinary, however many there are to learn from; the few with a licence word weigh as much as all others.
    share = {wordy: 10 * len(examples) / len(lines) / n for wordy, n in lines.items()}
    weight = F.col("n") * F.when(F.col("wordy"), share.get(True, 0.0)).otherwise(share.get(False, 0.0))
    known = docs.sparkSession.createDataFrame(examples, "terms array<string>, label double, weight double")
    seen = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="features", binary=True)
    rows = seen.transform(known.union(ordinary.select("terms", F.lit(0.0), weight))).select("features", "label", "weight")
    fitted = LogisticRegression(regParam=0.0003, maxIter=30, weightCol="weight", rawPredictionCol="", predictionCol="").fit(rows)
    model = PipelineModel([seen, fitted])
    chance = F.ceil(_chance() * 10000) / 10000  # few values, so that the exact percentile stays small
    highest = model.transform(ordinary).select("wordy", "n", chance.alias("chance")).groupBy("wordy").agg(
        F.percentile("chance", 1 - FALSE_FINDS, F.col("n")).alias("chance")).agg(F.max("chance")).first()[0]
    return model, min(0.9, max(0.5, highest or 0.0))


def licence_paragraphs(docs: DataFrame) -> DataFrame:
    """One row per licence notice: doc_id, line number (from 0), family, probability and the paragraph.

    Takes ``doc_id`` and ``text``; ``number`` is that of the paragraph's first line. Null and empty texts have none, repeated rows each give theirs, and no rows give no rows.
    """
    work_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    vocabulary = [*_known_terms([line for line, _ in _examples()]), OTHER]
    model, least = train(docs, vocabulary)
    lines = docs.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    lines = _with_seen(lines.where(F.col("line").rlike("[A-Za-z]")), vocabulary).withColumnRenamed("seen", "terms")
    found = model.transform(lines).select("doc_id", "row", "number", "line", _chance().alias("chance")).where(F.col("chance") >= JOINS).checkpoint()
    in_order = Window.partitionBy("row").orderBy("number")
    begins = F.coalesce(F.lag("number").over(in_order) < F.col("number") - 1, F.lit(True)) | F.col("line").rlike(OPENING)
    paragraphs = found.withColumn("begins", begins.cast("int")).withColumn("nth", F.sum("begins").over(in_order)).groupBy("doc_id", "row", "nth").agg(
        F.min("number").alias("number"), F.max("chance").alias("chance"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("number", "line"))), lambda x: x["line"]), "\n").alias("line"))
    paragraphs = _with_seen(paragraphs.where(F.col("chance") >= least), vocabulary).withColumnRenamed("seen", "terms")
    scored = model.transform(paragraphs).select(
        "doc_id", "number", "line", _terms(F.col("words")).alias("terms"), _chance().alias("probability"), vector_to_array("probability").alias("p"))
    families = F.slice("p", 2, len(TEXTS))
    scored = scored.withColumn("family", F.get(F.lit(FAMILIES), F.array_position(families, F.array_max(families)).cast("int")))
    known = reduce(or_, [(F.col("family") == family) & (_names(F.col("line"), NAMED[family]) | _covered(F.col("terms"), family)) for family in TEXTS])
    return scored.where((F.col("probability") >= least) & known).select("doc_id", "number", "family", "probability", F.col("line").alias("paragraph"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of licence notices and their families, joined by commas."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = licence_paragraphs(docs).groupBy("doc_id").agg(
        F.count("*").alias("n_notices"), F.array_join(F.sort_array(F.collect_set("family")), ",").alias("families"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n_notices", F.lit(0)).alias("n_notices"), F.coalesce("families", F.lit("")).alias("families"))
