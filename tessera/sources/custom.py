"""Lines of text turned into rows by a user function, on executors.

``parse`` receives one line and returns zero or more tuples matching
``schema``; lines are handed over in Arrow batches, one task per file split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def read_custom(spark: SparkSession, path: str, parse: Callable[[str], Iterable[tuple]], schema: str) -> DataFrame:
    names = [f.strip().split()[0] for f in schema.split(",")]

    def run(it):
        for pdf in it:
            rows = [t for line in pdf["value"] for t in (parse(line) or ())]
            yield pd.DataFrame(rows, columns=names)

    return spark.read.text(path).mapInPandas(run, schema)
