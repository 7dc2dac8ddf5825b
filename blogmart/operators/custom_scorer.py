"""Apply a caller's own Python scoring function to a column of a whole table.

The caller passes a factory that builds the scorer (a model, an analyser, a
lexicon...).  An iterator Pandas UDF calls the factory once per task and then
streams Arrow batches of the column through it, so an expensive scorer is
never rebuilt per row and rows cross the JVM/Python boundary in batches.
Calls chain: each adds one column and returns the DataFrame.

This is the slow path on purpose; the built-in lexicon scorer in
``blogmart.operators.sentiment`` runs without a Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def scorer_udf(make_scorer: Callable[[], Callable], return_type: DataType | str):
    """An iterator Pandas UDF that builds ``make_scorer()`` once per task."""

    @F.pandas_udf(return_type)
    def _apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = make_scorer()
        for batch in batches:
            yield batch.map(lambda v: scorer(None if pd.isna(v) else v), na_action=None)

    return _apply


def apply_scorer(df: DataFrame, column: str, make_scorer: Callable[[], Callable],
                 return_type: DataType | str, output: str) -> DataFrame:
    """Add ``output = scorer(column)`` for every row of ``df``."""
    return df.withColumn(output, scorer_udf(make_scorer, return_type)(F.col(column)))
