"""Evaluate an expensive expression once per row and reuse it.

When a parsed value (a JSON variant, the fields of a split line) feeds several output
columns and filters, the optimizer may inline it into every use, so it is recomputed
for each.  Emitting it through a one-element ``inline`` generator binds it to a real
column instead: filters on it stay above the generator and the parse runs once.
Filters on the input columns are still pushed down to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_columns(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``df`` projected to ``keep`` plus one column per keyword, each computed once per row."""
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(k) for k, e in exprs.items()]))))
