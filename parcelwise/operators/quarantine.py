"""Split a batch into usable rows and rejects carrying the first rule each reject fails.

A bad row never stops the batch: every rule is a boolean column that is true
when the row is bad, the first true rule names the reason, and the good and
rejected rows come from one pass over the same input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failing_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose test is true, else NULL (a NULL test counts as passing)."""
    reason = F.lit(None).cast("string")
    for name, bad in reversed(list(rules)):
        reason = F.when(F.coalesce(bad, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def split_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]],
                   reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Returns ``(good, rejects)``; rejects keep every input column plus ``reason_col``."""
    tagged = df.withColumn(reason_col, first_failing_rule(rules))
    good = tagged.where(F.col(reason_col).isNull()).drop(reason_col)
    rejects = tagged.where(F.col(reason_col).isNotNull())
    return good, rejects
