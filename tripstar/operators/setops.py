"""Set operations on key columns: merged distinct values and insert-if-absent merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_distinct(df: DataFrame, columns: Sequence[Column | str], name: str) -> DataFrame:
    """Distinct non-NULL values found in any of the columns, as one column, in one scan.

    Exploding the columns side by side reads the table once instead of once per column;
    the distinct is partially aggregated before the shuffle.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.explode(F.array(*cols)).alias(name)).where(F.col(name).isNotNull()).distinct()


def insert_if_absent(target: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The target with the new rows whose key it lacks; existing rows always win.

    `new` must hold one row per key. Rerunning with the same inputs adds nothing.
    """
    additions = new.join(target.select(key), key, "left_anti")
    return target.unionByName(additions)
