"""Helpers for tables of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows whose vector is whole: no null or non-finite entry, of the usual length.

    The usual length is the most frequent one, the larger of two equally frequent. Empty vectors
    are left out. Repeated rows and ids stay.
    """
    vector = table[vector_col].cast("array<double>")
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    rows = table.select(table[id_col].alias("vec_id"), vector.alias("vector")).where(whole)
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (usual["length"] if usual else 0))


def matrix_of(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
