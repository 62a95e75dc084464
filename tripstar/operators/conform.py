"""Conforming a source table to a fixed target schema by name: rename, fill, project, coerce."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Converter = Callable[[Column, T.DataType, T.StructField], Column]


def source_columns(
    columns: Sequence[str], targets: Sequence[str], renames: Mapping[str, str]
) -> dict[str, str]:
    """Map each target name to the first source column feeding it, matching names exactly."""
    found: dict[str, str] = {}
    for name in columns:
        target = renames.get(name, name)
        if target in targets and target not in found:
            found[target] = name
    return found


def conform_columns(
    df: DataFrame,
    target: T.StructType,
    renames: Mapping[str, str],
    convert: Converter,
) -> list[Column]:
    """One expression per target field: the converted source column, or a typed NULL.

    Source columns that feed no target are left out, which drops them from the projection.
    """
    names = [f.name for f in target.fields]
    found = source_columns(df.columns, names, renames)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in target.fields:
        source = found.get(field.name)
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            c = F.col(f"`{source}`")
            cols.append(convert(c, types[source], field).alias(field.name))
    return cols


def column_mapping(
    columns: Sequence[str], targets: Sequence[str], renames: Mapping[str, str]
) -> list[tuple[str | None, str | None, str]]:
    """(file column, target, status) for every file column and every unfed target."""
    found = source_columns(columns, targets, renames)
    feeding = {v: k for k, v in found.items()}
    rows: list[tuple[str | None, str | None, str]] = []
    for name in columns:
        if name in feeding:
            rows.append((name, feeding[name], "mapped"))
        else:
            rows.append((name, None, "dropped"))
    for t in targets:
        if t not in found:
            rows.append((None, t, "missing"))
    return rows
