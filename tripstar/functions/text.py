"""Text column functions: labels, defaults, missing-value tokens and the source row hash."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def decode_label(c: Column, labels: Mapping[int, str], default: Column | str) -> Column:
    """CASE from code to label, with a default for any other code."""
    expr = None
    for code, label in labels.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, label)
    fallback = F.lit(default) if isinstance(default, str) else default
    return fallback if expr is None else expr.otherwise(fallback)


def concat_label(prefix: str, c: Column) -> Column:
    """A text prefix followed by the value in decimal digits."""
    return F.concat(F.lit(prefix), c.cast("string"))


def coalesce_default(c: Column, default: str) -> Column:
    """The value, or default where it is NULL."""
    return F.coalesce(c, F.lit(default))


def null_tokens(c: Column, tokens: Sequence[str]) -> Column:
    """NULL where the text equals one of the tokens exactly, else the text unchanged."""
    return F.when(~c.isin(*tokens), c)


def decimal_text(c: Column) -> Column:
    """Shortest decimal text of a fixed-scale value, with at least one decimal place.

    17.7000 prints as 17.7 and 1.0000 as 1.0, as the value prints when read as a double.
    """
    # A fixed-scale decimal always prints with a point, so trimming zeros stops there.
    trimmed = F.rtrim(c.cast("string"), F.lit("0"))
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def timestamp_text(c: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss, plus a fraction without trailing zeros when it is not zero."""
    return c.cast("string")


def hash_field_text(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.DecimalType):
        return decimal_text(c)
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return timestamp_text(c)
    return c.cast("string")


def row_hash(fields: Sequence[tuple[Column, T.DataType]], separator: str) -> Column:
    """Lowercase hex MD5 of the fields' text joined by separator; NULL fields are skipped."""
    return F.md5(F.concat_ws(separator, *[hash_field_text(c, t) for c, t in fields]))
