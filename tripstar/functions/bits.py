"""Bit arithmetic on integer columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def interleave_bits(a: str, b: str, bits: int = 16) -> Column:
    """One bigint that takes the low `bits` bits of columns a and b in turn, so that sorting by it
    keeps rows together that are near each other in both."""

    def spread(column: str, shift: int) -> list[str]:
        return [f"shiftleft(CAST(`{column}` AS bigint) & {1 << i}L, {i + shift})" for i in range(bits)]

    return F.expr(" | ".join(spread(a, 1) + spread(b, 0)))
