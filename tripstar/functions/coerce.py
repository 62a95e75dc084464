"""Type coercions that turn source values into staging values.

The rules follow the staging load: junk ids and times become NULL, a fractional id or
non-numeric measure text fails the job, NaN and infinities become NULL, and measures
are rounded half up to four decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.schema import FLAG_MAX_LENGTH, MEASURE_TYPE

# Text that Spark reads as a non-finite double; such values count as missing.
_NON_FINITE = "^[+-]?(?i)(nan|inf|infinity)$"
# The accepted text shape of a number; Java would also read a type suffix, as in 1d.
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# The accepted text shape of a time: date, space or T, time, optional fraction.
_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def _finite_double(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def coerce_integer(c: Column, source_type: T.DataType, name: str) -> Column:
    """An id as int: integral values pass, junk is NULL, a fractional value fails the job."""
    if isinstance(source_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return c.cast("int")
    if isinstance(source_type, T.StringType):
        number = F.when(c.rlike(_NUMBER_PATTERN), _finite_double(c.try_cast("double")))
    elif isinstance(source_type, (T.DoubleType, T.FloatType)):
        number = _finite_double(c.cast("double"))
    elif isinstance(source_type, T.DecimalType):
        number = c.cast("double")
    elif isinstance(source_type, T.NullType):
        return F.lit(None).cast("int")
    else:
        number = c.try_cast("double")
    fractional = number != F.floor(number)
    return F.when(
        fractional,
        F.raise_error(F.concat(F.lit(f"fractional value in id column {name}: "), c.cast("string"))),
    ).otherwise(number.cast("int"))


def coerce_timestamp(c: Column, source_type: T.DataType) -> Column:
    """A wall-clock time: timestamps pass, text in the accepted shape parses, the rest is NULL."""
    if isinstance(source_type, T.TimestampNTZType):
        return c
    if isinstance(source_type, T.StringType):
        return F.when(c.rlike(_TIME_PATTERN), c.try_cast("timestamp_ntz"))
    if isinstance(source_type, T.NullType):
        return F.lit(None).cast("timestamp_ntz")
    return c.try_cast("timestamp_ntz")


def cast_measure(c: Column, source_type: T.DataType, name: str) -> Column:
    """A measure as decimal(18,4), half up. NaN and infinities are NULL; junk text fails."""
    if isinstance(source_type, (T.DoubleType, T.FloatType)):
        return _finite_double(c.cast("double")).cast(MEASURE_TYPE)
    if isinstance(source_type, T.StringType):
        parsed = c.try_cast(MEASURE_TYPE)
        return (
            F.when(c.isNull() | c.rlike(_NON_FINITE), F.lit(None).cast(MEASURE_TYPE))
            .when(
                parsed.isNull(),
                F.raise_error(F.concat(F.lit(f"non-numeric text in measure column {name}: "), c)),
            )
            .otherwise(parsed)
        )
    if isinstance(source_type, T.NullType):
        return F.lit(None).cast(MEASURE_TYPE)
    return c.cast(MEASURE_TYPE)


def checked_flag(c: Column, source_type: T.DataType, name: str) -> Column:
    """The store-and-forward flag as text; a value longer than the column allows fails the job."""
    text = c if isinstance(source_type, T.StringType) else c.cast("string")
    return F.when(
        F.length(text) > FLAG_MAX_LENGTH,
        F.raise_error(F.concat(F.lit(f"value too long for column {name}: "), text)),
    ).otherwise(text)
