"""Conversion of in-flight doubles to the warehouse's declared types.

A double is rounded to two places from its shortest decimal form, halves away
from zero. A value that does not fit, or is not finite, stops the job rather
than being clipped or silently nulled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_cast(col: Column, type_name: str, label: str) -> Column:
    """Cast that keeps nulls null but fails the job on overflow or a non-finite value.

    Written as one coalesce (the converted value, else an error when the
    input was present), which compiles to compact generated code.
    """
    message = F.lit(f"{label}: a value does not fit {type_name} or is not finite")
    return F.coalesce(col.try_cast(type_name), F.when(col.isNotNull(), F.raise_error(message)))


def to_smallint(col: Column, label: str) -> Column:
    return strict_cast(col, "smallint", label)


def to_decimal(col: Column, precision: int, scale: int, label: str) -> Column:
    return strict_cast(col, f"decimal({precision},{scale})", label)


def one_character(col: Column, label: str) -> Column:
    """A one-character code; anything longer or empty stops the job."""
    return F.when(col.isNull() | (F.length(col) == 1), col).otherwise(F.raise_error(F.lit(f"{label}: not one character")))
