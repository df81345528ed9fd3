"""Calendar attributes of zone-less timestamps, as native column expressions.

Every attribute is computed from the timestamp's own fields, so the session
time zone and daylight-saving rules never shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schema import WEEKDAY_NAMES


def time_of_day(hour: Column) -> Column:
    """'Morning' for hours 5-11, 'Afternoon' 12-16, 'Evening' 17-20, else 'Night'."""
    return (
        F.when(hour.between(5, 11), F.lit("Morning"))
        .when(hour.between(12, 16), F.lit("Afternoon"))
        .when(hour.between(17, 20), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def weekday(ts: Column) -> Column:
    """Day of the week, 0 for Monday to 6 for Sunday."""
    return F.weekday(ts)


def weekday_name(day: Column) -> Column:
    """Full English name of a 0-based (Monday first) weekday number."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day.cast("int") + 1)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """The nine calendar attributes of the datetime dimension, keyed by column name."""
    wd = weekday(ts)
    return {
        "minute": F.minute(ts).cast("smallint"),
        "hour": F.hour(ts).cast("smallint"),
        "day": F.dayofmonth(ts).cast("smallint"),
        "month": F.month(ts).cast("smallint"),
        "year": F.year(ts).cast("smallint"),
        "weekday": wd.cast("smallint"),
        "weekday_name": weekday_name(wd),
        "is_weekend": wd.isin(5, 6),
        "time_of_day": time_of_day(F.hour(ts)),
    }
