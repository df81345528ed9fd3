"""Load periods: the YYYY-MM of the folder a trip file landed in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landed file sits in a folder whose name ends with its period, e.g. landing/trips_2025-01/x.parquet.


def period_text(source_file: Column) -> Column:
    """The YYYY-MM that ends the name of the folder holding the file (plain string slicing, no regex)."""
    folder = F.substring_index(F.substring_index(source_file, "/", -2), "/", 1)
    return F.substring(folder, -7, 7)


def period_year(source_file: Column) -> Column:
    return F.substring(period_text(source_file), 1, 4).try_cast("int")


def period_month(source_file: Column) -> Column:
    return F.substring(period_text(source_file), 6, 2).try_cast("int")


def period_marker(year: int, month: int) -> str:
    """Text every source_file path of the period contains, usable as a pushed-down filter."""
    return f"{year:04d}-{month:02d}/"


def in_period(source_file: Column, year: int, month: int) -> Column:
    """Lines of one period: a substring test the Parquet scan can apply, then the exact folder test."""
    return source_file.contains(period_marker(year, month)) & (period_text(source_file) == f"{year:04d}-{month:02d}")


def period_start(year: int, month: int) -> dt.datetime:
    return dt.datetime(year, month, 1)


def next_period(year: int, month: int) -> tuple[int, int]:
    return (year + 1, 1) if month == 12 else (year, month + 1)


def default_load_time(year: int, month: int) -> dt.datetime:
    """Default load time of a period: 02:00 on the first day of the next month."""
    ny, nm = next_period(year, month)
    return dt.datetime(ny, nm, 1, 2, 0, 0)


def period_start_col(year: Column, month: Column) -> Column:
    return F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def load_time_col(year: Column, month: Column) -> Column:
    """Column form of default_load_time."""
    return F.make_timestamp_ntz(year, month, F.lit(1), F.lit(2), F.lit(0), F.lit(0)) + F.expr(
        "INTERVAL 1 MONTH"
    )
