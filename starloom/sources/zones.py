"""Published zone lookups, as a table or CSV files: token-to-null rule, de-duplication, publication choice."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.schema import UNKNOWN, ZONE_ATTRIBUTES, ZONE_NULL_TOKENS
from starloom.session import bounded_broadcast

log = logging.getLogger(__name__)

ZONE_CSV_COLUMNS = ["locationid", *ZONE_ATTRIBUTES]
# Columns that a published zone file may have at most.
MOST_CSV_COLUMNS = 16


def read_zone_snapshots(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.toDF(*[c.lower() for c in df.columns])


def null_tokens(col_name: str) -> F.Column:
    """A zone attribute with the missing-value tokens turned into null; other text kept exactly."""
    c = F.col(col_name)
    return F.when(c.isin(*ZONE_NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def zone_variants(snapshots: DataFrame) -> DataFrame:
    """Distinct zone lines of every publication: published_on, location_id, three attributes.

    Missing-value tokens are null, lines without an id are dropped.
    """
    return (
        snapshots.filter(F.col("locationid").isNotNull())
        .select(
            "published_on",
            F.col("locationid").cast("int").alias("location_id"),
            *[null_tokens(a).alias(a) for a in ZONE_ATTRIBUTES],
        )
        .distinct()
    )


def clean_zone_lines(snapshots: DataFrame) -> DataFrame:
    """Each id of every publication once: published_on, location_id, three attributes.

    If lines of one id differ, the greatest by borough, then zone, then
    service_zone is taken whole (by code point, null lowest), whatever their
    order; ``conflicting_zones`` names such ids.
    """
    greatest = F.max(F.struct(*ZONE_ATTRIBUTES)).alias("line")
    return zone_variants(snapshots).groupBy("published_on", "location_id").agg(greatest).select("published_on", "location_id", "line.*")


def conflicting_zones(snapshots: DataFrame) -> DataFrame:
    """Ids that a publication lists with differing lines: published_on, location_id, variants."""
    variants = zone_variants(snapshots).groupBy("published_on", "location_id").agg(F.count(F.lit(1)).alias("variants"))
    return variants.filter("variants > 1")


def scan_zone_lookup(snapshots: DataFrame, published_on: dt.date | str) -> DataFrame:
    """One publication's lookup: one row per location_id with its three attributes.

    Ids with differing lines are named in a log warning; the job goes on.
    """
    lines = snapshots.filter(F.col("published_on") == F.lit(str(published_on)).cast("date"))
    faults = [r["location_id"] for r in conflicting_zones(lines).orderBy("location_id").collect()]
    if faults:
        log.warning("zone lookup of %s has differing lines for locations %s", published_on, faults)
    return clean_zone_lines(lines).select("location_id", *ZONE_ATTRIBUTES)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone lines of lookups published as CSV files, in the form of the landed lookup table.

    The last YYYY-MM-DD in a file's path is its publication date. Each file's own
    header names its columns, in any case and order, so all files are one scan:
    the header lines, one per file, tell where in a line each column stands.
    Quoted text may hold commas, line breaks and doubled quotes; white space stays.
    """
    places = ", ".join(f"c{i} string" for i in range(MOST_CSV_COLUMNS))
    lines = (
        spark.read.schema(places)
        .options(header=False, multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, recursiveFileLookup=True)
        .csv(path)
        .select(F.array(*[f"c{i}" for i in range(MOST_CSV_COLUMNS)]).alias("cells"), F.col("_metadata.file_path").alias("file"))
    )
    names = F.transform("cells", lambda c: F.lower(F.trim(F.regexp_replace(c, "\ufeff", ""))))
    lines = lines.withColumn("names", names).withColumn("is_header", F.forall(F.array(*map(F.lit, ZONE_CSV_COLUMNS)), lambda n: F.array_contains("names", n)))
    where = [F.array_position("names", n).cast("int").alias(f"at_{n}") for n in ZONE_CSV_COLUMNS]
    # One row per published file.
    headers = lines.filter("is_header").select("file", *where).dropDuplicates(["file"])
    cell = lambda n: F.element_at("cells", F.col(f"at_{n}"))
    return lines.filter(~F.coalesce("is_header", F.lit(False))).join(bounded_broadcast(headers), "file").select(
        F.regexp_extract("file", r".*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).cast("date").alias("published_on"),
        cell("locationid").try_cast("int").alias("locationid"),
        *[cell(a).alias(a) for a in ZONE_ATTRIBUTES],
    )


def publications(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("published_on").distinct()


def publication_for_periods(periods: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each (year, month), the latest publication on or before the period's first day.

    Period starts and publication dates are merged into one timeline and each
    period takes the last publication seen so far (a publication on the first
    day counts). Periods with no earlier publication get a null published_on.
    The timeline has one row per period and per publication date, both
    bounded by the calendar.
    """
    starts = periods.select(
        "year", "month", F.make_date("year", "month", F.lit(1)).alias("_day"), F.lit(1).alias("_order"),
        F.lit(None).cast("date").alias("_pub"),
    )
    pubs = publications(snapshots).select(
        F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
        F.col("published_on").alias("_day"), F.lit(0).alias("_order"), F.col("published_on").alias("_pub"),
    )
    w = Window.orderBy("_day", "_order").rowsBetween(Window.unboundedPreceding, 0)
    timeline = starts.unionByName(pubs).withColumn("published_on", F.last("_pub", ignorenulls=True).over(w))
    return timeline.filter(F.col("_order") == 1).select("year", "month", "published_on")


def used_publications(snapshots: DataFrame, chosen: DataFrame) -> DataFrame:
    """The lines of the publications that some period uses, so that faults in others stop nothing."""
    # One row per publication date, bounded by the calendar.
    return snapshots.join(F.broadcast(chosen.select("published_on").distinct()), "published_on", "left_semi")


def default_publication(spark: SparkSession, snapshots: DataFrame, year: int, month: int):
    """Latest publication date on or before the first day of (year, month), or None."""
    row = (
        snapshots.filter(F.col("published_on") <= F.lit(dt.date(year, month, 1)))
        .agg(F.max("published_on").alias("p"))
        .first()
    )
    return row["p"] if row else None


def unknown_filled(df: DataFrame) -> DataFrame:
    """Each missing zone attribute becomes 'Unknown' on its own."""
    return df.fillna(UNKNOWN, subset=ZONE_ATTRIBUTES)
