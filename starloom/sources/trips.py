"""Landed trip lines: scans with lower-case names and file lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.periods import in_period, period_month, period_year
from starloom.schema import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from starloom.session import keep_code_compiled, new_work_dir

# Lines in one stored file, so that many tasks can read even a single huge landed file.
LINES_PER_FILE = 500_000


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def conform_raw(df: DataFrame) -> DataFrame:
    """Lower-case names and cast each known column to its declared landed type.

    Files of different periods may carry different physical types (an integer
    passenger count in one month, a double in another), so each scan is read
    with its own footer schema and conformed here.
    """
    df = normalize_columns(df)
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in RAW_TRIP_SCHEMA.fields
        ]
    )


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """All landed lines of a trip table, every period."""
    keep_code_compiled(spark)
    return conform_raw(spark.read.parquet(path))


def read_published_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of monthly files as they are published, with lineage taken from the files themselves.

    Each path is one published Parquet file, or a folder with its parts, and its
    last name holds the period as YYYY-MM. source_file becomes
    ``published/YYYY-MM/<name>`` and source_row the line's place in its file, so
    the same files give the same trip ids. Column names may differ in case and
    order, types from file to file, and columns may be missing. Files with the
    same columns and types are read in one scan.
    """
    scans: dict[str, list[str]] = {}
    for path in paths:  # the footer of each file; a published month is one file
        scans.setdefault(spark.read.parquet(path).schema.json(), []).append(path.rstrip("/"))
    lines = spark.createDataFrame([], RAW_TRIP_SCHEMA)
    for same in scans.values():
        parts = F.split(F.regexp_replace(F.col("_metadata.file_path"), "/(part-[^/]*)$", "|$1"), "/")
        name = F.element_at(parts, -1)
        period = F.regexp_extract(F.substring_index(name, "|", 1), r"([0-9]{4}-[0-9]{2})", 1)
        lineage = {"source_file": F.concat(F.lit("published/"), period, F.lit("/"), name), "source_row": F.col("_metadata.row_index")}
        lines = lines.unionByName(conform_raw(spark.read.parquet(*same).withColumns(lineage)))
    return lines


def stored_in_parts(lines: DataFrame) -> DataFrame:
    """Write lines to the shared folder in files of bounded length and read them back.

    A load reads its lines several times. A month published as one file has few parts
    that can be read apart, so without this a few tasks would do all the work each time.
    """
    path = new_work_dir(lines.sparkSession, "trip-lines")
    lines.write.option("maxRecordsPerFile", LINES_PER_FILE).parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def published_paths(spark: SparkSession, folder: str) -> list[str]:
    """The published files in a folder, by name; hidden ones are left out."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(str(f.getPath()) for f in found if not f.getPath().getName().startswith(("_", ".")))


def with_period(df: DataFrame) -> DataFrame:
    """Add the load period (year, month) named by each line's source_file."""
    return df.withColumns({"year": period_year(F.col("source_file")), "month": period_month(F.col("source_file"))})


def scan_trip_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """Every landed line of one period, exactly as landed, in landed column order.

    The period filter is a substring test on source_file, which Parquet
    readers receive as a pushed-down predicate.
    """
    lines = read_trip_lines(spark, path)
    return lines.filter(in_period(F.col("source_file"), year, month)).select(*RAW_TRIP_COLUMNS)


def landed_periods(lines: DataFrame) -> DataFrame:
    """Distinct (year, month) periods that have at least one landed line."""
    return with_period(lines.select("source_file")).select("year", "month").distinct()


def source_row_count(lines: DataFrame) -> DataFrame:
    """Landed lines per source file, with the file's period."""
    return (
        lines.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .transform(with_period)
        .select("source_file", "year", "month", "line_count")
    )
