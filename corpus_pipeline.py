"""From raw documents to a training mixture, in five stages.

Each stage is a function of (spark, docs, folder of the tables) and works on all
that its predecessor kept. Stages are written as Parquet and read again, so a
lost executor costs at most the stage under way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import contamination, language, mixing, near_duplicates, personal_data
from starloom.llm.queries import table
from starloom.session import new_work_dir, shuffles_dropped

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts unlike every language learned from the labelled documents.

    If no document has a language, nothing can be learned and all documents stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.select(*COLUMNS)
    return language.identify_languages(docs.select(*COLUMNS), model).filter("accepted").select(*COLUMNS)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate class."""
    return near_duplicates.one_of_each_class(docs.select(*COLUMNS))


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = contamination.find_contamination(docs.select(*COLUMNS), table(spark, folder, "benchmark"))
    return found.filter(F.size("leaks") == 0).select(*COLUMNS)


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data; n_chars becomes the length of the masked text."""
    masked = personal_data.mask_personal_data(docs.select(*COLUMNS))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that each source's share follows the square root of its size, in random order."""
    return mixing.mix_sources(docs, mixing.dampened_weights(docs, 0.5))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_leaked_tests),
    ("personal data", mask_people),
    ("source mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the mixture."""
    docs, base = table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        with shuffles_dropped(spark):
            stage(spark, docs, folder).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs
