"""The corpus operators over the tables of a folder: each function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import alignment, contamination, language, mixing, near_duplicates, nearest, personal_data, phrases, quality, repeated_passages, scoring, whitening
from starloom.session import checkpointed


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from a checksum of its id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three folds of four."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.fit_languages(docs.filter(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "cross_entropy", "accepted")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document, as counts and spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return personal_data.span_digest(personal_data.find_personal_data(docs))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated so that each source's share follows the square root of its size."""
    docs = table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.dampened_weights(docs, 0.5))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of two folds of three."""
    docs = table(spark, folder, "documents")
    measured = checkpointed(docs.select("doc_id", quality.text_statistics("text").alias("statistics")))
    held_out = fold("doc_id", 3) == 1
    labels = table(spark, folder, "labels").select("doc_id", "quality").filter(~held_out)
    model = quality.fit_rules(measured.join(labels, "doc_id"))
    score = model.score(F.col("statistics"))
    return measured.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, one row per document and item."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = nearest.whole_components(table(spark, folder, "embeddings"))
    return nearest.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document, learned from six folds of seven."""
    held_out = fold("doc_id", 7) == 2
    docs = table(spark, folder, "documents").withColumn("learn", ~held_out)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scoring.score_texts(docs, "learn").select("doc_id", held_out.alias("held_out"), *columns)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, as counts and a digest."""
    kept = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document; their files are in the folder that TOKENIZER_DIR names."""
    found = alignment.align_tokenizers(table(spark, folder, "documents"), alignment.TokenizerFiles.from_folder())
    return found.withColumnRenamed("groups", "groups_sha256")


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The phrase fingerprint of every document, and how far it tells an edited copy from the next document."""
    found = phrases.compare_with_next(table(spark, folder, "documents"))
    return found.withColumn("edited_text", F.sha2("edited_text", 256)).withColumnRenamed("edited_text", "edited_sha256")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding vector along the components of all vectors, one row per component; deviation is null where it doesn't fit a long."""
    vectors = whitening.whole_vectors(table(spark, folder, "embeddings"))
    model = whitening.fit_whitening(vectors)
    if model is None or not len(model.values):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.values])
    error = F.lit(whitening.identity_error(vectors, model))
    rows = whitening.whitened(vectors, model).select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), error.alias("identity_error"),
    )
