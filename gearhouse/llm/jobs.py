"""The operators over whole tables of a source folder, with their production settings.

Each function reads ``<folder>/<table>.parquet`` and returns one row per
document, vector or page.  Lists of findings come with digests, so that two
runs or two versions can be compared without storing texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.llm import (
    clusters,
    decontaminate,
    html_text,
    mixing,
    ngram_join,
    pii,
    pitman_yor,
    repeated_text,
    secret_scan,
    spans,
    spelling,
    toxicity,
    vector_dedup,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word passages, exact copies included."""
    return ngram_join.near_copies(_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document, to keep them out of a corpus."""
    docs = _table(spark, folder, "documents")
    model = secret_scan.train(secret_scan.labelled_tokens(docs))
    found = docs.select("doc_id", secret_scan.secrets(F.col("text"), model).alias("found"))
    return _digest(found, ("assign", "access", "hex"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, whatever their labels."""
    return vector_dedup.near_vectors(_table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten-word passages of benchmark items."""
    found = decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.n_hit(F.col("hits")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return repeated_text.cut_repeats(_table(spark, folder, "documents")).drop("kept", "removed")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by their id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple:
    """Character model and telling words, from all documents and the labels not held out."""
    characters = toxicity.character_model(docs)
    sample = toxicity.labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))))
    return characters, toxicity.learn(sample, characters)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, read through the usual disguises of words."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, *toxicity_model(docs, _table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, card and phone numbers in every document, confirmed by their checksums."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    return _digest(found, ("email", "ip", "card", "phone"), F.array_join(F.col("found.score").cast("array<string>"), ",").alias("scores"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources to their weights takes."""
    return mixing.mix(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page without anything around it."""
    pages = _table(spark, folder, "pages")
    texts = html_text.extract(pages.select("page_id", "url", "html"), html_text.learn(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model of nine tenths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model, counts = pitman_yor.train(docs.where(~held_out))
    return pitman_yor.score(docs, model, counts).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the embeddings, computed on whole numbers so that reruns agree."""
    return clusters.clusters(_table(spark, folder, "embeddings"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents with the frequent word that each is probably a misspelling of."""
    return spelling.variants(spelling.word_counts(_table(spark, folder, "documents")))


def _digest(found: DataFrame, kinds: tuple[str, ...], *more: Column) -> DataFrame:
    """Counts of the given kinds, a digest of their places, all places, and further columns."""
    base = F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(spans.count(F.col("found"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans.listing(base), 256).alias("base_sha256"),
        spans.listing(F.col("found")).alias("spans"),
        *more,
    )
