"""The corpus operators applied to whole tables: each query takes a session and a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import spans
from shelfline.llm.centroids import cluster_vectors
from shelfline.llm.contamination import find_contamination
from shelfline.llm.fingerprints import fingerprint_edits
from shelfline.llm.language import fit_languages, predict_language
from shelfline.llm.mixing import mix_sources
from shelfline.llm.neighbours import nearest_neighbours
from shelfline.llm.ngram_join import near_duplicate_groups
from shelfline.llm.personal_data import find_personal_data
from shelfline.llm.quality import score_quality
from shelfline.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity

#: Usual words of abuse by kind.
ABUSE = {
    "insult": ("idiot", "moron", "fool", "stupid", "dumb", "clown", "loser", "jerk"),
    "contempt": ("scum", "trash", "garbage", "vermin", "worthless", "pathetic", "disgusting", "filthy"),
}


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       predict_language(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's share and moments in a training run of 1.5 times the corpus."""
    return mix_sources(documents(spark, folder))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of the identifiers with a known shape."""
    found = find_personal_data(documents(spark, folder))
    known = spans.in_kind_order(F.col("known"))
    return found.select(
        "doc_id", *[spans.count_of(F.col("known"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(spans.joined(known), 256).alias("base_sha256"),
        spans.joined(spans.in_kind_order(F.concat("known", "context"))).alias("spans"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their distinct four-word sequences."""
    return near_duplicate_groups(documents(spark, folder), words=4, similarity=0.85).select(
        "doc_id", "n_shingles", "component_id")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, and by which kind of abuse, learned from the labelled ones.

    The labels only say whether a document is toxic; usual words tell the kinds of the toxic ones apart.
    """
    docs = documents(spark, folder)
    sample = labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic"))
    kinds = {kind: (F.when(F.lower("text").rlike(rf"\b({'|'.join(words)})\b"), F.col("toxic")).otherwise(0)).alias(kind)
             for kind, words in ABUSE.items()}
    model = fit_toxicity(sample.select("text", *kinds.values(), "toxic"), (*kinds, "toxic"))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", (F.col("toxic") >= 0.5).alias("is_toxic"), F.col("toxic").alias("score"), *kinds)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is good text, and whether to keep it."""
    return score_quality(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, with the item and the alignment score."""
    return find_contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, with their likeness."""
    return fingerprint_edits(documents(spark, folder))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 16 clusters, with the distances to their centroids."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
