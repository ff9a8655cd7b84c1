"""The text operators as named queries: each takes ``(spark, root)`` and covers whole tables under ``root``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm import (centroids, chunks, decontaminate, language, licenses, pieces, resample, simhash, suffixes, topk, toxicity,
                          vectors)
from rentflow.llm.texts import balanced_sample
from rentflow.sources.tables import read_table

SIMHASH_SHINGLE = 3
SIMHASH_BITS = 3


def in_fold(folds: int, fold: int) -> Column:
    """True for the documents of one of ``folds`` fixed parts, told by a checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def labelled_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> DataFrame:
    """Documents to learn toxicity from: about ``per_class`` of each label, none of the held-out quarter.

    The sample is drawn from the labels, so it is small enough to be sent to the documents.
    """
    known = balanced_sample(labels.where(~in_fold(4, 2)).select("doc_id", "toxic"), "toxic", "doc_id", per_class)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Test items that leaked into documents, with the alignment score and place."""
    return decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a quarter of them is held out from learning."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit_toxicity(labelled_toxicity(docs, read_table(spark, root, "labels")))
    return toxicity.toxicity_scores(docs, model).select("doc_id", in_fold(4, 2).alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, root, "documents")
    model = language.fit_language(docs.where(~in_fold(5, 0)).select("doc_id", "text", "lang"))
    return language.predict_language(docs, model).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "lang_pred", "score", "accepted")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(read_table(spark, root, "documents"), SIMHASH_SHINGLE, SIMHASH_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier documents also have."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return chunks.remove_repeats(docs).select("doc_id", "removed_bytes", "text")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, with seeded merge-dropout."""
    return pieces.encode_documents(read_table(spark, root, "documents"))


def earlier_strings_removed(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stays when strings of an earlier document are removed, with a digest of the rest."""
    found = suffixes.remove_repeated_strings(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return vectors.link_vectors(read_table(spark, root, "embeddings"))


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings most alike to every hundredth one, by inner product."""
    return topk.top_matches(read_table(spark, root, "embeddings"))


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much each document's words resemble the benchmark's, and a weighted draw of a tenth of the documents."""
    return resample.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding."""
    return centroids.cluster_vectors(read_table(spark, root, "embeddings"))
