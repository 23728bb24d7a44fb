"""Queries that run each operator over the full corpus tables in a folder, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from citytide.llm.cross_entropy import cross_entropy_difference
from citytide.llm.embeddings import find_embedding_duplicates
from citytide.llm.language import identify_languages, fit_prototypes
from citytide.llm.lines import dedup_lines
from citytide.llm.mixing import mix_sources, assign_round_robin_weights
from citytide.llm.packing import pack_documents
from citytide.llm.quality import RULES, clean_documents
from citytide.llm.simhash import find_simhash_duplicates
from citytide.llm.tables import held_out, read_corpus
from citytide.llm.toxicity import train_toxicity_model, score_toxicity


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages. Held-out labels are excluded from training."""
    docs = read_corpus(spark, folder, "documents")
    model = train_toxicity_model(
        docs, read_corpus(spark, folder, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        "evidence",
        "passages",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings that share a label and are connected by a cosine similarity of at least 0.98."""
    return find_embedding_duplicates(read_corpus(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. Held-out documents are excluded from training."""
    docs = read_corpus(spark, folder, "documents")
    predictions = identify_languages(docs, fit_prototypes(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference; lower means more similar to those labelled high quality."""
    high_quality_labels = read_corpus(spark, folder, "labels").filter("quality = 1")
    return cross_entropy_difference(
        read_corpus(spark, folder, "documents"), high_quality_labels
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without near-duplicate lines (at least 80% word overlap with an earlier line)."""
    return dedup_lines(read_corpus(spark, folder, "documents").select("doc_id", "text"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and its cluster, linking fingerprints within a Hamming distance of 3."""
    clusters = find_simhash_duplicates(read_corpus(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags, removal counts and cleaned text length."""
    return clean_documents(read_corpus(spark, folder, "documents")).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("n_lines", *(f"removed_lines.{rule} AS {rule}_lines" for rule in RULES)),
        *("removed_chars", "bigint(coalesce(length(text), 0)) AS clean_chars"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return pack_documents(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's copy count in a corpus-sized mix with round-robin source weights of 1, 2 and 3."""
    docs = read_corpus(spark, folder, "documents")
    return mix_sources(docs, assign_round_robin_weights(docs))
