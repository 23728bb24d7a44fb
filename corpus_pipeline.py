"""Five-stage pipeline from raw documents to packed training sequences. Each stage's output is written as a table.

A stage takes the SparkSession, the previous stage's output, and the corpus table directory. Every stage except the
last preserves its input columns, regardless of their names, and all return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    expr,
    length,
    lit,
    sequence,
    xxhash64,
)

from citytide.llm.language import identify_languages, fit_prototypes
from citytide.llm.lines import drop_duplicate_lines
from citytide.llm.mixing import mix_sources, assign_round_robin_weights
from citytide.llm.packing import pack_documents
from citytide.llm.simhash import find_simhash_duplicates
from citytide.llm.tables import (
    broadcast_if_few,
    alias_passthrough_columns,
    held_out,
    read_corpus,
    restore_passthrough_columns,
    write_staging_table,
)
from citytide.llm.words import WORD_PATTERN
from citytide.sources.workspace import new_scratch_folder, short_lived_scratch


def _filter_by_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    ids = broadcast_if_few(write_staging_table(ids.select("doc_id"), "kept-ids"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_semi")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not score above chance for any language in the corpus.

    This includes null texts and texts with no letters. Language prototypes are fitted on the ``lang`` labels of the
    documents that are not held out; if that yields no languages, the result is empty. Rows with a null id are also
    dropped, since later stages use the id as a key. Rows that share an id are all kept if any of them passes.
    """
    prototypes = fit_prototypes(docs.filter(~held_out()))
    return _filter_by_doc_ids(
        docs,
        identify_languages(docs, prototypes).filter(
            col("score") > prototypes.chance_score
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, then drop documents with no words left.

    Null texts and texts that had no words are also dropped. ``n_chars`` is recomputed if present.
    """
    deduped = drop_duplicate_lines(docs).filter(col("text").rlike(WORD_PATTERN))
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping one row of the lowest-id document in each near-duplicate cluster.

    Null texts and texts with no words form one cluster. Rows with a null id are dropped. Distinct texts that share an
    id count as one document, so each is kept once if that id is the lowest in any of their clusters.
    """
    clusters = find_simhash_duplicates(docs, shingle_words=3, max_distance=3)
    id_stats = clusters.groupBy("doc_id").agg(
        expr("count(*) AS count"), expr("bool_or(doc_id = component_id) AS is_first")
    )
    canonical_ids = write_staging_table(id_stats.filter("is_first"), "first-documents")
    single_row_docs, multi_row_docs = (
        _filter_by_doc_ids(docs, canonical_ids.filter(condition))
        for condition in ("count = 1", "count > 1")
    )
    return single_row_docs.union(multi_row_docs.dropDuplicates(["doc_id", "text"]))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to round-robin source weights of 1, 2 and 3, emitting each document up to three times with the same id.

    Null texts and texts with no words are never sampled. A null source is treated as a source of its own.
    """
    # Both join keys are fixed-width hashes, so the row count is enough to estimate the broadcast size.
    join_keys = [
        xxhash64(col("doc_id").cast("bigint")).alias("document"),
        xxhash64("source").alias("origin"),
    ]
    copy_counts = (
        mix_sources(docs, assign_round_robin_weights(docs))
        .filter("copies > 0")
        .select(*join_keys, "copies")
    )
    sampled = docs.select(*join_keys, *alias_passthrough_columns(docs)).join(
        broadcast_if_few(write_staging_table(copy_counts, "mix")),
        ["document", "origin"],
    )
    return restore_passthrough_columns(
        sampled.withColumn("copy", explode(sequence(lit(1), "copies"))), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. Return one row per chunk, with its token ids."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared directory, and its intermediate tables are then removed.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_folder(spark, name)
        with short_lived_scratch(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
