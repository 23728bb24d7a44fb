"""Tests for the corpus pipeline, in which each stage consumes the previous stage's output."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_sorted


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(12)
    clean_rows = [
        (n, f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}", "aa", f"s{n % 3}")
        for n in range(60)
    ]
    exact_dup = (100, clean_rows[0][1], "aa", "s0")
    near_dup = (101, clean_rows[1][1].replace("\n", " "), "aa", "s0")
    unique_line = generate_text(rng, 50)
    partial_dup = (102, f"{clean_rows[2][1]}\n{unique_line}", "aa", "s0")
    unknown_lang = (103, "가나다라 마바사", None, "s0")
    docs = documents(
        spark,
        [
            *clean_rows,
            exact_dup,
            near_dup,
            partial_dup,
            unknown_lang,
            (104, "1 2 3", "aa", "s0"),
        ],
    )
    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, outputs[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        outputs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])

    lang_filtered, line_deduped, near_deduped = (
        dict(collect_sorted(output, "doc_id", "text")) for output in outputs[1:4]
    )
    assert lang_filtered.keys() == {*range(60), 100, 101, 102}
    assert line_deduped == {row[0]: row[1] for row in [*clean_rows, near_dup]} | {
        102: unique_line
    }
    assert near_deduped.keys() == line_deduped.keys() - {101}
    source_counts = Counter(
        source for (source,) in collect_sorted(outputs[4], "source")
    )
    assert (
        source_counts["s0"] < source_counts["s1"] < source_counts["s2"]
        and source_counts["s2"] > 20
    )
    assert collect_sorted(outputs[5].filter("start = 0"), "doc_id") == collect_sorted(
        outputs[4], "doc_id"
    )


def test_each_stage_handles_edge_cases(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    ids_by_stage = {
        name: [row[0] for row in collect_sorted(stage(spark, docs, ""), "doc_id")]
        for name, stage in corpus_pipeline.STAGES
    }
    assert 9008 in ids_by_stage["language_id"] and not {
        None,
        -5,
        9001,
        9002,
        9003,
    } & set(ids_by_stage["language_id"])
    assert ids_by_stage["line_dedup"] == [None, -5, 9004, 9005, 9006, 9007, 9008, 9008]
    assert ids_by_stage["simhash_near_dedup"] == [
        -5,
        9001,
        9004,
        9005,
        9006,
        9007,
        9008,
    ]
    assert Counter(ids_by_stage["source_mixing"]) == {
        None: 3,
        -5: 3,
        9004: 3,
        9005: 3,
        9006: 3,
        9007: 1,
        9008: 6,
    }
    assert set(ids_by_stage["packing"]) == {row[0] for row in EDGE_CASE_ROWS}


def test_removes_duplicate_rows_when_id_has_multiple_texts(spark):
    rng = random.Random(13)
    text_a = generate_text(rng, 80)
    text_b = generate_text(rng, 80)
    docs = documents(
        spark, [(1, text_a), (2, text_a), (2, text_a), (2, text_b), (3, text_b)]
    )
    deduped = corpus_pipeline.remove_near_copies(spark, docs, "")
    assert Counter(collect_sorted(deduped, "doc_id", "text")) == {
        (1, text_a): 1,
        (2, text_a): 1,
        (2, text_b): 1,
    }


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
