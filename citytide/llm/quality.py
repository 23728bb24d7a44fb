"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lose too much text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from citytide.llm.arrays import splitmix64_mix, slice_batches
from citytide.llm.tables import select_id_and_text
from citytide.llm.words import CASE_SENSITIVE_MAP, Words, split_lines
from citytide.operators.workers import ranges, register_module_by_value

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Sentence-ending punctuation in Latin, CJK, Arabic and Devanagari scripts.
_SENTENCE_MARKS = ".!?…。！？؟।"

# Separators between menu or breadcrumb items.
_MENU_SEPARATORS = "|»›•·>"

# A removed line is attributed to the first rule it fails, in this order.
RULES = ("navigation", "boilerplate", "symbols", "punctuation", "repeated")

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "removed_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the quality rules. Phrase matching is case-insensitive."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_loss_percent: int = 40
    max_separator_percent: int = 20
    max_symbol_percent: int = 10
    # Longer lines that contain a notice phrase are treated as prose rather than boilerplate.
    max_notice_words: int = 30
    # Navigation labels, matched against the whole line.
    menu_items: tuple[str, ...] = (
        "home",
        "menu",
        "search",
        "log in",
        "sign in",
        "sign up",
        "next",
        "previous",
        "read more",
        "back to top",
        "skip to content",
        "contact us",
        "about us",
    )
    # Boilerplate phrases from legal notices and site banners.
    notices: tuple[str, ...] = (
        "all rights reserved",
        "copyright (c)",
        "©",
        "licensed under",
        "spdx-license-identifier",
        "terms of use",
        "terms of service",
        "privacy policy",
        "cookie policy",
        "uses cookies",
        "use cookies",
        "enable javascript",
        "subscribe to our newsletter",
        "lorem ipsum",
    )


def _matches_pattern(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern, ignore_case=True).to_numpy(
        zero_copy_only=False
    )


def _contains_phrase(
    lines: pa.Array, phrases: tuple[str, ...], pattern_template: str = "{}"
) -> np.ndarray:
    if not phrases:
        return np.zeros(len(lines), bool)
    return _matches_pattern(
        lines, pattern_template.format("|".join(map(re.escape, phrases)))
    )


def _count_symbols(words: Words) -> np.ndarray:
    symbol_mask = words.data.translate(
        bytes(chr(byte) in SYMBOLS for byte in range(256))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(symbol_mask, bool)), words.offsets)
    )


def _count_repeat_words(hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    rows = np.repeat(np.arange(len(word_counts)), word_counts)
    starts = ranges(
        np.cumsum(word_counts) - word_counts,
        np.maximum(word_counts - REPEAT_WINDOW + 1, 0),
    )
    ngram_hashes = rows[starts].view(np.uint64)
    for offset in range(REPEAT_WINDOW):
        ngram_hashes = splitmix64_mix(ngram_hashes + hashes[starts + offset])
    duplicate_starts = starts[pd.Series(ngram_hashes).duplicated(keep=False).to_numpy()]
    covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[duplicate_starts + offset] = True
    return np.bincount(rows[covered], minlength=len(word_counts))


def _is_navigation(
    lines: pa.Array, word_counts: np.ndarray, rules: QualityRules
) -> np.ndarray:
    separator_counts = (
        pc.count_substring_regex(lines, rf"\s[{_MENU_SEPARATORS}](\s|$)")
        .to_numpy()
        .astype(np.int64)
    )
    is_menu = (separator_counts >= 2) & (
        100 * separator_counts > rules.max_separator_percent * word_counts
    )
    return is_menu | _contains_phrase(
        lines, rules.menu_items, r"^[\s\pP\pS]*({})[\s\pP\pS]*$"
    )


def _clean_slice(docs: pa.RecordBatch, rules: QualityRules) -> pa.RecordBatch:
    lines_by_doc = split_lines(docs["text"])
    lines = lines_by_doc.flatten()
    doc_starts = lines_by_doc.offsets.to_numpy()[:-1]
    doc_idx = np.repeat(np.arange(len(docs)), lines_by_doc.value_lengths().to_numpy())

    def sum_by_doc(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, doc_starts, dtype=np.int64)

    words = Words(lines, CASE_SENSITIVE_MAP)
    has_word = words.counts > 0
    continuation_bytes = pc.subtract(
        pc.binary_length(lines), pc.utf8_length(lines)
    ).to_numpy()
    chars = (
        np.bincount(words.rows, words.ends - words.starts, len(lines)).astype(np.int64)
        - continuation_bytes
    )
    symbol_counts = _count_symbols(words)
    dedup_keys = doc_idx * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = has_word & pd.Series(dedup_keys).duplicated().to_numpy()
    violations = {
        "navigation": _is_navigation(lines, words.counts, rules),
        "boilerplate": (words.counts <= rules.max_notice_words)
        & _contains_phrase(lines, rules.notices),
        "symbols": 100 * symbol_counts > rules.max_symbol_percent * chars,
        "punctuation": ~_matches_pattern(lines, f"[{_SENTENCE_MARKS}]"),
        "repeated": is_duplicate,
    }
    removed = np.zeros(len(lines), bool)
    removed_by_rule = {}
    for rule in RULES:
        removed_by_rule[rule] = sum_by_doc(violations[rule] & has_word & ~removed)
        removed |= violations[rule] & has_word

    n_words = sum_by_doc(words.counts)
    word_chars = sum_by_doc(chars)
    removed_chars = sum_by_doc(chars * removed)
    n_repeat_words = _count_repeat_words(words.hashes(), n_words)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    clean_lines = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sum_by_doc(~removed))), lines.filter(~removed)
    )
    metrics = (
        n_words,
        word_chars,
        sum_by_doc(symbol_counts),
        sum_by_doc(is_duplicate),
        n_repeat_words,
        sum_by_doc(has_word),
        removed_chars,
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            **dict(zip(_METRIC_COLUMNS, metrics)),
            "removed_lines": pa.record_batch(removed_by_rule).to_struct_array(),
            "base_failed": base_failed,
            "kept": ~base_failed
            & (100 * removed_chars <= rules.max_loss_percent * word_chars),
            "text": pc.if_else(
                docs["text"].is_valid(), pc.binary_join(clean_lines, "\n"), None
            ),
        }
    )


def _clean_batches(
    batches: Iterable[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    return (_clean_slice(docs, rules) for docs in slice_batches(batches))


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` with failing lines removed, quality metrics and a pass/fail flag.

    A line is removed if it is a menu (``navigation``), is a short legal or site notice (``boilerplate``), has too many
    ``symbols``, has no sentence-ending ``punctuation``, or duplicates an earlier line in the same text (``repeated``).
    ``removed_lines`` holds the count per rule. Lines with no words are retained and not counted.

    Metrics are computed on the original text: ``n_words``, ``word_chars`` (code points in words, of which
    ``removed_chars`` were removed), ``n_symbols``, ``n_lines``, ``n_dup_lines``, and ``n_repeat_words`` (words covered
    by duplicate 8-grams). ``base_failed`` flags texts that are too short or too repetitive. ``kept`` is true unless
    ``base_failed`` is set or more than ``max_loss_percent`` of the word characters were removed.

    A null text stays null; null and empty texts have all-zero metrics and are rejected. Rows are evaluated
    independently, so null ids and duplicate rows pass through. Other columns are ignored, and empty input gives an
    empty result.
    """
    metrics_ddl = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
    rule_counts_ddl = ", ".join(f"{rule}: bigint" for rule in RULES)
    result_ddl = f"removed_lines struct<{rule_counts_ddl}>, base_failed boolean, kept boolean, text string"
    return select_id_and_text(docs).mapInArrow(
        partial(_clean_batches, rules=rules),
        f"doc_id bigint, {metrics_ddl}, {result_ddl}",
    )


register_module_by_value(__name__)
