"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of signs. A trigram binds its letters' vectors, each rotated by its position, by
multiplying them. A text's profile bundles its trigram vectors by adding them, and a language's prototype bundles the
profiles of its texts. The model size is independent of the alphabets and the corpus size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from citytide.llm.arrays import get_bytes_and_offsets, splitmix64_mix, slice_batches
from citytide.llm.tables import frugal, select_id_and_text
from citytide.operators.workers import (
    broadcast_object,
    find_run_starts,
    register_module_by_value,
)

UNDETERMINED = "und"

# The prototypes are broadcast, so fitting more languages than this raises an error.
MAX_LANGUAGES = 2_000

_TRIGRAMS_PER_BATCH = 2**9
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguagePrototypes:
    """One unit vector per language, sorted by language name."""

    languages: tuple[str, ...]
    vectors: np.ndarray

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between unrelated profiles. Lower scores are noise."""
        return 3 / math.sqrt(self.vectors.shape[1])


def _trigram_bits(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return trigram vectors as bits, where 1 encodes a negative sign so that multiplication becomes XOR."""
    lanes = np.arange(dimensions // 64)
    packed_bits = np.zeros((len(trigrams), len(lanes)), np.uint64)
    for position in range(3):
        letters = (trigrams >> (position * _CODE_POINT_BITS)) & (
            2**_CODE_POINT_BITS - 1
        )
        packed_bits ^= splitmix64_mix(
            splitmix64_mix(
                (letters[:, None] << 32 | np.roll(lanes, position)).view(np.uint64)
            )
        )
    return np.unpackbits(packed_bits.astype("<u8", copy=False).view(np.uint8), axis=1)


class _Trigrams:
    """Lowercased character trigrams of a batch of texts, centred on each letter, with non-letters mapped to spaces.

    Each trigram is weighted by the square root of its count in the text, so that a few repeated words do not dominate.
    """

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "", " "
        )
        code_points = np.frombuffer(
            get_bytes_and_offsets(padded)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        alphabet = np.arange(code_points.max() + 1, dtype="<u4")
        letters = (
            np.where(np.char.isalpha(alphabet.view("<U1")), alphabet, ord(" "))
            .astype(np.int64)
            .take(code_points)
        )
        is_centre = letters[1:-1] != ord(" ")
        codes = (
            letters[:-2] << _CODE_POINT_BITS | letters[1:-1]
        ) << _CODE_POINT_BITS | letters[2:]
        trigram_indices, self._distinct = pd.factorize(codes[is_centre])
        row_indices = np.repeat(
            np.arange(len(texts), dtype=np.int16), pc.utf8_length(padded).to_numpy()
        )[1:-1][is_centre]
        packed_keys = np.sort(trigram_indices << 16 | row_indices)
        starts = find_run_starts(packed_keys)
        counts = np.diff(starts, append=len(packed_keys))
        self._numbers = packed_keys[starts] >> 16
        self._rows = packed_keys[starts] & 0xFFFF
        self.sizes = np.bincount(self._rows, counts, len(texts))
        self._weights = np.sqrt(counts / self.sizes[self._rows])

    def bundle(
        self, group_ids: np.ndarray, n_groups: int, dimensions: int
    ) -> np.ndarray:
        """Sum the text profiles within each of ``n_groups`` groups, weighting all texts equally."""
        bundles = np.zeros((n_groups, dimensions), np.float32)
        for start in range(0, len(self._distinct), _TRIGRAMS_PER_BATCH):
            signs = 1 - 2 * _trigram_bits(
                self._distinct[start : start + _TRIGRAMS_PER_BATCH], dimensions
            ).view(np.int8)
            chunk = slice(*np.searchsorted(self._numbers, [start, start + len(signs)]))
            flat_indices = (
                group_ids[self._rows[chunk]] * len(signs) + self._numbers[chunk] - start
            )
            weights = np.bincount(
                flat_indices, self._weights[chunk], n_groups * len(signs)
            ).reshape(n_groups, -1)
            bundles += weights.astype(np.float32) @ signs.astype(np.float32)
        return bundles


def _bundle_languages(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(lambda: np.zeros(dimensions))
    for rows in slice_batches(batches):
        group_ids, languages = pd.factorize(rows["lang"].to_numpy(zero_copy_only=False))
        for language, bundle in zip(
            languages,
            _Trigrams(rows["text"]).bundle(group_ids, len(languages), dimensions),
        ):
            sums[language] += bundle
    for language, bundle in sums.items():
        if bundle.any():
            yield pa.record_batch({"lang": [language], "bundle": [bundle]})


def fit_prototypes(examples: DataFrame, dimensions: int = 2048) -> LanguagePrototypes:
    """Fit one prototype per ``lang`` by bundling the full ``text`` of its examples.

    ``dimensions`` must be a multiple of 64. Rows with a null language or no letters are ignored.
    """
    bundles = (
        examples.select(col("text").cast("string"), col("lang").cast("string"))
        .dropna()
        .mapInArrow(
            partial(_bundle_languages, dimensions=dimensions),
            "lang string, bundle array<double>",
        )
    )
    sums = (
        bundles.select("lang", posexplode("bundle"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    with frugal(examples.sparkSession):
        sums = sums.limit(MAX_LANGUAGES * dimensions + 1).toArrow()
    if len(sums) > MAX_LANGUAGES * dimensions:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    sums = sums.sort_by([("lang", "ascending"), ("pos", "ascending")])
    vectors = sums["value"].to_numpy().reshape(-1, dimensions)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguagePrototypes(
        tuple(sums["lang"].unique().to_pylist()), unit_vectors.astype(np.float32)
    )


def _predict_languages(
    batches: Iterable[pa.RecordBatch], prototypes: Broadcast
) -> Iterator[pa.RecordBatch]:
    languages = np.array(prototypes.value.languages, object)
    vectors = prototypes.value.vectors
    for rows in slice_batches(batches):
        predictions = np.full(len(rows), UNDETERMINED, object)
        scores = np.zeros(len(rows))
        if len(languages):
            trigrams = _Trigrams(rows["text"])
            has_trigrams = trigrams.sizes > 0
            profiles = trigrams.bundle(
                np.arange(len(rows)), len(rows), vectors.shape[1]
            )[has_trigrams]
            cosines = (
                profiles @ vectors.T / np.linalg.norm(profiles, axis=1, keepdims=True)
            )
            predictions[has_trigrams], scores[has_trigrams] = languages[
                cosines.argmax(axis=1)
            ], cosines.max(axis=1).clip(0, 1)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "lang_pred": pa.array(predictions, pa.string()),
                "score": scores,
            }
        )


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Predict the nearest language for each row's full ``text``, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the cosine similarity to that language's prototype, floored at 0; ties are broken by language name. A
    text that is null or has no letters gets ``und`` with score 0, as do all texts if there are no prototypes. Rows are
    classified independently, so null ids and duplicate rows pass through. Other columns are ignored, and empty input
    returns an empty result.
    """
    predict = partial(
        _predict_languages, prototypes=broadcast_object(docs.sparkSession, prototypes)
    )
    return select_id_and_text(docs).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )


register_module_by_value(__name__)
