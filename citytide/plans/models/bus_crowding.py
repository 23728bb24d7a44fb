"""Predict bus crowding probabilities (light, normal or crowded) from route, location and time."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from citytide.functions.times import timestamp_ntz_lit
from citytide.operators.readings import HAS_VALID_CONGESTION
from citytide.sources.tables import Location, read_table
from citytide.sources.workspace import checkpoint, scratch_table

TRAIN_BEFORE = "2026-07-13"
CLASSES = {3: "p_light", 4: "p_normal", 5: "p_crowded"}

# Features derived from each report. A grid cell is about a kilometre wide.
_FEATURE_EXPRS = {
    "hour_of_day": "hour(event_at)",
    "weekend": "weekday(event_at) >= 5",
    "cell_x": "floor(lon * 100)",
    "cell_y": "floor(lat * 100)",
}

# Grouping keys of the effects, from coarsest to finest; each is fitted on the residuals of the previous ones.
_EFFECT_KEYS = (
    ("hour_of_day", "weekend"),
    ("route_id",),
    ("route_id", "cell_x", "cell_y"),
)

# Pseudo-count of zero-residual reports added to each group to shrink its effect toward zero.
_PRIOR_REPORTS = 8

# Calibration settings: score range, number of bins and Gaussian smoothing bandwidth in bins.
_LOWEST = 2.0
_HIGHEST = 6.0
_STEPS = 200
_SMOOTHING = 3.0
_SCORE_BIN_SQL = f"int(least(greatest((score - {_LOWEST}) * {_STEPS / (_HIGHEST - _LOWEST)}, 0), {_STEPS - 1}))"


def _with_features(reports: DataFrame) -> DataFrame:
    return reports.withColumns(
        {name: expr(sql) for name, sql in _FEATURE_EXPRS.items()}
    )


class CrowdingModel:
    """An additive model of the congestion level, calibrated to the class frequencies observed at similar scores.

    Training counts the labelled reports once per feature combination and then aggregates those counts. A missing or
    unseen route or location contributes no effect.
    """

    def __init__(self, training_data: DataFrame):
        counts = checkpoint(
            _with_features(training_data)
            .groupBy("route_id", *_FEATURE_EXPRS, "congestion")
            .count()
        )
        self._level = counts.selectExpr(
            "coalesce(sum(congestion * count) / sum(count), 4D)"
        ).first()[0]
        self._effects: list[DataFrame] = []
        for keys in _EFFECT_KEYS:
            effect = expr(
                f"sum((congestion - score) * count) / (sum(count) + {_PRIOR_REPORTS}) AS effect"
            )
            self._effects.append(
                scratch_table(
                    self._scored(counts).groupBy(*keys).agg(effect), "effects"
                )
            )

        histogram = np.zeros((_STEPS, len(CLASSES)))
        bin_counts = (
            self._scored(counts)
            .groupBy(expr(_SCORE_BIN_SQL), "congestion")
            .sum("count")
        )
        for score_bin, congestion, report_count in bin_counts.collect():
            histogram[score_bin, list(CLASSES).index(congestion)] = report_count
        kernel = np.exp(
            -0.5
            * (np.subtract.outer(np.arange(_STEPS), np.arange(_STEPS)) / _SMOOTHING)
            ** 2
        )
        class_priors = (histogram.sum(axis=0) + 1) / (histogram.sum() + len(CLASSES))
        smoothed = kernel @ histogram + class_priors / 100
        self._shares = smoothed / smoothed.sum(axis=1, keepdims=True)

    def _scored(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("score", lit(self._level))
        for effects in self._effects:
            df = df.join(effects, effects.columns[:-1], "left")
            df = df.withColumn("score", expr("score + coalesce(effect, 0D)")).drop(
                "effect"
            )
        return df

    def predict(self, reports: DataFrame) -> DataFrame:
        """Add a probability column for each class."""

        def lookup_probability(bin_probs: np.ndarray) -> Column:
            return expr(
                f"array({', '.join(f'{prob}D' for prob in bin_probs)})[{_SCORE_BIN_SQL}]"
            )

        probability_cols = [
            lookup_probability(bin_probs).alias(name)
            for name, bin_probs in zip(CLASSES.values(), self._shares.T)
        ]
        return self._scored(_with_features(reports)).select(
            *reports.columns, *probability_cols
        )


def bus_crowding_classifier(
    spark: SparkSession, location: Location, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Train on labelled reports before ``train_before`` and predict class probabilities for each distinct later report."""
    reports = read_table(spark, location, "bus_positions").distinct()
    is_training = col("event_at") < timestamp_ntz_lit(train_before)
    return CrowdingModel(
        reports.filter(is_training).filter(HAS_VALID_CONGESTION)
    ).predict(reports.filter(~is_training))
