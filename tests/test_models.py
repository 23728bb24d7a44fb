"""Check models against brute force where an exact answer exists, and against held-out data otherwise."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from citytide.operators.kmeans import k_means
from citytide.operators.neighbours import find_nearest_neighbours
from citytide.plans.models.arrival_times import missing_eta_model
from citytide.plans.models.bus_crowding import bus_crowding_classifier
from citytide.plans.models.day_shapes import (
    profile_principal_shapes,
    similar_zone_profiles,
    zone_day_shape_clusters,
)
from citytide.plans.models.parking_forecast import parking_occupancy_forecast
from tests.support import (
    arrival,
    assert_same_rows,
    at,
    make_fact,
    query_duckdb,
    collect_sorted,
)

PARKING_PROFILES_SQL = """
    SELECT code, list(level ORDER BY hour) FROM (
        SELECT admin_dong_code AS code, hour(hour_at) AS hour, avg(parking_occupancy_avg) AS level FROM zone_hourly
        WHERE admin_dong_code IS NOT NULL AND hour_at IS NOT NULL AND parking_occupancy_avg IS NOT NULL GROUP BY ALL
    ) GROUP BY code HAVING count(*) = 24 ORDER BY code
"""


def load_parking_profiles(data_dir: str) -> tuple[list[str], np.ndarray]:
    codes, profiles = zip(*query_duckdb(data_dir, PARKING_PROFILES_SQL).fetchall())
    return list(codes), np.array(profiles)


def profiles_to_facts(profiles: dict[str, list[float]]) -> list[tuple]:
    return [
        make_fact(code, at(f"{h:02}:00"), parking=level)
        for code, profile in profiles.items()
        for h, level in enumerate(profile)
    ]


def points(spark, vectors: np.ndarray):
    ids = [f"{index:05}" for index in range(len(vectors))]
    return ids, spark.createDataFrame(pa.table({"id": ids, "vector": vectors.tolist()}))


def brute_force_neighbours(ids: list[str], vectors: np.ndarray, k: int = 5):
    for i, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        neighbours = [
            j for j in np.argsort(distances, kind="stable")[: k + 1] if j != i
        ][:k]
        yield from (
            (ids[i], rank, ids[j], float(distances[j]))
            for rank, j in enumerate(neighbours, 1)
        )


def best_of_ten_k_means(vectors: np.ndarray, k: int) -> float:
    inertias, rng = [], np.random.default_rng(0)
    for _ in range(10):
        centroids = vectors[[rng.integers(len(vectors))]]
        while len(centroids) < k:
            weights = ((vectors[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(vectors, p=weights / weights.sum())]
            )
        for _ in range(60):
            labels = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [vectors[labels == cluster].mean(axis=0) for cluster in range(k)]
            )
        inertias.append(((vectors - centroids[labels]) ** 2).sum())
    return min(inertias)


def test_neighbours_at_full_reach_are_exact_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 4))
    vectors[::3], vectors[1], vectors[4] = vectors[0], 50, vectors[5]
    ids, df = points(spark, vectors)
    assert_same_rows(
        find_nearest_neighbours(df, 5, cell_vectors=8),
        brute_force_neighbours(ids, vectors),
    )


@pytest.mark.parametrize("dimensions", [2, 6, 24])
def test_neighbours_at_half_reach_have_high_recall(spark, dimensions):
    vectors = np.random.default_rng(dimensions).normal(size=(4000, dimensions))
    ids, df = points(spark, vectors)
    pairs = set(
        collect_sorted(find_nearest_neighbours(df, 5, reach=0.5), "id", "other_id")
    )
    assert len(pairs) == 20_000
    assert (
        len(
            pairs
            & {
                (query, other)
                for query, _, other, _ in brute_force_neighbours(ids, vectors)
            }
        )
        > 0.95 * 20_000
    )


def test_similar_zones_match_brute_force_and_skip_invalid_profiles(spark, city, tables):
    assert_same_rows(
        similar_zone_profiles(spark, city),
        brute_force_neighbours(*load_parking_profiles(city)),
    )
    profiles = {
        "a": [0.5] * 24,
        "b": [0.5] * 23 + [1],
        "short": [0.5] * 23,
        "broken": [math.nan] * 24,
    }
    result_df = similar_zone_profiles(
        spark, tables(zone_hourly=profiles_to_facts(profiles))
    )
    assert collect_sorted(result_df) == [("a", 1, "b", 0.5), ("b", 1, "a", 0.5)]


def test_similar_zones_are_exact_with_many_zones(spark, tables):
    profiles = np.random.default_rng(3).uniform(size=(700, 3)).repeat(8, axis=1)
    codes = [f"{index:05}" for index in range(len(profiles))]
    result_df = similar_zone_profiles(
        spark,
        tables(zone_hourly=profiles_to_facts(dict(zip(codes, profiles.tolist())))),
    )
    assert_same_rows(result_df, brute_force_neighbours(codes, profiles))


def test_zone_clusters_are_compact_ordered_and_deterministic(spark, city):
    codes, profiles = load_parking_profiles(city)
    centred = profiles - profiles.mean(axis=1, keepdims=True)
    rows = collect_sorted(zone_day_shape_clusters(spark, city))
    clusters = np.array([cluster for _, cluster, _ in rows])
    distances = np.linalg.norm(
        centred - np.array([centred[clusters == c].mean(axis=0) for c in clusters]),
        axis=1,
    )
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]
    assert (distances**2).sum() <= 1.02 * best_of_ten_k_means(centred, 4)
    assert_same_rows(
        zone_day_shape_clusters(spark, city),
        zip(codes, clusters.tolist(), distances.tolist()),
    )


def test_k_means_finds_outlier_cluster_despite_many_duplicates(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 5)) + 4 * np.eye(5)[rng.integers(3, size=6000)]
    vectors[:2000], vectors[-2:] = vectors[0], vectors[-2:] + 500
    inertia = (
        k_means(points(spark, vectors)[1], 4)
        .selectExpr("sum(distance * distance)")
        .first()[0]
    )
    assert inertia <= 1.02 * best_of_ten_k_means(vectors, 4)


def test_profiles_with_same_shape_share_cluster_regardless_of_mean(spark, tables):
    profiles = {
        "a": [0.25, 0.5] * 12,
        "b": [0.5] * 24,
        "c": [0.5, 0.75] * 12,
        "d": [0.1] * 24,
    }
    clusters_df = zone_day_shape_clusters(
        spark, tables(zone_hourly=profiles_to_facts(profiles))
    )
    assert_same_rows(
        clusters_df, [("a", 0, 0.0), ("b", 1, 0.0), ("c", 0, 0.0), ("d", 1, 0.0)]
    )


def test_principal_components_are_the_leading_eigenvectors(spark, city):
    _, profiles = load_parking_profiles(city)
    rows = np.array(collect_sorted(profile_principal_shapes(spark, city))).reshape(
        3, 24, 5
    )
    loadings = rows[:, :, 2]
    variance_ratios = rows[:, 0, 3]
    scaled_cov = np.cov(profiles.T) / np.cov(profiles.T).trace()
    assert loadings @ loadings.T == pytest.approx(np.eye(3), abs=1e-9)
    assert np.diag(loadings @ scaled_cov @ loadings.T) == pytest.approx(variance_ratios)
    assert (
        variance_ratios == pytest.approx(np.linalg.eigvalsh(scaled_cov)[:-4:-1])
        and (rows[:, :, 4] == len(profiles)).all()
    )


@pytest.mark.parametrize(
    "levels, rows", [([0.1] * 5, 0), ([0.1, 0.2, 0.3], 0), ([0.1, 0.1, 0.1, 0.3], 72)]
)
def test_principal_components_require_four_zones_and_nonzero_variance(
    spark, tables, levels, rows
):
    data_dir = tables(
        zone_hourly=profiles_to_facts(
            {str(code): [level] * 24 for code, level in enumerate(levels)}
        )
    )
    assert (
        profile_principal_shapes(spark, data_dir)
        .filter("NOT isnan(loading + variance_share)")
        .count()
        == rows
    )


def test_parking_forecast_beats_hourly_mean_baseline(spark, city):
    holdout_sql = """
        SELECT *, avg(actual) FILTER (t < '2026-07-08') OVER (PARTITION BY code, hour(t)) AS baseline FROM (
            SELECT admin_dong_code AS code, date_trunc('hour', hour_at) AS t, avg(parking_occupancy_avg) AS actual
            FROM zone_hourly WHERE code IS NOT NULL AND parking_occupancy_avg IS NOT NULL GROUP BY ALL
        ) QUALIFY t >= '2026-07-08' AND baseline IS NOT NULL
    """
    forecast_df = parking_occupancy_forecast(spark, city)
    assert_same_rows(
        forecast_df.drop("forecast"), query_duckdb(city, holdout_sql).fetchall()
    )
    actual, baseline, predicted = np.array(
        collect_sorted(forecast_df, "actual", "baseline", "forecast")
    ).T
    assert np.abs(predicted - actual).mean() < 0.5 * np.abs(baseline - actual).mean()


def test_parking_forecast_does_not_leak_current_or_future_values(spark, city, tables):
    facts = query_duckdb(city, "SELECT * FROM zone_hourly").fetchall()
    cutoff = at("12:00", 10)
    masked = [
        (
            (*row[:4], math.nan)
            if row[1] and row[1] >= cutoff and row[4] is not None
            else row
        )
        for row in facts
    ]
    original_df, masked_df = (
        parking_occupancy_forecast(spark, data_dir)
        for data_dir in (city, tables(zone_hourly=masked))
    )
    up_to_cutoff = [
        collect_sorted(
            df.filter(f"hour_at <= '{cutoff}'"), "code", "hour_at", "forecast"
        )
        for df in (original_df, masked_df)
    ]
    assert [row[2] for row in up_to_cutoff[0]] == pytest.approx(
        [row[2] for row in up_to_cutoff[1]]
    )
    assert np.isfinite(collect_sorted(masked_df, "forecast")).all()


def test_bus_crowding_probabilities_beat_class_priors(spark, city):
    reports_sql = "SELECT DISTINCT * FROM bus_positions WHERE event_at {} '2026-07-13'"
    scored_df = bus_crowding_classifier(spark, city)
    assert_same_rows(
        scored_df.select(scored_df.columns[:6]),
        query_duckdb(city, reports_sql.format(">=")).fetchall(),
    )

    def one_hot(rows) -> np.ndarray:
        return np.eye(3)[[row[5] - 3 for row in rows if row[5] in (3, 4, 5)]]

    rows = collect_sorted(scored_df)
    actual = one_hot(rows)
    priors = one_hot(query_duckdb(city, reports_sql.format("<")).fetchall()).mean(
        axis=0
    )
    predicted = np.array([row[6:] for row in rows if row[5] in (3, 4, 5)])
    assert ((predicted - actual) ** 2).sum() < 0.6 * ((priors - actual) ** 2).sum()


@pytest.mark.parametrize(
    "training",
    [[], [(1, 7, at("08:00", 6), 158.0, 30.0, 5)]],
    ids=["untrained", "one report"],
)
def test_bus_crowding_probabilities_sum_to_one_and_ignore_holdout_labels(
    spark, tables, training
):
    holdout = [
        (vehicle, 7, at("08:00"), 158.0, 30.0, level)
        for vehicle, level in enumerate([3, 5, 0, None])
    ]
    unseen = [
        (8, None, at("03:00"), None, None, 4),
        (9, 99, at("03:00"), math.nan, math.inf, 4),
    ]
    rows = collect_sorted(
        bus_crowding_classifier(
            spark, tables(bus_positions=training + holdout * 2 + unseen)
        )
    )
    probabilities = np.array([row[6:] for row in rows])
    assert (
        len(rows) == 6
        and probabilities.min() >= 0
        and probabilities.sum(axis=1) == pytest.approx(1)
    )
    assert (probabilities[:4] == probabilities[0]).all()


def test_eta_estimates_beat_median_baseline(spark, city):
    arrivals_sql = """
        SELECT subway_id, arvl_msg2, event_at < '2026-07-13', if(barvl_dt_sec BETWEEN 1 AND 3600, barvl_dt_sec, NULL)
        FROM subway_arrivals WHERE event_at IS NOT NULL AND subway_id IS NOT NULL AND NOT contains(arvl_msg2, '뒤')
    """
    rows = query_duckdb(city, arrivals_sql).fetchall()
    counts = defaultdict(lambda: np.zeros(2, int))
    for line, message, is_training, eta_s in rows:
        counts[line, message] += [not eta_s, bool(eta_s) and not is_training]
    model = {row[:2]: row[2:] for row in collect_sorted(missing_eta_model(spark, city))}
    assert {key: values[:2] for key, values in model.items()} == {
        key: tuple(n) for key, n in counts.items()
    }

    median = np.median(
        [eta_s for *_, is_training, eta_s in rows if is_training and eta_s]
    )
    actual, predicted = np.array(
        [(row[3], model[row[:2]][2]) for row in rows if row[3] and not row[2]]
    ).T
    assert np.abs(predicted - actual).mean() < 0.3 * np.abs(median - actual).mean()


def test_eta_estimates_for_unseen_lines_and_messages_use_only_training_data(
    spark, tables
):
    training = [
        arrival("r", at("08:00", 12), line="1", eta=200, msg="2정거장 앞 (가람)")
    ] * 3
    messages = ["2정거장 앞 (나루)", "5정거장 앞 (나루)", "알림"]
    holdout = [
        arrival("r", at("08:00"), line="2", eta=3000, msg=message)
        for message in messages
    ]
    estimates_df = missing_eta_model(
        spark, tables(subway_arrivals=training + holdout)
    ).filter("subway_id = '2'")
    assert collect_sorted(estimates_df, "msg", "estimated_eta_s") == list(
        zip(messages, [200, 500, 200])
    )
    assert (
        collect_sorted(
            missing_eta_model(spark, tables(subway_arrivals=holdout)), "estimated_eta_s"
        )
        == [(0,)] * 3
    )
