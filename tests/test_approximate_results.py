"""Tests that the approximate reports match the exact results within their documented error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from flowcast.operators.clustering import cluster_profiles
from flowcast.operators.neighbours import find_nearest_neighbours
from flowcast.plans.quality.readings import (
    approx_arrival_delay,
    approx_reporting_coverage,
)
from flowcast.plans.ridership.profiles import (
    approx_similar_stations,
    cluster_station_profiles,
)
from flowcast.plans.ridership.reports import approx_flow_quantiles
from tests.support import by_hand
from tests.support.compare import (
    index_by_station,
    collect_with_schema_check,
    collect_rows,
)


def usable_readings(data_dir):
    for row in by_hand.table(data_dir, "readings"):
        if row["station_code"] is not None and (
            event_time := by_hand.parse_time(row["s_time"])
        ):
            yield row, event_time


def assert_percentiles(row, values, percentiles):
    for percentile in percentiles:
        estimate, quantile = row[f"p{percentile}"], percentile / 100
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (quantile + 0.002) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - 0.002) * len(values) - 1
        )


def test_approx_flow_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for model_type in ("inNum", "outNum"):
        for buckets in by_hand.totals(data_dir, model_type, "ten").values():
            for bucket, total in buckets.items():
                groups[model_type, int(bucket[9:11])].append(total)
    schema = "model_type string, hour_of_day int, n_totals bigint, p50 bigint, p90 bigint, p99 bigint"
    for row in collect_with_schema_check(
        approx_flow_quantiles(spark, data_dir), schema
    ):
        values = groups.pop((row["model_type"], row["hour_of_day"]))
        assert row["n_totals"] == len(values)
        assert_percentiles(row, values, (50, 90, 99))
    assert not groups


def test_approx_arrival_delay(spark, data_dir):
    delays_by_station = defaultdict(list)
    for row, event_time in usable_readings(data_dir):
        delays_by_station[row["station_code"]].append(
            (row["received_at"] - event_time) // timedelta(seconds=1)
        )
    schema = "station_code string, n_readings bigint, max_delay bigint, p50 bigint, p95 bigint, p99 bigint"
    for row in collect_with_schema_check(approx_arrival_delay(spark, data_dir), schema):
        delays = delays_by_station.pop(row["station_code"])
        assert (row["n_readings"], row["max_delay"]) == (len(delays), max(delays))
        assert_percentiles(row, delays, (50, 95, 99))
    assert not delays_by_station


def test_approx_reporting_coverage(spark, data_dir):
    reading_counts = defaultdict(int)
    gates = defaultdict(set)
    buckets = defaultdict(set)
    for row, event_time in usable_readings(data_dir):
        reading_counts[event_time.date()] += 1
        buckets[event_time.date()].add((row["station_code"], row["s_time"][:12]))
        if row["gate_code"] is not None:
            gates[event_time.date()].add((row["station_code"], row["gate_code"]))
    schema = "flow_day date, n_readings bigint, gates bigint, gates_7d bigint, station_buckets bigint"
    for row in collect_with_schema_check(
        approx_reporting_coverage(spark, data_dir), schema
    ):
        day = row["flow_day"]
        gates_7d = set().union(*(gates[day - timedelta(days=lag)] for lag in range(7)))
        assert row["n_readings"] == reading_counts.pop(day)
        for column, distinct_keys in {
            "gates": gates[day],
            "gates_7d": gates_7d,
            "station_buckets": buckets[day],
        }.items():
            assert row[column] == pytest.approx(len(distinct_keys), rel=0.05, abs=2)
    assert not reading_counts


def make_synthetic_profiles(count, noise, copies=0, seed=0):
    """Generate unit vectors around four random centroids, plus ``copies`` duplicates of the first vector."""
    rng = np.random.RandomState(seed)
    points = rng.rand(4, 48)[rng.randint(4, size=count)]
    points += rng.normal(size=(count, 6)) @ rng.normal(0, noise, (6, 48)) + rng.normal(
        0, noise, points.shape
    )
    points = np.vstack([points, np.tile(points[0], (copies, 1))])
    return {
        f"{index:05d}": point / np.linalg.norm(point)
        for index, point in enumerate(points)
    }


def make_profiles_df(spark, profiles):
    rows = [(code, profile.tolist()) for code, profile in profiles.items()]
    return spark.createDataFrame(rows, "station_code string, profile array<double>")


def assert_good_neighbours(rows, profiles):
    neighbours_by_station = defaultdict(list)
    recall_hits = []
    for row in sorted(
        rows, key=lambda row: (-row["similarity"], row["neighbour_code"])
    ):
        neighbours_by_station[row["station_code"]].append(row)
    matrix = np.array(list(profiles.values()))
    k = min(5, len(profiles) - 1)
    for index, (code, profile) in enumerate(profiles.items()):
        neighbours = neighbours_by_station.pop(code)
        assert [row["place"] for row in neighbours] == list(range(1, k + 1))
        assert len({row["neighbour_code"] for row in neighbours} - {code}) == k
        similarity_threshold = np.sort(np.delete(matrix @ profile, index))[-k] - 0.0005
        for row in neighbours:
            assert math.isclose(
                row["similarity"],
                profile @ profiles[row["neighbour_code"]],
                abs_tol=1e-12,
            )
            recall_hits.append(row["similarity"] >= similarity_threshold)
    assert not neighbours_by_station
    assert np.mean(recall_hits) >= 0.9


def test_approx_similar_stations(spark, data_dir):
    schema = "station_code string, place int, neighbour_code string, similarity double"
    rows = collect_with_schema_check(approx_similar_stations(spark, data_dir), schema)
    assert_good_neighbours(rows, by_hand.daily_profiles(data_dir))


def test_neighbour_search_with_many_blocks_and_duplicate_profiles(spark):
    profiles = make_synthetic_profiles(2000, noise=0.05, copies=1000)
    assert_good_neighbours(
        collect_rows(
            find_nearest_neighbours(make_profiles_df(spark, profiles), 5, block_size=32)
        ),
        profiles,
    )


def test_neighbour_search_raises_when_stalled(spark):
    with pytest.raises(RuntimeError, match="stalled"):
        find_nearest_neighbours(
            make_profiles_df(spark, make_synthetic_profiles(12, noise=0.05)),
            2,
            tolerance=-1,
        )


def test_neighbour_search_with_fewer_than_k_stations(spark):
    profiles = make_synthetic_profiles(3, noise=0.05)
    assert_good_neighbours(
        collect_rows(find_nearest_neighbours(make_profiles_df(spark, profiles), 5)),
        profiles,
    )
    assert find_nearest_neighbours(
        make_profiles_df(spark, make_synthetic_profiles(1, noise=0)), 5
    ).isEmpty()


def best_kmeans_inertia(points, k, n_init=200):
    """Return the lowest inertia (sum of squared distances) over ``n_init`` random restarts of standard k-means."""
    rng = np.random.RandomState(0)
    distinct_points = np.unique(points, axis=0)
    best_inertia = math.inf
    for _ in range(n_init):
        centroids = distinct_points[rng.choice(len(distinct_points), k, replace=False)]
        for _ in range(20):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_distances.argmin(axis=1) == c].mean(axis=0)
                    for c in set(sq_distances.argmin(axis=1))
                ]
            )
        best_inertia = min(best_inertia, sq_distances.min(axis=1).sum())
    return best_inertia


def assert_clusters_converged(rows, profiles):
    rows, members = index_by_station(rows), defaultdict(list)
    assert rows.keys() == profiles.keys()
    for code, row in rows.items():
        members[row["cluster_code"]].append(code)
    points = np.array(list(profiles.values()))
    assert len(members) == min(4, len(np.unique(points, axis=0)))
    assert all(cluster_code == min(codes) for cluster_code, codes in members.items())
    centroids = {
        cluster_code: np.mean([profiles[code] for code in codes], axis=0)
        for cluster_code, codes in members.items()
    }
    assigned_to_nearest = []
    for code, row in rows.items():
        assert math.isclose(
            row["distance"],
            math.dist(profiles[code], centroids[row["cluster_code"]]),
            abs_tol=1e-9,
        )
        assigned_to_nearest.append(
            row["distance"]
            <= min(
                math.dist(profiles[code], centroid) for centroid in centroids.values()
            )
            + 1e-6
        )
    assert np.mean(assigned_to_nearest) >= 0.99
    assert (
        sum(row["distance"] ** 2 for row in rows.values())
        <= 2 * best_kmeans_inertia(points, len(centroids)) + 1e-12
    )


def test_cluster_station_profiles(spark, data_dir):
    schema = "station_code string, cluster_code string, distance double"
    rows = collect_with_schema_check(cluster_station_profiles(spark, data_dir), schema)
    assert_clusters_converged(rows, by_hand.daily_profiles(data_dir))


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_clustering_converges_with_mostly_duplicate_profiles(spark, distinct):
    profiles = make_synthetic_profiles(distinct, noise=0.001, copies=200)
    assert_clusters_converged(
        cluster_profiles(make_profiles_df(spark, profiles), 4), profiles
    )
