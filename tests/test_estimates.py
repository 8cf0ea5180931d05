"""Test estimates, samples and ranks against exact reference results."""

import bisect
from collections import Counter

import numpy as np
import pytest

from meterhouse.plans.expected_sql import UNIQUE_TRIPS, ZONES
from meterhouse.quality import queries
from meterhouse.reports.queries import zone_flow_rank
from meterhouse.sources.expected_sql import RECORDS
from tests.expected import run_sql


@pytest.fixture
def records(data_dir) -> list[dict]:
    return run_sql(f"WITH {RECORDS} FROM records", data_dir).to_pylist()


def values(rows: list[dict], *columns: str) -> list[tuple]:
    return [tuple(row[name] for name in columns) for row in rows]


def test_samples_each_file_without_replacement(spark, data_dir, records):
    sample = queries.sample_trips_per_file(spark, data_dir).toArrow()
    columns = [name for name in sample.column_names if name != "sample_no"]
    assert Counter(values(sample.to_pylist(), *columns)) <= Counter(
        values(records, *columns)
    )
    row_counts = Counter(row["filename"] for row in records)
    assert sorted(values(sample.to_pylist(), "filename", "sample_no")) == sorted(
        (filename, n + 1)
        for filename, count in row_counts.items()
        for n in range(min(count, 100))
    )


def test_zone_scores_are_pagerank_stationary_distribution(spark, data_dir):
    zone_ids = run_sql(ZONES, data_dir)["location_id"].to_pylist()
    zone_index = {zone: index for index, zone in enumerate(zone_ids)}
    trips = run_sql(UNIQUE_TRIPS, data_dir).to_pylist()
    flows = np.zeros((len(zone_index), len(zone_index)))
    for origin, destination in values(trips, "pickup_locationid", "dropoff_locationid"):
        if origin in zone_index and destination in zone_index:
            flows[zone_index[origin], zone_index[destination]] += 1
    flows[flows.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * flows / flows.sum(axis=1, keepdims=True) + 0.15 / len(
        zone_index
    )
    scores_by_zone = {
        row.location_id: row.score for row in zone_flow_rank(spark, data_dir).collect()
    }
    scores = np.array([scores_by_zone[zone] for zone in zone_index])
    assert scores.sum() == pytest.approx(1)
    assert scores @ transition_matrix == pytest.approx(scores, rel=1e-10)
