import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, rand

from meterhouse.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    get_rows_to_insert,
)
from meterhouse.operators.pagerank import compute_pagerank
from meterhouse.operators.quantiles import compute_percentiles
from meterhouse.operators.ranking import add_group_row_index, add_global_row_number
from meterhouse.operators.sampling import sample_per_group
from meterhouse.storage import materialize
from tests.builders import row_multiset


def test_multi_source_merge_matches_sequential_merges(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(30), rng.choice("abcd")) for _ in range(200)]
    seen_keys, expected = {0, 1, 2}, []
    for source in "abcd":
        expected += [
            row for row in rows if row[1] == source and row[0] not in seen_keys
        ]
        seen_keys |= {key for key, _ in expected}
    batch_df = materialize(
        spark.createDataFrame(rows, "key int, source string"), "batch"
    )
    existing_df = spark.createDataFrame([(0,), (1,), (1,), (2,)], "key int")
    assert row_multiset(
        get_rows_to_insert(batch_df, "key", "source", existing_df)
    ) == Counter(expected)


def test_semi_and_anti_joins_match_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "key int, value string"
    )
    keys_df = spark.createDataFrame([(2,), (2,), (3,), (None,)], "key int")
    assert row_multiset(null_safe_semi_join(df, keys_df)) == Counter(
        [(2, "b"), (None, "c")]
    )
    assert row_multiset(null_safe_anti_join(df, keys_df)) == Counter([(1, "a")])


def test_group_row_index_is_contiguous_across_uneven_blocks(spark):
    positions = {"a": [3, 4, 11, 40, 41, 49], "b": [7]}
    rows = [
        (group, pos // 10, pos)
        for group in positions
        for pos in reversed(positions[group])
    ]
    df = spark.createDataFrame(rows, "g string, block int, place int")
    indexed_df = add_group_row_index(df, ["g"], ["block"], ["place"], "n")
    assert row_multiset(indexed_df, "g", "n", "place") == Counter(
        (group, *indexed_pos)
        for group in positions
        for indexed_pos in enumerate(positions[group])
    )


def test_global_row_number_is_contiguous_across_range_partitions(spark, settings):
    settings(adaptive_coalescePartitions_enabled=False)
    ranked_df = add_global_row_number(spark.range(500), [desc("id")], "place")
    assert dict(ranked_df.collect()) == {value: 500 - value for value in range(500)}


def test_percentiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(12) ** 3 for _ in range(size)]
        for size in (1, 2, 11, 101, 500)
    }
    df = spark.createDataFrame(
        [(g, v) for g in groups for v in groups[g]], "g int, v bigint"
    )
    actual = compute_percentiles(
        df, ["g"], "v", {"p0": 0, "p50": 50, "p99": 99, "p100": 100}
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        assert list(row[2:]) == pytest.approx(
            np.percentile(groups[row.g], [0, 50, 99, 100])
        )


def test_sample_selects_duplicate_and_unique_rows_with_equal_probability(spark):
    df = spark.range(30_000).selectExpr(
        "id % 100 AS g", "if(id < 10000, NULL, id) AS value"
    )
    sample = sample_per_group(df, ["g"], 30, seed=5).collect()
    assert Counter(row.sample_no for row in sample) == dict.fromkeys(range(1, 31), 100)
    duplicates_by_group = Counter(row.g for row in sample if row.value is None)
    duplicate_counts = [duplicates_by_group[group] for group in range(100)]
    # Sampling 30 of 300 rows, 100 of them duplicates, gives a duplicate count with mean 10 and
    # standard deviation 2.45.
    assert np.mean(duplicate_counts) == pytest.approx(10, abs=1)
    assert np.std(duplicate_counts) == pytest.approx(2.45, abs=0.7)


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(400).selectExpr("id < 4 AS g", "id DIV 2 AS value")
    sample = row_multiset(sample_per_group(df, ["g"], 10, seed=1))
    assert (
        row_multiset(sample_per_group(df.orderBy(rand(3)), ["g"], 10, seed=1)) == sample
    )
    assert row_multiset(sample_per_group(df, ["g"], 10, seed=2)) != sample
    assert sorted(value for in_small_group, _, value in sample if in_small_group) == [
        0,
        0,
        1,
        1,
    ]


def test_pagerank_matches_stationary_distribution(spark):
    edges = [(0, 1, 2), (0, 1, 1), (0, 0, 1), (1, 2, 5), (1, 9, 7), (None, 1, 3)]
    transition_matrix = np.array(
        [[0.25, 0.75, 0, 0], [0, 0, 1, 0], [0.25] * 4, [0.25] * 4]
    )
    expected = np.linalg.matrix_power(0.85 * transition_matrix + 0.15 / 4, 500)[0]
    scores_df = compute_pagerank(
        spark.range(4).toDF("node"),
        spark.createDataFrame(edges, "source bigint, target bigint, weight int"),
        tolerance=1e-5,
    )
    assert [score for _, score in sorted(scores_df.collect())] == pytest.approx(
        expected, abs=1e-5
    )
