from collections import Counter

import pytest

from meterhouse.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    split_on_whitespace,
    documents,
)


def weights(spark, **weights_by_source):
    return spark.createDataFrame(
        list(weights_by_source.items()), "source string, weight long"
    )


def sum_sampled_by_source(plan) -> Counter:
    totals = Counter()
    for row in plan:
        totals[row.source] += row.taken
    return totals


def test_redistributes_excess_budget_from_capped_source(spark, without_broadcasts):
    doc_counts = {"B": 6000, "a": 10, "é": 2990, None: 1000}
    rows = list(
        enumerate(source for source, count in doc_counts.items() for _ in range(count))
    )
    docs_df = documents(
        spark, [(doc_id, "two words", source) for doc_id, source in rows]
    )
    plan = plan_mix(docs_df, assign_cyclic_weights(docs_df)).collect()
    # Weights are 1, 2, 3, 1. Source "a" is capped at 60 words; the other 19,940 are split 1:3:1.
    targets = {"B": 3988, "a": 60, "é": 11964, None: 3988}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sum_sampled_by_source(plan) == targets


def test_mixed_output_matches_plan_with_edge_case_rows(spark):
    rows = [
        *((n, "word " * (n % 17), f"s{n % 3}") for n in range(300)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    weights_df = assign_cyclic_weights(docs_df)
    plan = plan_mix(docs_df, weights_df).collect()
    assert row_multiset(row[:2] for row in plan) == row_multiset(
        (row[0], len(split_on_whitespace(row[1]))) for row in rows
    )
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        sum(row["size"] for row in plan)
    )
    for source, sampled_size in sum_sampled_by_source(plan).items():
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row["size"] for row in source_rows) / 2 + 1
        )
        assert all(
            row.copies <= 3 and row.taken == row.copies * row["size"]
            for row in source_rows
        )

    mixed_df = mix_sources(documents(spark, rows[::-1], partitions=1), weights_df)
    assert mixed_df.columns == [name for name in docs_df.columns if name != "epoch"] + [
        "epoch"
    ]
    assert row_multiset(
        mixed_df.select("doc_id", "source", "epoch").collect()
    ) == row_multiset(
        (row.doc_id, row.source, epoch + 1)
        for row in plan
        for epoch in range(row.copies)
    )


def test_larger_budget_samples_superset_of_smaller_budget(spark):
    docs_df = documents(spark, [(n, "a b c", "xy"[n % 2]) for n in range(400)])
    small_sample, large_sample = (
        {
            row.doc_id
            for row in plan_mix(docs_df, weights(spark, x=1), fraction).collect()
            if row.taken
        }
        for fraction in (0.1, 0.3)
    )
    assert (len(small_sample), len(large_sample)) == (
        40,
        120,
    ) and small_sample < large_sample
    assert all(doc_id % 2 == 0 for doc_id in large_sample)
