import hashlib
from collections import defaultdict

import duckdb

from meterhouse.llm import queries
from meterhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from meterhouse.llm.expected_sql import EXACT_DUPLICATE_GROUPS
from meterhouse.llm.groups import aggregate_salted_groups, salted_join, with_salt
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    split_on_whitespace,
    documents,
    generate_text,
)

LONG_TEXT = generate_text(1, 2000)
ROWS = [
    (1, "a b c"),
    (2, "ab  c\n"),
    (3, "\ta bc "),
    (4, "A b c"),
    (5, "a b c"),
    (6, LONG_TEXT + " x"),
    (7, LONG_TEXT + " y"),
    (8, LONG_TEXT.replace(" ", "\n") + " x"),
    (None, LONG_TEXT + " y"),
    (10, "x" * 299_999 + "y"),
    (11, "x" * 150_000 + " " + "x" * 150_000),
    *((100 + n, "one hot text") for n in range(40)),
    *EDGE_CASE_ROWS,
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_on_whitespace(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalized_text, members in groups.items():
        members.sort()
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (*_, doc_id) in enumerate(members):
            yield doc_id, members[0][2], len(members), rank == 0, digest


def test_duplicate_groups_match_brute_force(spark, without_broadcasts):
    result = find_exact_duplicates(documents(spark, ROWS)).collect()
    assert row_multiset(result) == row_multiset(brute_force_dedup(ROWS))
    assert {
        row.doc_id: row.keep_id for row in result if row.doc_id in (1, 3, 4, 8, 9009)
    } == {
        1: 2,
        3: 2,
        4: 4,
        8: 6,
        9009: 11,
    }


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    rows = [
        (1, "a b", "y"),
        (1, "a b", "x"),
        (2, "ab"),
        (2, "c"),
        (None, "d"),
        (None, "d"),
        (3, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.schema.simpleString() == docs_df.schema.simpleString()
    assert row_multiset(row[:3] for row in deduped_df.collect()) == row_multiset(
        [(1, "a b", "x"), (2, "c", "web"), (None, "d", "web"), (3, None, "web")]
    )


def test_exact_dedup_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATE_GROUPS).fetchall()
    assert row_multiset(
        queries.exact_dedup(spark, sample_dir).collect()
    ) == row_multiset(expected)


def test_salting_spreads_skewed_key_across_partitions(spark, settings):
    settings(adaptive_coalescePartitions_enabled="false", shuffle_partitions="32")
    salted_df = with_salt(
        spark.range(9000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key"), "id"
    )
    totals_df = aggregate_salted_groups(
        salted_df, ["key"], doubled=salted_df["key"] * 2
    )
    joined_df = salted_join(salted_df, totals_df, ["key"]).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = row_multiset(joined_df.collect()).values()
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 750
