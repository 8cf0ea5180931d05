import itertools
import random

import numpy as np
import pyarrow as pa
import xxhash

from meterhouse.llm.components import connected_components
from meterhouse.llm.simhash import drop_near_duplicates, find_near_duplicates
from meterhouse.llm.vantage_trees import find_hamming_edges
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    split_on_whitespace,
    find_connected_components,
    documents,
    generate_text,
)


def fingerprint(text):
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_on_whitespace(text)
    ]
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_components_match_brute_force(spark, without_broadcasts):
    rows = [
        (n, generate_text(n % 5, 400) + " " + generate_text(n, n // 5))
        for n in range(60)
    ]
    rows += [
        (60, "Two WORDS"),
        (61, "two\n words "),
        (62, "Été x y"),
        (63, "été x y"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [fingerprint(row[1]) for row in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = []
    for i, component in find_connected_components(range(len(rows)), edges).items():
        representative = min(
            component,
            key=lambda member: (rows[member][0] is None, rows[member][0], member),
        )
        expected.append(
            (
                rows[i][0],
                f"{fingerprints[i]:016x}",
                rows[representative][0],
                len(component),
                i == representative,
            )
        )
    assert row_multiset(
        find_near_duplicates(documents(spark, rows)).collect()
    ) == row_multiset(expected)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 50)
    rows = [
        (2, text),
        (1, text.replace("k", "K")),
        (3, "b"),
        (3, "b"),
        (None, None),
        (4, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 4]


def test_sharded_vp_tree_finds_each_pair_within_radius_once(spark):
    rng = np.random.default_rng(1)
    centers = rng.integers(-(2**63), 2**63, 300).repeat([1500, *[5] * 299])
    bit_flips = np.int64(1) << rng.integers(0, 64, (3, len(centers)))
    points = np.unique(
        centers ^ np.bitwise_xor.reduce(bit_flips * (rng.random(bit_flips.shape) < 0.7))
    )
    within_radius = np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= 2
    expected = points[np.argwhere(np.triu(within_radius, 1))].tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": points}))
    assert row_multiset(
        find_hamming_edges(fingerprints_df, 2, shard_points=1200).collect()
    ) == row_multiset(expected)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in range(101, 201)),
    ]
    assert row_multiset(components_df.collect()) == row_multiset(expected)
