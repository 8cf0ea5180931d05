"""SimHash near-duplicate detection (Charikar, "Similarity Estimation Techniques from Rounding")."""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    expr,
    monotonically_increasing_id,
    struct,
)

from meterhouse.llm.components import connected_components, with_component
from meterhouse.llm.documents import filter_kept_documents, to_working_rows
from meterhouse.llm.groups import (
    aggregate_salted_groups,
    join_aggregates,
    store,
    with_salt,
    with_group_aggregates,
)
from meterhouse.llm.vantage_trees import SHARD_POINTS, find_hamming_edges
from meterhouse.llm.words import map_chunks

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Number of shingle hashes per block when counting set bits.
_VOTE_BLOCK_SIZE = 2**15


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for block in batched(digests, _VOTE_BLOCK_SIZE):
        bits = np.unpackbits(np.frombuffer(b"".join(block), np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(block)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text.

    The text is lowercased (A-Z only) and split on whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, including duplicates. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        packed = b"".join(_compute_fingerprint(text, shingle_words) for text in encoded)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    @arrow_udf("long")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return map_chunks(fingerprint_chunk, texts)

    return fingerprint_texts(text)


def _mark_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_points: int
) -> DataFrame:
    """Flag one row to keep per component. Equal fingerprints share a node to avoid extra edges."""
    fingerprints_df = to_working_rows(docs).select(
        "doc_key", simhash("text", shingle_words).alias("node")
    )
    fingerprints_df = store(
        fingerprints_df.withColumn("place", monotonically_increasing_id()),
        "fingerprints",
    )
    fingerprints_df = with_salt(fingerprints_df, "place")
    nodes_df = aggregate_salted_groups(
        fingerprints_df,
        ["node"],
        first=F.min(struct("doc_key", "place")),
        copies=count("*"),
    )
    distinct_df = nodes_df.selectExpr("node AS fingerprint")
    edges_df = find_hamming_edges(
        distinct_df, max_distance, spanning=True, shard_points=shard_points
    )
    nodes_df = store(with_component(nodes_df, connected_components(edges_df)), "nodes")
    nodes_df = with_group_aggregates(
        with_salt(nodes_df, "node"),
        ["component"],
        best=F.min("first"),
        component_size=F.sum("copies"),
    )
    nodes_df = store(
        nodes_df.select("node", "salts", "best", "component_size"), "components"
    )
    return join_aggregates(fingerprints_df, nodes_df, ["node"]).withColumn(
        "kept", expr("place = best.place")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Return `doc_id`, hex `fingerprint`, `component_id`, `component_size` and `kept` per row.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`; the
    search is exact. A component's id is its smallest `doc_id` (nulls last), and exactly one row
    with that id is `kept`, even among duplicate rows. Null texts and texts with no words have
    fingerprint zero and are matched like any other. Long texts are not truncated, other columns
    are ignored and empty input produces no rows. `shard_points` only affects task size.
    """
    return _mark_near_duplicates(
        docs, shingle_words, max_distance, shard_points
    ).selectExpr(
        "doc_key.doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "best.doc_key.doc_id AS component_id",
        "component_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their original columns."""
    return filter_kept_documents(
        docs, _mark_near_duplicates(docs, shingle_words, max_distance, SHARD_POINTS)
    )
