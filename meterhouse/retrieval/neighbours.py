"""Exact and approximate k-nearest-neighbour search by cosine similarity.

Results have the columns `vec_id`, `hit_rank`, `neighbor_id` and `score`.
"""

import itertools
import logging
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.operators.ranking import top_n_per_group
from meterhouse.retrieval.vectors import to_normalized_matrix, iter_normalized_slices
from meterhouse.storage import materialize

log = logging.getLogger(__name__)

# Target number of query vectors sent to the tasks in one block.
BLOCK_ROWS = 4_096

LEAF_ROWS = 1_024
LEAVES_PER_TASK = 64

_PAIR_SCHEMA = "vec_id bigint, neighbor_id bigint, score double"


def _top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (rows, columns, values) of each row's top k finite scores; lowest column wins ties."""
    rows, top_entries = np.arange(len(scores)), []
    for _ in range(k):
        columns = scores.argmax(axis=1)
        top_entries.append((rows, columns, scores[rows, columns]))
        scores[rows, columns] = -np.inf
    rows, columns, values = map(np.concatenate, zip(*top_entries))
    is_finite = np.isfinite(values)
    return rows[is_finite], columns[is_finite], values[is_finite]


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, k: int, skip_self: bool
) -> Iterator[pa.RecordBatch]:
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_matrix = to_normalized_matrix(candidates["embedding"])
    for batch, query_matrix in iter_normalized_slices(queries.to_batches()):
        # Round so that identical candidates tie exactly, regardless of their matrix position.
        query_ids = batch["vec_id"].to_numpy()
        scores = (query_matrix @ candidate_matrix.T).round(12)
        if skip_self:
            scores[query_ids[:, None] == candidate_ids] = -np.inf
        query_idx, candidate_idx, top_scores = _top_k_per_row(scores, k)
        yield pa.record_batch(
            {
                "vec_id": query_ids[query_idx],
                "neighbor_id": candidate_ids[candidate_idx],
                "score": top_scores,
            }
        )


def _rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_group(
        pairs, ["vec_id"], ["score DESC", "neighbor_id"], k, "hit_rank"
    )
    return ranked.select("vec_id", "hit_rank", *pairs.drop("vec_id").columns)


def _split_into_leaves(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Yield chunks of at most `max_rows` rows, balancing the last two to avoid a tiny chunk."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= 2 * max_rows:
            yield table[:max_rows]
            table = table[max_rows:]
        buffered = table.to_batches()
    if buffered:
        table = pa.Table.from_batches(buffered)
        leaf_size = math.ceil(len(table) / math.ceil(len(table) / max_rows))
        yield from (
            table[start : start + leaf_size]
            for start in range(0, len(table), leaf_size)
        )


def find_exact_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find each query's `k` nearest vectors by brute force, in O(queries * vectors) time.

    Queries are sent to the vector partitions in blocks of about `block_rows`, and only each task's
    top hits are shuffled.
    """

    def search_partition(
        query_block: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for candidates in _split_into_leaves(batches, block_rows):
            yield from _find_nearest_neighbours(
                query_block, candidates, k, skip_self=False
            )

    queries = materialize(queries, "queries")
    num_blocks = math.ceil(queries.count() / block_rows) or 1
    query_blocks = (
        queries.where(f"pmod(hash(vec_id), {num_blocks}) = {n}").toArrow()
        for n in range(num_blocks)
    )
    block_hits = (
        vectors.mapInArrow(partial(search_partition, block), _PAIR_SCHEMA)
        for block in query_blocks
    )
    return reduce(
        DataFrame.union,
        (materialize(_rank_neighbours(hits, k), "hits") for hits in block_hits),
    )


def _search_one_tree(
    vectors: DataFrame, num_partitions: int, seed: int, k: int, cell_rows: int
) -> DataFrame:
    """Sort vectors by a 63-bit random-hyperplane hash, split them into leaves and search each."""

    def add_hyperplane_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, matrix in iter_normalized_slices(batches):
            planes = np.random.default_rng(seed).normal(size=(matrix.shape[1], 63))
            yield batch.append_column(
                "sides", pa.array((matrix @ planes > 0) @ 2 ** np.arange(63))
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaf in _split_into_leaves(batches, cell_rows):
            yield from _find_nearest_neighbours(leaf, leaf, k, skip_self=True)

    hashed = vectors.mapInArrow(
        add_hyperplane_hash, f"{vectors.schema.toDDL()}, sides bigint"
    )
    partitioned = hashed.repartitionByRange(num_partitions, "sides", "vec_id")
    return partitioned.sortWithinPartitions("sides", "vec_id").mapInArrow(
        search_partition, _PAIR_SCHEMA
    )


def _search_forest(
    vectors: DataFrame, k: int, target_recall: float, cell_rows: int
) -> DataFrame:
    """Search additional trees until the estimated recall reaches `target_recall`.

    The trees are independent, so among the latest tree's hits in the merged top k, the fraction
    that earlier trees had already found estimates the recall before that tree.
    """
    num_partitions = math.ceil(vectors.count() / (cell_rows * LEAVES_PER_TASK)) or 1
    top_hits = vectors.sparkSession.range(0).selectExpr(
        "id AS vec_id", "id AS neighbor_id", "0D AS score"
    )
    for tree_idx in itertools.count():
        tree_hits = _search_one_tree(vectors, num_partitions, tree_idx, k, cell_rows)
        previous_hits = with_columns(top_hits.select(tree_hits.columns), is_new="false")
        pairs = previous_hits.union(with_columns(tree_hits, is_new="true"))
        merged = aggregate_by(
            pairs.repartition("vec_id"),
            ["vec_id", "neighbor_id"],
            score="max(score)",
            is_hit="max(is_new)",
            was_known="NOT min(is_new)",
        )
        top_hits = materialize(_rank_neighbours(merged, k), "neighbours")
        estimated_recall = (
            top_hits.where("is_hit")
            .selectExpr("coalesce(avg(int(was_known)), 1)")
            .first()[0]
        )
        if estimated_recall >= target_recall:
            log.info("searched %d trees", tree_idx + 1)
            return top_hits.select("vec_id", "hit_rank", "neighbor_id", "score")


def find_approximate_neighbours(
    vectors: DataFrame,
    k: int = 3,
    target_recall: float = 0.9,
    cell_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Find each valid vector's approximate `k` nearest neighbours, excluding itself.

    Each random-projection tree splits the vectors into leaves of at most `cell_rows` rows, which
    are searched by brute force, so scores are exact cosine similarities. Each tree costs one
    shuffle and work proportional to the table size.
    """
    vectors = materialize(vectors, "vectors")
    # The lowest id wins ties, so duplicates beyond the first k + 1 can never be a neighbour.
    candidates = top_n_per_group(vectors, ["embedding"], ["vec_id"], k + 1, "hit_rank")
    candidates = materialize(candidates, "members")
    exact_matches = candidates.where(f"hit_rank <= {k}").withColumnRenamed(
        "vec_id", "neighbor_id"
    )
    duplicate_hits = vectors.join(candidates, "vec_id", "left_anti").join(
        exact_matches, "embedding"
    )
    forest_hits = _search_forest(
        candidates.drop("hit_rank"), k, target_recall, cell_rows
    )
    return forest_hits.union(
        duplicate_hits.selectExpr("vec_id", "hit_rank", "neighbor_id", "1D")
    )
