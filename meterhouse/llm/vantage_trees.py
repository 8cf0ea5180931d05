"""Find all pairs of 64-bit fingerprints within a Hamming distance using a vantage-point tree.

Each node splits its points at a radius around a vantage point. By the triangle inequality, an
outer point can match an inner one only if it lies within the search distance of the radius. Only
those boundary points are replicated into the inner branch; for all other outer points that branch
is pruned. Spark builds the top of the tree until each shard fits in a task, and each task builds
its subtree the same way.

Bit k of a point's `visits` mask is set if it was replicated at depth k. Two points that share a
bit are also compared in that depth's outer branch, so they are skipped in the inner branch and
every pair is emitted exactly once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct

from meterhouse.llm.components import EDGE_SCHEMA, compute_spanning_edges
from meterhouse.llm.groups import store
from meterhouse.operators.broadcasts import broadcast_if_small

SHARD_POINTS = 100_000
LEAF_POINTS = 256

# `visits` holds one bit per depth. Shards at this depth are searched without further splitting.
_MAX_DEPTH = 62


def _choose_split_radii(
    points: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """For each oversized shard, choose the radius that minimizes the size of its larger branch."""
    shard_window = Window.partitionBy("shard")
    distance_window = Window.partitionBy("shard").orderBy("distance")
    size = F.sum("count").over(shard_window)
    inner_size = F.sum("count").over(
        distance_window.rangeBetween(Window.unboundedPreceding, max_distance)
    )
    outer_size = size - F.sum("count").over(distance_window)
    histogram = points.groupBy("shard", "distance").count()
    splits = histogram.withColumns(
        {"size": size, "larger": greatest(inner_size, outer_size)}
    )
    valid_splits = splits.where(
        (col("size") > shard_points) & (col("larger") < col("size"))
    )
    return valid_splits.groupBy("shard").agg(
        F.min(struct("larger", "distance")).distance.alias("radius")
    )


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Assign points to the leaf shards of the distributed tree.

    A shard's vantage point is the hash of its id, which avoids an extra pass to select one.
    """
    points = store(
        fingerprints.selectExpr("fingerprint", "1L AS shard", "0L AS visits"), "shards"
    )
    for depth in range(_MAX_DEPTH):
        with_distance = points.selectExpr(
            "*", "bit_count(fingerprint ^ xxhash64(shard)) AS distance"
        )
        radii = store(
            _choose_split_radii(with_distance, max_distance, shard_points), "radii"
        )
        if radii.isEmpty():
            break
        sides_expr = f"""CASE WHEN radius IS NULL OR distance <= radius THEN array(0)
            WHEN distance <= radius + {max_distance} THEN array(0, 1) ELSE array(1) END"""
        with_radius = with_distance.join(broadcast_if_small(radii), "shard", "left")
        children = with_radius.selectExpr(
            "*", f"explode({sides_expr}) AS side"
        ).selectExpr(
            "fingerprint",
            "2 * shard + side AS shard",
            f"visits | IF(side = 0 AND distance > radius, {2**depth}L, 0L) AS visits",
        )
        points = store(children, "shards")
    return points


def _iter_leaves(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the point indices and task-local replication masks of each leaf in a task's tree."""
    stack = [(np.arange(len(points)), np.zeros(len(points), np.int64), 0)]
    while stack:
        indices, replica_masks, depth = stack.pop()
        if len(indices) <= LEAF_POINTS or depth == _MAX_DEPTH:
            yield indices, replica_masks
            continue
        vantage_point = points[indices[hash((depth, len(indices))) % len(indices)]]
        distances = np.bitwise_count(points[indices] ^ vantage_point).astype(np.int64)
        cum_counts = np.cumsum(np.bincount(distances, minlength=65 + max_distance))
        max_branch_sizes = np.maximum(
            cum_counts[max_distance:], len(indices) - cum_counts[:65]
        )
        radius = max_branch_sizes.argmin()
        if max_branch_sizes[radius] == len(indices):
            yield indices, replica_masks
            continue
        in_outer = distances > radius
        in_inner = distances <= radius + max_distance
        inner_masks = replica_masks | (in_outer.astype(np.int64) << depth)
        stack.append((indices[in_outer], replica_masks[in_outer], depth + 1))
        stack.append((indices[in_inner], inner_masks[in_inner], depth + 1))


def _search(
    fingerprints: np.ndarray, shard_replica_masks: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one shard's fingerprint pairs within `max_distance`, leaf by leaf."""
    points = fingerprints.view(np.uint64)
    for indices, replica_masks in _iter_leaves(points, max_distance):
        leaf = points[indices]
        for start in range(0, len(leaf), LEAF_POINTS):
            distances = np.bitwise_count(leaf[start : start + LEAF_POINTS, None] ^ leaf)
            left_idx, right_idx = np.nonzero(distances <= max_distance)
            left_idx += start
            shared_bits = (replica_masks[left_idx] & replica_masks[right_idx]) | (
                shard_replica_masks[indices[left_idx]]
                & shard_replica_masks[indices[right_idx]]
            )
            left = fingerprints[indices[left_idx]]
            right = fingerprints[indices[right_idx]]
            should_emit = (left < right) & (shared_bits == 0)
            if should_emit.any():
                yield left[should_emit], right[should_emit]


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    spanning: bool = False,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Return pairs of distinct `fingerprint` values within `max_distance`, with `left` < `right`.

    With `spanning`, each leaf emits only enough edges to preserve its connected components, so
    the edge count of a dense cluster is linear in its size.
    """

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches).sort_by("fingerprint")
        points = shard["fingerprint"].to_numpy()
        replica_masks = shard["visits"].to_numpy()
        for edges in _search(points, replica_masks, max_distance):
            left, right = compute_spanning_edges(*edges) if spanning else edges
            yield pa.record_batch({"left": left, "right": right})

    shards = _assign_shards(fingerprints, max_distance, shard_points)
    return shards.groupBy("shard").applyInArrow(search_shard, EDGE_SCHEMA)
