"""Deterministic k-means on unit vectors.

Each iteration is one pass over the vectors, with partial sums per cluster computed in each task.
Distances and sums use values quantized to integers, so summation order has no effect. Unlike
MLlib's k-means, the result is therefore independent of partitioning and task retries.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from meterhouse.operators.columns import aggregate_by
from meterhouse.retrieval.vectors import (
    to_list_array,
    to_normalized_matrix,
    iter_normalized_slices,
)
from meterhouse.sinks.files import store_result
from meterhouse.storage import cached

_DISTANCE_SCALE = 2.0**24
_SUM_SCALE = 2.0**50


@dataclass(frozen=True)
class Clustering:
    """`anchors` are the centroids used for assignment; `centres` are the resulting means."""

    anchors: np.ndarray
    centres: np.ndarray


def _quantize(points: np.ndarray) -> np.ndarray:
    return np.rint(points * _DISTANCE_SCALE)


def _find_nearest_anchors(unit_vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    quantized = _quantize(anchors)
    return np.argmin(
        (quantized * quantized).sum(axis=1) - 2 * _quantize(unit_vectors) @ quantized.T,
        axis=1,
    )


def _seeds(vectors: DataFrame, count: int) -> np.ndarray:
    """Select up to `count` initial centroids: the distinct unit vectors with the lowest hashes."""

    def select_candidates(batches):
        for _, unit_vectors in iter_normalized_slices(batches):
            points = _quantize(unit_vectors)
            hash_weights = (
                np.random.default_rng(0).integers(2**63, size=points.shape[1]) | 1
            )
            hashes, indices = np.unique(
                points.astype("int64") @ hash_weights, return_index=True
            )
            candidates = to_list_array(points[indices[:count]] / _DISTANCE_SCALE)
            yield pa.record_batch({"hash": hashes[:count], "point": candidates})

    candidates_df = vectors.mapInArrow(
        select_candidates, "hash bigint, point array<double>"
    )
    seed_rows = candidates_df.dropDuplicates(["hash"]).orderBy("hash").take(count)
    return np.array([row.point for row in seed_rows])


def _run_kmeans_step(
    vectors: DataFrame, anchors: np.ndarray, previous_anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Assign vectors to `anchors`; return cluster sizes, vector sums and the reassignment count."""

    def compute_partial_totals(batches):
        for _, unit_vectors in iter_normalized_slices(batches):
            labels = _find_nearest_anchors(unit_vectors, anchors)
            reassigned = labels != _find_nearest_anchors(unit_vectors, previous_anchors)
            values = np.column_stack(
                [np.ones(len(labels)), reassigned, np.rint(unit_vectors * _SUM_SCALE)]
            )
            order = np.argsort(labels)
            cluster_ids, offsets = np.unique(labels[order], return_index=True)
            totals = np.add.reduceat(values.astype("int64")[order], offsets)
            yield pa.record_batch(
                {"cluster": cluster_ids, "totals": to_list_array(totals)}
            )

    partial_df = vectors.mapInArrow(
        compute_partial_totals, "cluster bigint, totals array<bigint>"
    )
    summed = aggregate_by(
        partial_df.selectExpr("cluster", "posexplode(totals) AS (position, value)"),
        ["cluster", "position"],
        total="CAST(sum(CAST(value AS decimal(28,0))) AS double)",
    ).toArrow()
    totals = np.zeros((len(anchors), anchors.shape[1] + 2))
    totals[summed["cluster"].to_numpy(), summed["position"].to_numpy()] = summed[
        "total"
    ].to_numpy()
    return totals[:, 0], totals[:, 2:] / _SUM_SCALE, totals[:, 1].sum()


def _assign_clusters(vectors: DataFrame, clustering: Clustering) -> DataFrame:
    anchors = clustering.anchors
    centres = clustering.centres

    def assign(batches):
        for batch, unit_vectors in iter_normalized_slices(batches):
            labels = _find_nearest_anchors(unit_vectors, anchors)
            distances = np.linalg.norm(unit_vectors - centres[labels], axis=1)
            batch = batch.append_column("cluster_id", pa.array(labels.astype("int32")))
            yield batch.append_column("distance", pa.array(distances))

    return vectors.mapInArrow(
        assign, f"{vectors.schema.toDDL()}, cluster_id int, distance double"
    )


def fit_clusters(
    vectors: DataFrame, count: int, min_stable_fraction: float = 0.975
) -> Clustering:
    """Fit `count` non-empty clusters, or one per distinct unit vector if there are fewer.

    Iterate until at least `min_stable_fraction` of the vectors are nearest to their own centroid.
    """
    anchors = _seeds(vectors, count)
    if not len(anchors):
        return Clustering(anchors, anchors)
    clustering, seen_states = None, set()
    while (
        state := (anchors.tobytes(), clustering and clustering.anchors.tobytes())
    ) not in seen_states:
        seen_states.add(state)
        sizes, sums, num_reassigned = _run_kmeans_step(
            vectors, anchors, clustering.anchors if clustering else anchors
        )
        if clustering and num_reassigned <= (1 - min_stable_fraction) * sizes.sum():
            return clustering
        if sizes.all():
            clustering = Clustering(anchors, sums / sizes[:, None])
            anchors = clustering.centres
        else:
            # Reseed an empty cluster with the vector farthest from its assigned centroid.
            assignments_df = _assign_clusters(vectors, Clustering(anchors, anchors))
            farthest = (
                assignments_df.orderBy(desc("distance"), "vec_id").limit(1).toArrow()
            )
            clustering, anchors = None, anchors.copy()
            anchors[sizes.argmin()] = to_normalized_matrix(farthest["embedding"])[0]
    raise RuntimeError("the clusters return to an earlier state without settling")


def build_index(vectors: DataFrame, path: str, count: int = 16) -> DataFrame:
    """Cluster valid vectors, write `centres` and `assignment` under `path`; return assignments."""
    with cached(vectors):
        clustering = fit_clusters(vectors, count)
        assignments_df = _assign_clusters(vectors, clustering).drop("embedding")
        assignments_df = store_result(assignments_df, f"{path}/assignment")
    centres = pa.table(
        {
            "cluster_id": pa.array(range(len(clustering.centres)), pa.int32()),
            "centre": pa.array(clustering.centres.tolist(), pa.list_(pa.float64())),
        }
    )
    store_result(vectors.sparkSession.createDataFrame(centres), f"{path}/centres")
    return assignments_df
