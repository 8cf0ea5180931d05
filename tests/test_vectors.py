"""Tests for vector search and clustering against brute-force results."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from meterhouse.retrieval import clusters, queries
from meterhouse.retrieval.neighbours import (
    find_approximate_neighbours,
    find_exact_neighbours,
)
from meterhouse.retrieval.vectors import filter_valid_vectors
from meterhouse.sources.tables import SCHEMAS, read_table
from tests.builders import row_multiset, column
from tests.expected import run_sql


def table(spark, vectors):
    rows = [
        (vec_id, [float(x) for x in vector]) for vec_id, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, SCHEMAS["embeddings"])


def load_valid_unit_vectors(data_dir) -> dict[int, np.ndarray]:
    rows = run_sql("FROM embeddings WHERE embedding IS NOT NULL", data_dir).to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"], float) for row in rows}
    dimension = Counter(map(len, vectors.values())).most_common(1)[0][0]
    return {
        vec_id: vector / np.linalg.norm(vector)
        for vec_id, vector in vectors.items()
        if len(vector) == dimension and np.isfinite(vector).all() and vector.any()
    }


def test_filter_valid_vectors_prefers_larger_dimension_on_tie(spark):
    assert column(
        filter_valid_vectors(table(spark, [[1], [2], [1, 2], [0, 0]])), "vec_id"
    ) == [2]


def test_approximate_neighbour_scores_are_close_to_exact(spark, data_dir):
    unit_vectors = load_valid_unit_vectors(data_dir)
    hits = sorted(queries.approx_nearest_vectors(spark, data_dir).collect())
    for vec_id in unit_vectors:
        query_hits = [hit for hit in hits if hit.vec_id == vec_id]
        assert [hit.hit_rank for hit in query_hits] == [1, 2, 3][: len(query_hits)]
        assert (
            len({vec_id, *(hit.neighbor_id for hit in query_hits)})
            == len(query_hits) + 1
        )
        assert query_hits == sorted(
            query_hits, key=lambda hit: (-hit.score, hit.neighbor_id)
        )
    true_scores = [
        unit_vectors[hit.vec_id] @ unit_vectors[hit.neighbor_id] for hit in hits
    ]
    assert [hit.score for hit in hits] == pytest.approx(true_scores, abs=1e-9)
    matrix = np.array(list(unit_vectors.values()))
    exact_score_sum = np.sort(matrix @ matrix.T - 3 * np.eye(len(matrix)))[:, -3:].sum()
    assert sum(true_scores) >= 0.9 * exact_score_sum


def test_blockwise_exact_search_matches_brute_force(spark):
    vectors = np.random.default_rng(0).normal(size=(50, 3)).astype("float32")
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits_df = find_exact_neighbours(
        table(spark, vectors[:20]), table(spark, vectors), 4, block_rows=7
    )
    neighbour_ids = [hit.neighbor_id for hit in sorted(hits_df.collect())]
    assert (
        neighbour_ids
        == np.argsort(-unit_vectors[:20] @ unit_vectors.T)[:, :4].ravel().tolist()
    )


def test_approximate_search_meets_recall_target_with_many_cells(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 12)).repeat(30, axis=0) + rng.normal(
        0, 0.4, (900, 12)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_neighbours = np.argsort(3 * np.eye(900) - unit_vectors @ unit_vectors.T)[
        :, :3
    ]
    hits = find_approximate_neighbours(table(spark, vectors), cell_rows=100).collect()
    assert len(hits) == 2700
    assert (
        np.mean([hit.neighbor_id in exact_neighbours[hit.vec_id] for hit in hits])
        >= 0.9
    )


@pytest.mark.parametrize("size", [0, 1, 2, 60])
def test_duplicate_vectors_match_lowest_ids_excluding_self(spark, size):
    hits_df = find_approximate_neighbours(table(spark, [[1, 2]] * size), cell_rows=16)
    assert row_multiset(hits_df, "vec_id", "hit_rank", "neighbor_id") == Counter(
        (vec_id, rank, neighbour_id)
        for vec_id in range(size)
        for rank, neighbour_id in enumerate(
            [n for n in range(size) if n != vec_id][:3], 1
        )
    )


def test_clusters_are_non_empty_and_converged(spark, data_dir):
    unit_vectors = load_valid_unit_vectors(data_dir)
    assignments_pdf = queries.cluster_store_vectors(spark, data_dir).toPandas()
    assert sorted(assignments_pdf.vec_id) == sorted(unit_vectors)
    assert set(assignments_pdf.cluster_id) == set(range(16))
    points = np.array([unit_vectors[vec_id] for vec_id in assignments_pdf.vec_id])
    centroids = np.array(
        [points[assignments_pdf.cluster_id == n].mean(axis=0) for n in range(16)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments_pdf.cluster_id]
    assert list(assignments_pdf.distance) == pytest.approx(
        assigned_distances, abs=1e-12
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.97


def test_clusters_do_not_depend_on_partitioning(spark, odd_dir, tmp_path):
    vectors_df = filter_valid_vectors(read_table(spark, odd_dir, "embeddings"))
    index_df = clusters.build_index(vectors_df, str(tmp_path / "whole"), 5)
    repartitioned_df = clusters.build_index(
        vectors_df.repartition(7), str(tmp_path / "spread"), 5
    )
    assert row_multiset(index_df) == row_multiset(repartitioned_df)
    assert (
        column(spark.read.parquet(str(tmp_path / "whole/centres")), "size(centre)")
        == [4] * 5
    )


def test_cluster_count_is_capped_by_distinct_unit_vectors(spark, tmp_path):
    vectors_df = table(spark, [[1, 2], [2, 4], [1, 2], [0, 1], [-1, 0]])
    index_df = clusters.build_index(vectors_df, str(tmp_path))
    cluster_ids = [row.cluster_id for row in sorted(index_df.collect())]
    assert sorted(set(cluster_ids)) == [0, 1, 2] and len(set(cluster_ids[:3])) == 1


def test_empty_cluster_is_reseeded(spark, tmp_path):
    vectors_df = table(spark, [[1, 0], [1, 0.1], [0.1, 1], [0, 1]])
    with patch.object(
        clusters, "_seeds", return_value=np.array([[0.7, 0.7], [-1.0, 0.0]])
    ):
        index_df = clusters.build_index(vectors_df, str(tmp_path), 2)
    first, second, third, fourth = (
        row.cluster_id for row in sorted(index_df.collect())
    )
    assert first == second != third == fourth
