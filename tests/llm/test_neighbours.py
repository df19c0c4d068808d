import numpy as np
import pytest
from pyspark.sql.functions import col

from boxsift.llm.forest import fit_forest
from boxsift.llm.neighbours import ForestSearchConfig, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows, create_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def search_neighbours(spark, rows, **config_kwargs):
    embeddings_df = with_conflicting_columns(create_df(spark, rows, EMBEDDING_SCHEMA))
    return collect_sorted_rows(
        nearest_neighbours(
            embeddings_df,
            embeddings_df.where(col("vec_id") % 20 == 0),
            ForestSearchConfig(**config_kwargs),
        )
    )


@pytest.mark.parametrize(
    "shape", ["unclustered", "uneven norms and one frequent vector"]
)
def test_meets_recall_target_and_ranks_by_exact_score(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 24)).astype(np.float32)
    if shape != "unclustered":
        vectors *= rng.uniform(0.2, 3, (6000, 1))
        vectors[::3] = vectors[0] * 4
    neighbours = search_neighbours(
        spark,
        enumerate(vectors.tolist()),
        sample_rows=1000,
        tile_rows=400,
        leaf_rows=16,
    )
    scores = vectors[::20].astype(float) @ vectors.astype(float).T
    scores[range(300), range(0, 6000, 20)] = -np.inf
    ground_truth = {
        (20 * i, j)
        for i, top_k in enumerate(np.argsort(-scores.round(9), kind="stable")[:, :20])
        for j in top_k
    }
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in range(0, 6000, 20) for rank in range(1, 21)
    ]
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3], row[2]))
    assert [score for *_, score in neighbours] == pytest.approx(
        [scores[q // 20, v] for q, _, v, _ in neighbours], rel=1e-12
    )
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in neighbours}
    ) >= 0.9 * len(ground_truth)


def test_traversal_starts_at_query_leaves_and_visits_every_leaf():
    vectors = np.random.default_rng(0).normal(size=(512, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = fit_forest(vectors, 1.0, n_trees=3, depth=4, seed=0)
    visited_leaves = list(forest.visit(vectors[7]))
    assert visited_leaves[:3] == forest.leaves_of(vectors[7:8])[0].tolist() and sorted(
        visited_leaves
    ) == list(range(48))
    assert set(forest.sampled_rows) == {32}


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0, 0.0]),
        (4, [0.0, 1.0]),
    ]
    neighbours = search_neighbours(
        spark,
        [
            *valid_rows,
            (None, [9.0, 9.0]),
            *((20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
        ],
    )
    assert neighbours == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, 0.0),
        (0, 4, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search_neighbours(spark, rows) == []
