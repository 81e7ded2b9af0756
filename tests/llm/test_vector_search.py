"""Test that branch-and-bound search matches brute force while scoring far fewer vectors."""

import numpy as np

from reachtally.llm.ball_tree import Search, build_nodes
from reachtally.llm.vector_search import top_k_inner_products


def brute_force(
    vectors: list[tuple], queries: list[tuple], k: int, skip_own: bool
) -> list[tuple]:
    result = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if not skip_own or vec_id != query_id
        )
        result += [
            (query_id, rank, hit[1], -hit[0]) for rank, hit in enumerate(scored[:k], 1)
        ]
    return sorted(result)


def search(
    spark, vectors: list[tuple], queries: list[tuple], kind: str, **options
) -> list[tuple]:
    input_dfs = (
        spark.createDataFrame(
            rows, f"{id_column} long, vector array<{kind}>"
        ).selectExpr("*", "'extra' AS shard", "'extra' AS floor", "'extra' AS score")
        for rows, id_column in ((vectors, "vec_id"), (queries, "query_id"))
    )
    return sorted(map(tuple, top_k_inner_products(*input_dfs, **options).collect()))


def test_integer_vectors_with_many_ties_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = list(enumerate(rng.integers(-3, 4, (900, 5)).tolist(), -100))
    vectors += [(vec_id, [3, 3, 3, 3, 3]) for vec_id in range(1_000, 1_400)]
    vectors += [(2_000, []), (2_001, [9]), (2_002, [0, 0, 0, 0, 0, 0, 5]), vectors[7]]
    queries = [*vectors[:-1:37], *vectors[-4:-1], (3_000, [1] * 9)]
    invalid_rows = [(4_000, None), (4_001, [9, None]), (None, [9] * 5)]
    options = {
        "skip_own_id": True,
        "shard_bytes": 2_000,
        "block_rows": 15,
        "leaf_rows": 4,
    }
    actual = search(
        spark, vectors + invalid_rows, queries * 2 + invalid_rows, "int", **options
    )
    assert actual == brute_force(vectors, queries, 10, skip_own=True)


def test_scores_beyond_double_precision_are_exact(spark):
    vectors = [(vec_id, [2**30, vec_id % 7]) for vec_id in range(40)]
    queries = [(0, [2**30, 1])]
    assert search(spark, vectors, queries, "long", k=8) == brute_force(
        vectors, queries, 8, False
    )


def test_returns_all_valid_vectors_when_fewer_than_k(spark):
    vectors = [(1, [0.5, -1.0]), (2, [-0.25, 0.0])]
    invalid_rows = [(3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0])]
    assert search(spark, vectors + invalid_rows, vectors + invalid_rows, "double") == [
        (1, 1, 1, 1.25),
        (1, 2, 2, -0.125),
        (2, 1, 2, 0.0625),
        (2, 2, 1, -0.125),
    ]


def test_bounds_prune_most_clustered_vectors_and_shared_lower_bound_prunes_more():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(32, 16))
    vectors = np.repeat(centres, 128, axis=0) + rng.normal(scale=0.02, size=(4_096, 16))
    nodes = dict(build_nodes(np.arange(4_096), vectors, leaf_rows=16))
    scores = centres @ vectors.T

    baseline = Search(centres, np.full(32, -np.inf), k=5).run(nodes)
    with_lower_bound = Search(centres, np.sort(scores)[:, -20], k=5).run(nodes)
    assert (baseline.ids == np.argsort(-scores)[:, :5]).all() and (
        with_lower_bound.ids == baseline.ids
    ).all()
    assert with_lower_bound.scored < baseline.scored < scores.size / 2
    assert with_lower_bound.scored < scores.size / 8
