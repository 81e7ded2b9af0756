"""Exact maximum inner product search using branch and bound on one ball tree per shard.

Shards are searched in rounds of increasing size. After each round, a query's k-th best score so far
becomes the threshold for the next, whose shards prune nodes that cannot reach it and return only
vectors that do. Each task processes one shard and one query block, so neither side is broadcast.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reachtally.llm.ball_tree import Node, Search, build_nodes
from reachtally.llm.ids import filter_valid_ids
from reachtally.llm.sizing import compute_partition_count
from reachtally.sources.workspace import materialise

_WAVE_GROWTH = 16


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    shard_bytes: int = 16 * 2**20,
    block_rows: int = 2**14,
    leaf_rows: int = 64,
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query.

    `vectors` has columns `vec_id` and `vector`; `queries` has `query_id` and `vector`.
    `skip_own_id` excludes matches where `vec_id` equals `query_id`. Scores are exact 64-bit
    integers if both inputs have integral element types, and doubles otherwise.

    Returns `query_id`, a one-based `rank`, `vec_id` and `score`, breaking ties by smaller `vec_id`.
    Null vectors and vectors with null or non-finite elements are dropped. Shorter vectors are
    zero-padded. Rows with duplicate `vec_id` values are matched independently, while queries are
    deduplicated by `query_id`, keeping the greatest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = (
        df.schema["vector"].dataType.elementType for df in (vectors, queries)
    )
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    vectors = _filter_valid_vectors(vectors, "vec_id", dtype)
    queries = _filter_valid_vectors(queries, "query_id", dtype).groupBy("query_id")
    queries = materialise(queries.agg(F.max("vector").alias("vector")))
    n_rows, dim = vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    n_shards = compute_partition_count(
        vectors.sparkSession, n_rows * dim * 8, shard_bytes
    )
    n_blocks = max(1, ceil(queries.count() / block_rows))
    trees = materialise(
        vectors.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _build_tree(shard, dim, leaf_rows),
            "shard int, node long, centre array<double>, radius double, "
            f"ids array<long>, vectors array<{dtype}>",
        )
    )

    hits_schema = f"query_id long, vec_id long, score {dtype}"
    top_hits = _top_k_hits(
        vectors.sparkSession.createDataFrame([], hits_schema).limit(0), k
    )
    start = 0
    end = min(_WAVE_GROWTH, ceil(n_shards / 4))
    while start < n_shards:
        thresholds = top_hits.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        round_queries = queries.join(thresholds, "query_id", "left").select(
            "*",
            F.explode(F.sequence(F.lit(start), F.lit(end - 1))).alias("shard"),
            F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).cast("int").alias("block"),
        )
        round_trees = trees.filter(F.col("shard").between(start, end - 1)).withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        cogrouped = round_trees.groupBy("shard", "block").cogroup(
            round_queries.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(
            lambda tree, block: _search_tree(tree, block, dim, k, skip_own_id),
            hits_schema,
        )
        top_hits = materialise(_top_k_hits(hits.unionByName(top_hits.drop("rank")), k))
        start = end
        end = min(end * _WAVE_GROWTH, n_shards)
    return top_hits


def _filter_valid_vectors(df: DataFrame, id_column: str, dtype: str) -> DataFrame:
    vector = F.col("vector").cast(f"array<{dtype}>")
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    return (
        filter_valid_ids(df, id_column)
        .filter(is_finite)
        .select(id_column, vector.alias("vector"))
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per query. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to the index dimension `dim`."""
    vectors = column.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(sizes), max(dim, sizes.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dim]


def _build_tree(shard: pa.Table, dim: int, leaf_rows: int) -> pa.Table:
    vectors = _to_matrix(shard["vector"], dim)
    node_ids, nodes = zip(*build_nodes(shard["vec_id"].to_numpy(), vectors, leaf_rows))
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(nodes)),
            "node": node_ids,
            "centre": [node.centre for node in nodes],
            "radius": [node.radius for node in nodes],
            "ids": [node.ids for node in nodes],
            "vectors": [node.vectors.ravel() for node in nodes],
        }
    )


def _search_tree(
    tree: pa.Table, block: pa.Table, dim: int, k: int, skip_own_id: bool
) -> pa.Table:
    query_ids = block["query_id"].to_numpy()
    thresholds = block["floor"]
    if not len(tree) or not len(block):
        return pa.table(
            {
                "query_id": query_ids[:0],
                "vec_id": query_ids[:0],
                "score": thresholds[:0],
            }
        )
    columns = (
        tree[name].to_numpy() for name in ("node", "centre", "radius", "ids", "vectors")
    )
    nodes = {
        node_id: Node(centre, radius, ids, vectors.reshape(-1, dim))
        for node_id, centre, radius, ids, vectors in zip(*columns)
    }
    min_score = (
        np.iinfo(np.int64).min if pa.types.is_integer(thresholds.type) else -np.inf
    )
    queries = _to_matrix(block["vector"], dim)
    thresholds = thresholds.fill_null(min_score).to_numpy()
    results = Search(queries, thresholds, k, query_ids if skip_own_id else None).run(
        nodes
    )
    return pa.table(
        {
            "query_id": np.repeat(query_ids, results.is_hit.sum(1)),
            "vec_id": results.ids[results.is_hit],
            "score": results.scores[results.is_hit],
        }
    )
