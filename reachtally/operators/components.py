"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachtally.operators.joins import lookup_join
from reachtally.sources.workspace import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by one of its members.

    `edges` must have two non-null columns of the same type. Each iteration merges nearby nodes and
    drops the resulting self-loops. Small components converge in one or two iterations, and since
    nodes are ranked by hash, a chain of any length takes a logarithmic number of iterations. Each
    iteration is materialised to shared storage to truncate lineage and survive executor loss.
    """
    remaining_edges = materialise(_deduplicate_edges(edges.toDF("node", "other")))
    labels = remaining_edges.select("node", F.col("other").alias("component")).limit(0)
    leader_mappings = []
    while not remaining_edges.isEmpty():
        leaders = materialise(_find_leaders(remaining_edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        remaining_edges = materialise(_contract_edges(remaining_edges, leaders))
    for leaders in reversed(leader_mappings):
        labels = leaders.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's `leader`: the node with the lowest hash within two hops."""
    neighbours = edges.union(edges.select("other", "node"))
    node_rank, other_rank = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("node", "other")
    )
    one_hop_min = neighbours.groupBy("other").agg(
        F.min(F.least(node_rank, other_rank)).alias("lowest")
    )
    return (
        lookup_join(neighbours, one_hop_min, ["other"])
        .groupBy("node")
        .agg(F.min("lowest")["leader"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    half_relabelled = (
        edges.join(leaders, "node").select("other", "leader").toDF("node", "other")
    )
    relabelled = (
        half_relabelled.join(leaders, "node")
        .select("other", "leader")
        .toDF("node", "other")
    )
    return _deduplicate_edges(relabelled)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("node") != F.col("other"))
        .select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        .distinct()
    )
