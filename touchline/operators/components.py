"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import lookup
from touchline.sources.scratch import materialize, materialize_with_metric


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component` (the smallest node in it) and the component's `size`.

    `nodes` has one column of distinct node IDs, and `edges` has two columns of those IDs.

    Each round contracts every node into the minimum of itself and its neighbours. The first two
    rounds use the natural node order, which resolves stars and cliques. Each later pair of rounds
    uses a new hash order. In expectation that shrinks any graph, including long chains, by a
    constant factor, so the rounds are logarithmic in number and progressively cheaper (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). The neighbours of a
    high-degree node are only ever aggregated.
    """
    edges, edge_count = _deduplicate_edges(edges.toDF("a", "b"))
    mappings = []
    while edge_count:
        mapping = materialize(_elect_leaders(edges, seed=len(mappings) // 2))
        mappings.append(mapping)
        partly_mapped = lookup(edges.toDF("node", "b"), mapping, "node").select(
            "b", "leader"
        )
        contracted = lookup(partly_mapped.toDF("node", "a"), mapping, "node").select(
            "a", "leader"
        )
        edges, edge_count = _deduplicate_edges(contracted.toDF("a", "b"))

    leaders = mappings.pop() if mappings else edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        resolved = lookup(mapping, leaders.toDF("leader", "final"), "leader", "left")
        leaders = resolved.select("node", F.coalesce("final", "leader").alias("leader"))
    leaders = materialize(leaders)

    components = leaders.groupBy("leader").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    labelled = nodes.toDF("node").join(
        lookup(leaders, components, "leader"), "node", "left"
    )
    return labelled.select(
        "node",
        F.coalesce("least", "node").alias("component"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct undirected edges, excluding self-loops."""
    without_loops = edges.filter(F.col("a") != F.col("b"))
    canonical = without_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_with_metric(canonical.distinct(), F.count("*"))


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    sort_keys = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        for endpoint in ("a", "b")
    }
    a, b = (
        F.struct(sort_keys[endpoint].alias("order"), F.col(endpoint).alias("node"))
        for endpoint in sort_keys
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))
