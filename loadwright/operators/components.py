"""Connected components, based on Bögeholz, Brand and Todor (ICDE 2020).

Each iteration assigns every node a parent, the lowest-hash node among itself and its neighbours,
and contracts the edges onto those parents. The graph shrinks by a constant factor on average, so
even a long chain takes O(log n) iterations. Fully contracted components need no further work.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators.skew import salted_join
from loadwright.workspace import Steps

# A graph of this size has at most a million nodes, so its parent mapping (16 MB) is broadcast.
SMALL_GRAPH_EDGES = 500_000


def connected_components(
    edges: DataFrame, steps: Steps, small_graph_edges: int = SMALL_GRAPH_EDGES
) -> DataFrame:
    """Map each linked `node` in `(node, neighbour)` edges to its `component` representative."""
    levels = []
    edges = steps.temporary(_deduplicate_edges(edges))
    while edge_count := edges.count():
        join = _broadcast_join if edge_count <= small_graph_edges else salted_join
        parents = steps.temporary(_choose_parents(edges, seed=len(levels)))
        levels.append((parents, join))
        # Replace one endpoint with its parent, swap the endpoints, and repeat for the other.
        for _ in range(2):
            edges = join(edges, parents, ["node"], "inner").select(
                "neighbour", "parent"
            )
            edges = edges.toDF("node", "neighbour")
        edges = steps.temporary(_deduplicate_edges(edges))

    components = edges.toDF("node", "component").limit(0)
    for parents, join in reversed(levels):
        parent_components = components.withColumnRenamed("node", "parent")
        components = join(parents, parent_components, ["parent"], "left").select(
            "node", F.coalesce("component", "parent").alias("component")
        )
    return components


def _broadcast_join(
    rows: DataFrame, nodes: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return rows.join(F.broadcast(nodes), keys, how)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = ("node", "neighbour")
    return (
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(
            F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
        )
        .distinct()
    )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed))

    node_has_lower_hash = hash_node("node") < hash_node("neighbour")
    candidate_parent = F.when(node_has_lower_hash, F.col("node")).otherwise(
        F.col("neighbour")
    )
    endpoint = F.explode(F.array("node", "neighbour"))
    return (
        edges.select(candidate_parent.alias("parent"), endpoint.alias("node"))
        .groupBy("node")
        .agg(F.min_by("parent", hash_node("parent")).alias("parent"))
    )
