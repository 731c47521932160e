"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the smallest hash, which shrinks the graph by a
constant factor regardless of topology. Long chains therefore converge quickly, and a high-degree node needs only
a min, which supports partial aggregation. Every iteration is materialized to the shared directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, least

from tallyline.operators.skew import join_skewed
from tallyline.workspace import materialize

EDGES_PER_TASK = 500_000


def build_star_edges(
    memberships: DataFrame, node_col: str, group_keys: list[str]
) -> DataFrame:
    """Connect each node to the smallest node with the same `group_keys`, avoiding all-pairs edges."""
    group_bounds = memberships.groupBy(group_keys).agg(
        F.min(node_col).alias("hub"), F.max(node_col).alias("last")
    )
    spokes = join_skewed(memberships, group_bounds.filter("hub != last"), group_keys)
    return spokes.selectExpr(f"{node_col} AS a", "hub AS b").filter("a != b").distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    min_endpoint = least(
        *[
            expr(f"struct(xxhash64({seed}, {end}) AS rank, {end} AS node)")
            for end in "ab"
        ]
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("lower")
    )
    return endpoints.groupBy("node").agg(F.min("lower")["node"].alias("component"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace each endpoint with its merge target, dropping self-loops and duplicate edges."""
    for end in "ab":
        edges = join_skewed(edges, targets.toDF(end, f"new_{end}"), [end])
    contracted = edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    return contracted.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a `component` id, which is one of that component's nodes."""
    edges = materialize(edges)
    mappings = []
    partition_counts = []
    while (edge_count := edges.count()) or not mappings:
        # The graph shrinks fast, so later iterations would write mostly small files at the session's partition count.
        partition_counts.append(
            max(
                edges.sparkSession.sparkContext.defaultParallelism,
                edge_count // EDGES_PER_TASK,
            )
        )
        mappings.append(
            materialize(
                _find_merge_targets(edges, seed=len(mappings)).coalesce(
                    partition_counts[-1]
                )
            )
        )
        edges = materialize(
            _contract_edges(edges, mappings[-1]).coalesce(partition_counts[-1])
        )
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = join_skewed(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return materialize(labels.coalesce(partition_counts[0]))
