"""Connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.operators.joins import lookup_join
from voxtally.sources.scratch import materialize


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's ``leader``: the minimum of the node and its neighbours under this iteration's ordering."""
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    ranks = {
        endpoint: (
            F.xxhash64(F.lit(iteration), endpoint) if iteration % 3 == 2 else F.lit(0)
        )
        for endpoint in "ab"
    }
    ranked = (
        F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))
        for endpoint, rank in ranks.items()
    )
    return endpoints.groupBy("node").agg(
        F.min(F.least(*ranked))["node"].alias("leader")
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader. Nodes without a leader are unchanged."""
    joined = lookup_join(df, leaders.toDF(column, "_next"), column)
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return each ``node`` in the edge list with its ``component``, identified by one of the component's nodes.

    Each iteration merges nodes with the same leader. Two out of three iterations use the natural node order,
    which contracts a dense cluster in one pass. The third uses a new hash order, which is expected to remove a
    constant fraction of nodes, so even a long chain takes O(log n) iterations, each on a smaller graph.
    """
    edges = materialize(
        edges.select(F.col(source_col).alias("a"), F.col(target_col).alias("b"))
    )
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, len(levels)))
        levels.append(leaders)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", leaders), "b", leaders
        ).filter("a <> b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    components = levels.pop()
    for leaders in reversed(levels):
        components = _relabel_nodes(leaders, "leader", components)
    return components.toDF("node", "component")
