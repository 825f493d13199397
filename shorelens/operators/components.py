"""Connected components for graphs that may contain very long paths and very high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorelens.session import checkpoint_to_parquet

# A star graph contracts in two passes under one node ordering, while a path needs new orderings to keep shrinking.
PASSES_PER_ORDERING = 3


def with_component(df: DataFrame, node_expr: str, edges: DataFrame) -> DataFrame:
    """Add a `component` id shared by all rows whose `node_expr` values are connected by `edges` (`a`, `b`).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the neighbour with the
    smallest hash until no edges remain. Each hash ordering eliminates a constant fraction of the nodes, so even a
    single long path takes only a logarithmic number of passes.
    """
    edges = checkpoint_to_parquet(_to_undirected_edges(edges))
    leader_mappings = []
    while not edges.isEmpty():
        leader_mappings.append(
            checkpoint_to_parquet(
                _leaders(edges, seed=len(leader_mappings) // PASSES_PER_ORDERING)
            )
        )
        edges = checkpoint_to_parquet(
            _to_undirected_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leader_mappings[-1]),
                    "b",
                    leader_mappings[-1],
                )
            )
        )

    leaders = (
        leader_mappings.pop() if leader_mappings else edges.toDF("member", "leader")
    )
    for mapping in reversed(leader_mappings):
        leaders = checkpoint_to_parquet(
            _replace_with_leaders(mapping.toDF("a", "b"), "b", leaders).toDF(
                "member", "leader"
            )
        )
    return _replace_with_leaders(
        df.withColumn("component", F.expr(node_expr)), "component", leaders
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node in `edges` to its leader: the node with the smallest hash among itself and its neighbours."""
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS member",
        f"if(xxhash64(a, {seed}) <= xxhash64(b, {seed}), a, b) AS leader",
    )
    return candidates.groupBy("member").agg(
        F.expr(f"min_by(leader, xxhash64(leader, {seed})) AS leader")
    )


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its leader, leaving unmapped nodes unchanged."""
    joined = df.join(leaders, F.expr(f"{node_col} = member"), "left")
    return joined.withColumn(node_col, F.coalesce("leader", node_col)).drop(
        "member", "leader"
    )
