"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from kinfold.operators.skew import join_skewed
from kinfold.workspace import materialize


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Assign each node a leader: the node or neighbour with the lowest hash, which is salted with `step`."""
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({step}, a) <= xxhash64({step}, b), a, b) AS leader",
    )
    return candidates.groupBy("node").agg(
        expr(f"min(struct(xxhash64({step}, leader), leader)).leader AS component")
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined = join_skewed(df, leaders.toDF(column, "_leader"), [column], "left", like)
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` in an edge list (columns `a` and `b`) with a representative node of its `component`.

    Each step merges nodes that share a leader, shrinking the graph by a constant fraction on average.
    Even a long chain therefore takes a logarithmic number of steps, each cheaper than the last. Each
    step's graph is materialized to shared storage so that it survives executor loss.
    """
    edges = materialize(_simplify_edges(edges))
    leaders = [_choose_leaders(edges, 0)]
    while True:
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges, "a", leaders[-1]), "b", leaders[-1], like=edges
        )
        edges = materialize(_simplify_edges(contracted))
        if edges.isEmpty():
            break
        leaders.append(_choose_leaders(edges, len(leaders)))

    labels = leaders.pop()
    for step_leaders in reversed(leaders):
        labels = _replace_with_leaders(step_leaders, "component", labels)
    return labels
