"""Connected components by randomised contraction (Boegeholz, Brand and Todor 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours. The remaining
edges between groups form the next, smaller graph. The expected number of iterations is logarithmic for any graph
shape, including long chains. An iteration is one groupBy with partial aggregation and two joins whose skewed keys are
split by adaptive query execution, so no single task has to hold a whole component or all of a node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.randomness import random_sort_key
from keelwatch.operators.staging import stage_lookup, stage_with_metric, union_all


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has an edge (a, b) to another node to the ``root`` of its component.

    Nodes are 64-bit integers, and a root is an arbitrary node of the component.
    """
    parent_mappings = []
    edges, n_edges = _deduplicate_and_stage_edges(edges)
    while n_edges or not parent_mappings:
        parent_mappings.append(
            stage_lookup(_select_parents(edges, seed=len(parent_mappings)))
        )
        edges, n_edges = _deduplicate_and_stage_edges(
            _replace_with_roots(
                _replace_with_roots(edges, "a", parent_mappings[-1]),
                "b",
                parent_mappings[-1],
            )
        )
    roots = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        roots = stage_lookup(_replace_with_roots(parents, "root", roots))
    return roots


def _deduplicate_and_stage_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate edges, and return the staged edges with their count."""
    canonical_edges = edges.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return stage_with_metric(canonical_edges.distinct(), F.count("*"))


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = union_all(
        [edges.toDF("node", "other"), edges.toDF("other", "node")]
    )
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min_by("other", random_sort_key(seed, "other")).alias("other")
    )
    parent = F.when(
        random_sort_key(seed, "other") < random_sort_key(seed, "node"), F.col("other")
    ).otherwise(F.col("node"))
    return min_neighbours.select("node", parent.alias("root"))


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = df.join(roots.toDF(column, "replacement"), column, "left")
    return joined.withColumn(column, F.coalesce("replacement", column)).select(
        df.columns
    )
