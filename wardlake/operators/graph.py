"""Connected components and root lookup for graphs of any depth, in a logarithmic number of passes.

Every pass is materialized to shared storage, so a lost executor costs at most the current pass.
No step collects a node's neighbours in one task: a high-degree node's edges span many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlake.operators.joins import join_skewed, lookup_salted, union_all
from wardlake.storage.scratch import materialize

# Two pointer jumps triple the path length per materialized pass and share one shuffle of the paths.
_JUMPS_PER_PASS = 2


def link_to_min_node(members_df: DataFrame) -> DataFrame:
    """Return edges (``node``, ``lesser``) from each ``node`` to the minimum node of its ``block``.

    For a block of n nodes, these n - 1 edges give the same connectivity as all pairwise edges.
    """
    multi_node_blocks_df = (
        members_df.groupBy("block")
        .agg(expr("min(node) AS lesser"), expr("count(*) AS size"))
        .filter("size > 1")
    )
    edges_df = join_skewed(members_df, multi_node_blocks_df, "block").filter(
        "node != lesser"
    )
    return edges_df.select("node", "lesser").distinct()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Rewrite edges (``node``, ``lesser``) until each points to the minimum node of its component.

    The minimum node itself gets no row. Uses the alternating large-star and small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increases
    the number of edges.
    """
    edges_df = materialize(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def trace_to_roots(edges_df: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping over (``node``, ``parent``) edges, one per node.

    Returns ``node``, ``root`` and ``depth``; the last two are null if the path leads into a cycle.
    Each pass concatenates several paths from the previous pass, and resolved paths aren't
    rewritten. If any active path can reach a root, the shortest one does so in the next pass, so a
    pass that resolves none proves that all remaining paths lead into cycles.
    """
    active_df = materialize(
        edges_df.selectExpr(
            "node", "parent AS reached", "1L AS depth", "false AS ended"
        )
    )
    resolved_dfs = []
    while True:
        known_paths_df = union_all([active_df, *resolved_dfs])
        for _ in range(_JUMPS_PER_PASS):
            active_df = _jump_pointers(active_df, known_paths_df)
        paths_df = materialize(active_df)
        resolved_dfs.append(paths_df.filter("ended"))
        active_df = paths_df.filter("NOT ended")
        if not paths_df.selectExpr("bool_or(ended) AND NOT bool_and(ended)").first()[0]:
            rooted_df = union_all(resolved_dfs).selectExpr(
                "node", "reached AS root", "depth"
            )
            return union_all([rooted_df, active_df.select("node")])


def _jump_pointers(paths_df: DataFrame, known_paths_df: DataFrame) -> DataFrame:
    """Extend each path by the known path from its endpoint. An endpoint without one is a root."""
    next_hops_df = known_paths_df.selectExpr(
        "node AS reached", "reached AS next", "depth AS further", "ended AS ends"
    )
    return lookup_salted(
        paths_df, next_hops_df, "reached", spread_by="node"
    ).selectExpr(
        "node",
        "coalesce(next, reached) AS reached",
        "depth + coalesce(further, 0) AS depth",
        "coalesce(ends, true) AS ended",
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(expr("min(lesser) AS least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with its own minimum neighbour, if that is smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "lesser")
    joined_df = join_skewed(edges_df, min_neighbours_df, "lesser", "left")
    return joined_df.selectExpr("node", "coalesce(least, lesser) AS lesser")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined_df = join_skewed(edges_df, _min_neighbours(edges_df), "node")
    return joined_df.selectExpr(
        "IF(lesser = least, node, lesser) AS node", "least AS lesser"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, lesser, false) AS (id, points)"
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return degrees_df.filter("unsettled").isEmpty()
