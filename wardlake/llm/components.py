"""Connected components over an edge list of document IDs."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame

from wardlake.operators.graph import connected_components
from wardlake.workers import Batches, Columns, to_column_batches, map_batches


def find_connected_components(
    edges_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Map each ``doc_id`` to its ``component``, the smallest reachable ID. Roots are omitted.

    ``edges_df`` (``node``, ``lesser``) must be materialized. Each task first contracts its edges
    with a memory-bounded union-find, which saves most iterations of the distributed algorithm.
    """

    def contract_edges(batches: Batches) -> Iterator[Columns]:
        parents: dict[int, int] = {}
        for batch in batches:
            for edge in zip(
                batch["node"].to_pylist(), batch["lesser"].to_pylist(), strict=True
            ):
                min_root, max_root = sorted(_find_root(parents, node) for node in edge)
                if min_root != max_root:
                    parents[max_root] = min_root
            if len(parents) >= edges_per_task:
                yield from to_column_batches(
                    (node, _find_root(parents, node)) for node in parents
                )
                parents = {}
        yield from to_column_batches(
            (node, _find_root(parents, node)) for node in parents
        )

    n_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
    contracted_df = map_batches(
        edges_df.coalesce(n_partitions), contract_edges, "node long, lesser long"
    )
    return connected_components(contracted_df).selectExpr(
        "node AS doc_id", "lesser AS component"
    )


def _find_root(parents: dict[int, int], node: int) -> int:
    path = []
    while node in parents:
        path.append(node)
        node = parents[node]
    for path_node in path:
        parents[path_node] = node
    return node
