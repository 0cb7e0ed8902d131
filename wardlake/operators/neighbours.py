"""Sorted-neighbourhood pair generation that scales to blocks of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from wardlake.storage.scratch import materialize


def sorted_neighbourhood_edges(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``node``, ``lesser``) between nodes at most ``max_distance`` positions apart.

    Nodes are paired within a ``block``, sorted by ``order`` and then by ``node``. All blocks are
    ranked together in balanced range partitions, so a large block is split across tasks and no
    pair is lost at a partition boundary.
    """
    ranked_df = materialize(
        members_df.orderBy("block", "order", "node").selectExpr(
            "block",
            "node",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS id",
        )
    )
    # One row per range partition.
    offsets_df = (
        ranked_df.groupBy("part")
        .agg(expr("count(*) AS size"), expr("max(id) AS last"))
        .select(
            "part",
            (F.sum("size").over(Window.orderBy("part")) - col("last")).alias("shift"),
        )
    )
    positions_df = ranked_df.join(broadcast(offsets_df), "part").withColumn(
        "place", expr("id + shift")
    )
    neighbour_positions_df = positions_df.selectExpr(
        "block",
        "node AS other",
        f"explode(sequence(place + 1, place + {max_distance})) AS place",
    )
    return (
        neighbour_positions_df.join(positions_df, ["block", "place"])
        .filter("node != other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS lesser")
    )
