"""Traversal of parent-child hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from seriesmill.cluster import materialize_and_count


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return the transitive closure of ``parent`` as distinct (``node``, ``ancestor``) pairs.

    Each node is also paired with itself. Traversal stops at unknown parents, and cycles are
    allowed. Each iteration doubles the path length, so the iteration count is logarithmic in depth.
    """
    known_nodes = nodes.select(col("node").alias("ancestor"))
    edges = nodes.select("node", explode(array("node", "parent")).alias("ancestor"))
    pairs, pair_count = materialize_and_count(
        edges.join(known_nodes, "ancestor", "left_semi").distinct()
    )
    while True:
        second_hops = pairs.select(col("node").alias("middle"), "ancestor")
        first_hops = pairs.select("node", col("ancestor").alias("middle"))
        pairs, new_count = materialize_and_count(
            first_hops.join(second_hops, "middle").drop("middle").distinct()
        )
        if new_count == pair_count:
            return pairs
        pair_count = new_count
