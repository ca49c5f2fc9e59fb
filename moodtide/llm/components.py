"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from moodtide.llm.scratch import Scratch
from moodtide.scaling.partitions import compute_partition_count

# There are far fewer edges than documents, so size files by edge count instead of writing one per shuffle partition.
_EDGES_PER_FILE = 2_000_000


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    In each iteration, a node takes its smallest neighbour as its parent. The edge to the parent is then shortcut to
    the grandparent, and every other edge is rewired to the parents of its endpoints (Liu and Tarjan, 2019), so the
    iteration count is logarithmic in the component size. Both sides of the joins are materialized, which lets
    adaptive query execution split the skewed edges of a high-degree node across tasks.
    """
    src, dst = col("node"), col("other")
    edges_df = edges_df.toDF("node", "other")
    n_files = compute_partition_count(
        edges_df.sparkSession, edges_df.count(), _EDGES_PER_FILE
    )
    while True:
        edges_df = (
            edges_df.filter(src != dst)
            .select(greatest(src, dst), least(src, dst))
            .toDF("node", "other")
        )
        edges_df = edges_df.distinct()
        parents_df = scratch.store(
            edges_df.groupBy("node")
            .agg(F.min("other").alias("parent"))
            .coalesce(n_files)
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("other", "others_parent"), "other", "left"
        )
        is_parent_edge = dst == col("parent")
        rewired_df = scratch.store(
            joined_df.select(
                (is_parent_edge & col("others_parent").isNull()).alias("is_settled"),
                when(is_parent_edge, src).otherwise(col("parent")).alias("node"),
                coalesce("others_parent", dst).alias("other"),
            ).coalesce(n_files)
        )
        edges_df = rewired_df.drop("is_settled")
        if rewired_df.filter(~col("is_settled")).isEmpty():
            return edges_df.toDF("node", "root")
