"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from laytime.llm.frames import salted_join
from laytime.session import materialize


def roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns of the same orderable type. In each iteration, every node takes its smallest
    neighbour as its parent, redirects its parent edge to the grandparent, and moves its other edges to the
    parents of their endpoints (Liu and Tarjan, 2019). Path lengths halve until every component is a star.
    Each iteration is materialized to avoid recomputation after an executor is lost.
    """
    src_col, dst_col = edges.columns
    oriented_df = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("other")
    )
    current_df = materialize(oriented_df.where("node != other").distinct())
    while True:
        nodes_df = current_df.union(current_df.selectExpr("other", "NULL"))
        parents_df = materialize(
            nodes_df.groupBy("node").agg(
                F.min("other").alias("parent"), count("*").alias("edges")
            )
        )
        joined_df = salted_join(
            current_df, parents_df, ["node"], members="edges", spread_by="other"
        ).drop("edges")
        other_parents_df = parents_df.toDF("other", "above", "edges")
        joined_df = salted_join(
            joined_df, other_parents_df, ["other"], members="edges", spread_by="node"
        )
        src = when(col("other") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("above", "other")
        grouped = joined_df.where(src != dst).groupBy(
            greatest(src, dst).alias("high"), least(src, dst).alias("low")
        )
        changed = bool_or((src != col("node")) | (dst != col("other")))
        next_df = materialize(grouped.agg(changed.alias("changed")))
        current_df = next_df.selectExpr("high AS node", "low AS other")
        if not next_df.where("changed").count():
            return current_df.withColumnRenamed("other", "root")
