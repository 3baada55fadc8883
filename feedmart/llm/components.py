"""Distributed connected components, without collecting the graph to the driver."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feedmart.operators.joins import lookup_join
from feedmart.sources.scratch import checkpoint_eagerly


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between ``node`` and ``other``.

    The root is the smallest node in the component and has no output row of its own.

    Each edge is directed to its smaller endpoint, and a node's smallest target is its parent. Each
    iteration points a node at its grandparent and reconnects its other edges to the parents of
    their endpoints (based on Liu and Tarjan, 2019), until every component is a star. Path lengths
    halve per iteration, and the edge count never grows. Skew from high-degree nodes is handled by
    partial aggregation and salted joins.
    """
    edges_df = checkpoint_eagerly(_build_edges(pairs_df, F.col("node"), F.col("other")))
    while True:
        observation = Observation()
        parents_df = checkpoint_eagerly(
            edges_df.groupBy("node").agg(F.min("target").alias("parent"))
        )
        joined_df = lookup_join(edges_df, parents_df, "node")
        joined_df = lookup_join(
            checkpoint_eagerly(joined_df),
            parents_df.toDF("target", "above"),
            "target",
            "left",
        )
        is_parent_edge = F.col("target") == F.col("parent")
        unconverged_count = F.count_if(
            ~is_parent_edge | F.col("above").isNotNull()
        ).alias("links")
        joined_df = checkpoint_eagerly(
            joined_df.observe(observation, unconverged_count)
        )
        if not observation.get["links"]:
            return parents_df.toDF("node", "root")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        edges_df = checkpoint_eagerly(
            _build_edges(joined_df, src, F.coalesce("above", "target")).distinct()
        )


def _build_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")
    return df.filter(src != dst).select(*endpoints)
