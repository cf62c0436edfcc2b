"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from reelrank.sources.scratch import materialize
from reelrank.tasks import link_to_roots

_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with a ``root`` that uniquely identifies its component.

    Every node is hashed to a ``home`` partition. Each iteration sends an edge to the partitions of both
    endpoints, and each partition contracts its subgraph into stars rooted at the nodes with the lowest
    hash. Path lengths halve per iteration, so even a long chain converges in O(log n) iterations.
    The loop ends when all partitions agree on the root of every shared edge.

    Nodes link to their root through one representative per partition, so a giant component causes no skew.
    Neither does a high-degree node, because edges are first contracted into stars in random partitions.
    Self-loops and edges with a null endpoint are ignored.
    """
    node_type = edges.schema[0].dataType.simpleString()
    schema = f"left {node_type}, right {node_type}, root {node_type}, at_home boolean, settled boolean"
    edge_metrics = Observation()
    edges = edges.toDF("left", "right").filter(col("left") != col("right"))
    edges = materialize(edges.observe(edge_metrics, count("*").alias("edges")))
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        ceil(2 * edge_metrics.get["edges"] / edges_per_task),
    )
    priority_cols = {f"{side}_priority": xxhash64(side) for side in ("left", "right")}
    partition_cols = {
        f"{side}_home": pmod(xxhash64(side), lit(n_partitions))
        for side in ("left", "right")
    }
    endpoint_partitions = array_distinct(array(*partition_cols))

    def contract_to_stars(edges_df: DataFrame, partition_key: Column) -> DataFrame:
        keyed_edges = edges_df.withColumns(priority_cols | partition_cols).withColumn(
            "home", partition_key
        )
        return keyed_edges.groupBy("home").applyInArrow(link_to_roots, schema)

    stars = contract_to_stars(
        edges, pmod(xxhash64("left", "right", spark_partition_id()), lit(n_partitions))
    )
    while True:
        convergence_metrics = Observation()
        stars = contract_to_stars(
            stars.filter(col("left") != col("right")).select("left", "right"),
            explode(endpoint_partitions),
        )
        stars = materialize(
            stars.observe(
                convergence_metrics, count_if(~col("settled")).alias("unsettled")
            )
        )
        if not convergence_metrics.get["unsettled"]:
            return stars.filter("at_home").select(col("left").alias("node"), "root")
