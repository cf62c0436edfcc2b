"""Graph analysis of the video-to-video links found in descriptions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, get, lit

from reelrank.functions.text import linked_ids
from reelrank.operators.components import connected_components
from reelrank.operators.joins import lookup_join
from reelrank.operators.ordering import best_video_id
from reelrank.sources.scratch import checkpointed

DAMPING = 0.85
_HOPS_PER_CHECKPOINT = 5


def extract_video_links(videos: DataFrame) -> DataFrame:
    """Return the distinct ``source`` to ``target`` links, excluding self-links and unknown targets."""
    raw_links = videos.select(
        col("video_id").alias("source"),
        explode(linked_ids("video_text")).alias("target"),
    )
    outgoing_links = checkpointed(raw_links.filter(col("source") != col("target")))
    known_targets = videos.select(col("video_id").alias("target"))
    return lookup_join(
        outgoing_links, known_targets, "target", "source", "left_semi"
    ).select("source", "target")


def link_authority(videos: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each video's ``links_in``, ``links_out`` and PageRank ``authority``, scaled to a mean of 1.

    In each iteration every video gets the same teleport score plus contributions from incoming links.
    The final authority is therefore the last teleport score plus a weighted sum of *flows*: the rank
    mass that reaches a video in exactly 1, 2, ... hops when every video starts with 1. Flows involve
    only linked videos, shrink as paths end, and need no global aggregation between hops.
    """
    # A video's outgoing links all come from a single description, so each window partition is small.
    out_degree = count("*").over(Window.partitionBy("source"))
    links = checkpointed(
        extract_video_links(videos).withColumn("links_out", out_degree)
    )
    flows = _propagate_flows(links, iterations)
    flow_totals = dict(flows.groupBy("hops").agg(F.sum("flow")).collect())
    teleport_scores = _teleport_scores(flow_totals, videos.count(), iterations)
    hop_weights = lit(
        [
            DAMPING**hops * teleport_scores[iterations - hops]
            for hops in range(iterations + 1)
        ]
    )

    source = col("source").alias("video_id")
    target = col("target").alias("video_id")
    contribution_dfs = (
        videos.select("video_id", lit(teleport_scores[iterations]).alias("amount")),
        flows.select(target, (col("flow") * get(hop_weights, "hops")).alias("amount")),
        links.select(target, lit(True).alias("inward")),
        links.select(source, lit(True).alias("outward")),
    )
    contributions = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), contribution_dfs
    )
    return contributions.groupBy("video_id").agg(
        count("inward").alias("links_in"),
        count("outward").alias("links_out"),
        F.sum("amount").alias("authority"),
    )


def _propagate_flows(links: DataFrame, max_hops: int) -> DataFrame:
    """Compute the ``flow`` reaching each ``target`` for every number of ``hops`` up to ``max_hops``."""
    # Only videos with incoming links propagate flow after the first hop, which prunes most links.
    reachable_sources = links.select(col("target").alias("source")).distinct()
    reachable_links = checkpointed(links.join(reachable_sources, "source", "left_semi"))
    checkpoints, pending = [], []
    links_with_flow = links.withColumn("flow", lit(1.0))
    for hops in range(1, max_hops + 1):
        inflows = links_with_flow.groupBy("target").agg(
            F.sum(col("flow") / col("links_out")).alias("flow")
        )
        pending.append(inflows.withColumn("hops", lit(hops)))
        # The hops between two checkpoints run as one query, so they reuse a single shuffle of the links.
        if len(pending) == _HOPS_PER_CHECKPOINT or hops == max_hops:
            checkpoints.append(checkpointed(reduce(DataFrame.unionByName, pending)))
            inflows = checkpoints[-1].filter(col("hops") == hops)
            pending = []
        links_with_flow = reachable_links.join(
            inflows.select(col("target").alias("source"), "flow"), "source"
        )
    return reduce(DataFrame.unionByName, checkpoints)


def _teleport_scores(
    flow_totals: dict[int, float], video_count: int, iterations: int
) -> list[float]:
    """Return each iteration's teleport score, chosen so that the mean including link contributions is 1."""
    scores = [1.0]
    for step in range(1, iterations + 1):
        mean_link_contribution = sum(
            DAMPING**hops * scores[step - hops] * total / video_count
            for hops, total in sorted(flow_totals.items())
            if hops <= step
        )
        scores.append(1.0 - mean_link_contribution)
    return scores


def linked_groups(scored: DataFrame) -> DataFrame:
    """Return the smallest id, size and top-scoring video of each video's connected component."""
    components = connected_components(extract_video_links(scored)).withColumnRenamed(
        "node", "video_id"
    )
    component_stats = checkpointed(
        components.join(scored.select("video_id", "score"), "video_id")
        .groupBy("root")
        .agg(
            F.min("video_id").alias("group_id"),
            count("*").alias("group_size"),
            best_video_id().alias("best_video_id"),
        )
    )
    members = lookup_join(components, component_stats, "root", "video_id")
    return (
        scored.select("video_id")
        .join(members, "video_id", "left")
        .select(
            "video_id",
            coalesce("group_id", "video_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            coalesce("best_video_id", "video_id").alias("best_video_id"),
        )
    )
