"""Find co-occurring tags, ranked by the exact Jaccard similarity of their video sets.

Tag pairs are generated within each video's tag list, so a popular tag's videos are never self-joined or collected.
Short lists are counted directly, at a bounded cost per tag. Long lists are first reduced to equivalence classes
of tags (the ``kind`` column), which gives the same result without enumerating every tag pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.functions.text import list_entries
from reelrank.operators.joins import lookup_join
from reelrank.operators.ordering import top_k_per_group
from reelrank.sources.scratch import checkpointed, materialize

MIN_SHARED_VIDEOS = 2
_LONGEST_ORDINARY_LIST = 512
_TILE_SIZE = 64
_PARTNERSHIP = ("tag", "tag_videos", "partner", "partner_videos")


def related_tags(videos: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most similar tags for each tag, with their ``shared_videos`` and ``similarity``."""
    tag_lists = checkpointed(_frequent_tag_lists(videos))
    is_long = array_size("tags") > _LONGEST_ORDINARY_LIST
    pair_counts = _count_cooccurrences(tag_lists.filter(~is_long))
    if tag_lists.filter(is_long).count():
        pair_counts = _add_long_list_counts(
            materialize(pair_counts), tag_lists.filter(is_long), k
        )

    shared_videos = col("shared_videos")
    similarity = shared_videos / (
        col("tag_videos") + col("partner_videos") - shared_videos
    )
    scored_pairs = pair_counts.filter(shared_videos >= MIN_SHARED_VIDEOS).withColumn(
        "similarity", similarity
    )
    top_k = top_k_per_group(scored_pairs, ["tag"], [desc("similarity"), "partner"], k)
    return top_k.select("tag", "place", "partner", "shared_videos", "similarity")


def _frequent_tag_lists(videos: DataFrame) -> DataFrame:
    """Return each video's ``tags``, excluding those too rare to reach ``MIN_SHARED_VIDEOS``.

    Each tag includes its ``videos`` count, which avoids a join on the much larger table of tag pairs.
    """
    video_tags = checkpointed(
        videos.select("video_id", explode(list_entries("video_tags")).alias("tag"))
    )
    counts = (
        video_tags.groupBy("tag")
        .agg(count("*").alias("videos"))
        .filter(col("videos") >= MIN_SHARED_VIDEOS)
    )
    return _collect_tag_lists(
        lookup_join(video_tags, checkpointed(counts), "tag", "video_id")
    )


def _collect_tag_lists(video_tags: DataFrame) -> DataFrame:
    sorted_tags = sort_array(collect_list(struct("videos", "tag")))
    return video_tags.groupBy("video_id").agg(sorted_tags.alias("tags"))


def _build_block_pairs(tag_lists: DataFrame) -> DataFrame:
    """Split tag lists into blocks and emit each ``block`` alone and paired with each ``earlier`` block of its list.

    Block pairs (tiles) are small units of work that distribute evenly across tasks. Identical pairs, e.g. from
    tags copied to many videos, are deduplicated and counted in ``copies``.
    """

    def slice_block(index: Column) -> Column:
        return when(index >= 0, F.slice("tags", index * _TILE_SIZE + 1, _TILE_SIZE))

    row, column = col("row"), col("column")
    return (
        tag_lists.withColumn(
            "row",
            explode(sequence(lit(0), floor((array_size("tags") - 1) / _TILE_SIZE))),
        )
        .withColumn("column", explode(sequence(lit(-1), row - 1)))
        .groupBy(slice_block(row).alias("block"), slice_block(column).alias("earlier"))
        .agg(count("*").alias("copies"))
    )


def _count_cooccurrences(tag_lists: DataFrame) -> DataFrame:
    """Count the lists containing both ``tag`` and ``partner``. Pairs are counted once and emitted in both orders."""
    other_tags = coalesce("earlier", F.slice("block", 1, col("position")))
    pair_counts = (
        _build_block_pairs(tag_lists)
        .select("*", posexplode("block").alias("position", "one"))
        .select("copies", "one", explode(other_tags).alias("other"))
        .select("one.tag", "one.videos", "other.tag", "other.videos", "copies")
        .toDF(*_PARTNERSHIP, "copies")
        .groupBy(*_PARTNERSHIP)
        .agg(F.sum("copies").alias("shared_videos"))
    )
    swapped_names = zip(
        ("partner", "partner_videos", "tag", "tag_videos"), _PARTNERSHIP, strict=True
    )
    reversed_pair = struct(*(col(old).alias(new) for old, new in swapped_names))
    return pair_counts.select(
        inline(array(struct(*_PARTNERSHIP), reversed_pair)), "shared_videos"
    )


def _add_long_list_counts(
    pair_counts: DataFrame, long_lists: DataFrame, k: int
) -> DataFrame:
    """Add the long-list co-occurrences that can affect each tag's top ``k`` to the short-list counts.

    Tags that occur in exactly the same long lists form an equivalence class (``kind``), and long lists are
    counted per pair of classes. Tag pairs already seen in short lists look up that count. Other partners rank
    only by that count and their frequency, so for each count only the ``k + 1`` rarest can reach the top ``k``.
    """
    video_tags = long_lists.select("video_id", inline("tags"))
    fingerprint = concat_ws(
        ":", *(bit_xor(xxhash64(lit(seed), "video_id")) for seed in (1, 2))
    )
    tag_classes = materialize(
        video_tags.groupBy("tag", "videos").agg(
            fingerprint.alias("kind"), count("*").alias("lists")
        )
    )
    overlaps = materialize(_count_long_list_overlaps(video_tags, tag_classes))

    for side in ("tag", "partner"):
        class_lookup = tag_classes.select(
            col("tag").alias(side), col("kind").alias(f"{side}_kind")
        )
        pair_counts = lookup_join(
            pair_counts, class_lookup, side, concat("tag", "partner"), "left"
        )
    class_pair_key = concat("tag_kind", lit(" "), "partner_kind").alias("kinds")
    overlap_counts = overlaps.select(class_pair_key, "lists")
    with_overlaps = lookup_join(
        pair_counts.select("*", class_pair_key), overlap_counts, "kinds", "tag", "left"
    )
    known_pairs = with_overlaps.select(
        *_PARTNERSHIP, (col("shared_videos") + zeroifnull("lists")).alias("lists")
    )

    def select_rarest(df: DataFrame, *group_cols: str) -> DataFrame:
        return materialize(
            top_k_per_group(df, group_cols, ["partner_videos", "partner"], k + 1).drop(
                "place"
            )
        )

    class_members = tag_classes.select("tag", "videos", "kind")
    rarest_members = select_rarest(
        class_members.toDF("partner", "partner_videos", "partner_kind"), "partner_kind"
    )
    class_candidates = select_rarest(
        lookup_join(overlaps, rarest_members, "partner_kind", "tag_kind"),
        "tag_kind",
        "lists",
    )
    extra_pairs = lookup_join(
        class_members.toDF("tag", "tag_videos", "tag_kind"),
        class_candidates,
        "tag_kind",
        "tag",
    )
    candidates = known_pairs.unionByName(
        extra_pairs.filter(col("tag") != col("partner")).select(*known_pairs.columns)
    )
    return candidates.groupBy(*_PARTNERSHIP).agg(F.max("lists").alias("shared_videos"))


def _count_long_list_overlaps(
    video_tags: DataFrame, tag_classes: DataFrame
) -> DataFrame:
    """Count the long ``lists`` containing both ``tag_kind`` and ``partner_kind``, which may be the same class."""
    with_classes = lookup_join(
        video_tags, tag_classes.select("tag", "kind", "lists"), "tag", "video_id"
    )
    class_lists = _collect_tag_lists(
        with_classes.select("video_id", "kind", "lists")
        .distinct()
        .toDF("video_id", "tag", "videos")
    )
    cross_class_counts = _count_cooccurrences(class_lists).select(
        "tag", "partner", "shared_videos"
    )
    same_class_counts = tag_classes.select("kind", "kind", "lists").distinct()
    return cross_class_counts.union(same_class_counts).toDF(
        "tag_kind", "partner_kind", "lists"
    )
