"""Validate related videos and related tags against brute-force pairwise comparison."""

import math
import random
from pathlib import Path
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelrank.operators import related, tag_partners
from reelrank.operators.ranking import with_score
from reelrank.operators.related import related_videos
from reelrank.plans import search, search_sql
from reelrank.sources.scan import load_table
from tests.building import RUN_DAY, make_dataframe, video, write_tables
from tests.comparing import to_sorted_tuples, assert_same_rows, to_dict_by_key, run_sql


def generate_videos_with_text(count):
    rng = random.Random(7)
    words = [f"word{n}" for n in range(200)]
    texts = (" ".join(rng.sample(words, rng.randrange(60))) for _ in range(count))
    return [
        video(str(n), rng.randrange(900), video_text=text)
        for n, text in enumerate(texts)
    ]


def test_catalogue_is_not_reshuffled_per_block(spark, configure, monkeypatch):
    configure({"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"})
    monkeypatch.setattr(related, "_BLOCK_CODES", 2_500)
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result_df = related_videos(
        with_score(make_dataframe(spark, generate_videos_with_text(2_000)), RUN_DAY)
    )
    assert len(result_df.collect()) == 20_000
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - existing_files)
        < 1_000 * 2_000
    )


@pytest.mark.parametrize("k", [3, 40])
def test_related_videos_are_independent_of_block_and_batch_sizes(spark, monkeypatch, k):
    rows = generate_videos_with_text(300)
    scored_df = with_score(make_dataframe(spark, rows + rows[:20]), RUN_DAY)
    baseline = to_sorted_tuples(related_videos(scored_df, k))
    monkeypatch.setattr(related, "_BLOCK_CODES", 1_500)
    monkeypatch.setattr(related, "_BAND_BLOCKS", 4)
    monkeypatch.setattr(related, "_WAVE_VIDEOS", 200)
    assert len(baseline) == 300 * k
    assert to_sorted_tuples(related_videos(scored_df, k)) == baseline


def test_related_videos_are_independent_of_partitioning_and_size_thresholds(
    spark, awkward_dir, request
):
    scored_df = with_score(load_table(spark, awkward_dir, "videos"), RUN_DAY)
    baseline = to_sorted_tuples(related_videos(scored_df.coalesce(1)))
    request.getfixturevalue("as_if_large")
    assert to_sorted_tuples(related_videos(scored_df.repartition(5))) == baseline


def test_finds_low_ranked_near_duplicate_with_only_common_terms(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(60)]
    rows = [
        video(str(n), 30, video_text=" ".join(rng.sample(words, 15)))
        for n in range(400)
    ]
    rows += [
        video(name, 900, video_text=" ".join(words[:count]))
        for name, count in (("original", 15), ("copy", 16))
    ]
    result_df = related_videos(with_score(make_dataframe(spark, rows), RUN_DAY)).filter(
        "video_id = 'original'"
    )
    assert "copy" in to_dict_by_key(result_df, "related_video_id", "place")


@pytest.mark.parametrize(
    ("tile_size", "longest_ordinary"),
    [(1, 512), (7, 512), (64, 512), (2, 100), (64, 0)],
)
def test_long_tag_lists_are_fully_counted_for_any_tiling(
    spark, tmp_path, monkeypatch, tile_size, longest_ordinary
):
    monkeypatch.setattr(tag_partners, "_TILE_SIZE", tile_size)
    monkeypatch.setattr(tag_partners, "_LONGEST_ORDINARY_LIST", longest_ordinary)
    tag_lists = [
        range(150),
        range(150),
        range(0, 300, 2),
        range(100, 300, 3),
        [1, 299],
        [1, 299],
        [],
    ]
    rows = [
        video(str(n), video_tags=str([f"t{tag}" for tag in tags]))
        for n, tags in enumerate(tag_lists)
    ]
    data_dir = write_tables(tmp_path, videos=rows)
    assert_same_rows(
        search.related_tags(spark, data_dir), run_sql(data_dir, search_sql.RELATED_TAGS)
    )


def test_long_tag_list_reduction_is_exact_on_sample_data(
    spark, sample_dir, monkeypatch, as_if_large
):
    monkeypatch.setattr(tag_partners, "_LONGEST_ORDINARY_LIST", 10)
    assert_same_rows(
        search.related_tags(spark, sample_dir),
        run_sql(sample_dir, search_sql.RELATED_TAGS),
    )


def test_related_tags_handles_lists_too_long_to_enumerate_pairs(spark):
    tags = [f"t{n:06d}" for n in range(100_000)]
    tag_lists = {"a": tags, "b": tags, "c": tags[-2:]}
    result_df = tag_partners.related_tags(
        make_dataframe(
            spark,
            [video(key, video_tags=",".join(tag_lists[key])) for key in tag_lists],
        )
    )
    assert to_sorted_tuples(result_df.filter(col("tag") == tags[-1]).drop("tag")) == [
        (1, tags[-2], 3, 1.0),
        *((rank, tag, 2, 2 / 3) for rank, tag in enumerate(tags[:4], 2)),
    ]
