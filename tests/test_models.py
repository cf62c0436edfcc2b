"""Validate trained models against direct computations and held-out data."""

import random

import numpy as np
import pytest

from reelrank.jobs.categories import learn_categories
from reelrank.operators.categories import train_category_model
from reelrank.operators.clustering import cluster_by_engagement
from reelrank.operators.regression import impute_hidden_likes, learn_rank_weights
from reelrank.sources.scan import load_table
from tests.building import before_run_day, make_dataframe, reading, video
from tests.comparing import to_sorted_tuples

GROWTH_EXAMPLES_SQL = """
    WITH spans AS (
        SELECT video_id, first(r ORDER BY ts_stats_update, reading_id) AS a,
            last(r ORDER BY ts_stats_update, reading_id) AS b
        FROM video_stats r
        WHERE ts_stats_update IS NOT NULL AND stats_views >= 0 AND stats_likes >= 0 AND stats_dislikes >= 0
        GROUP BY video_id
    )
    SELECT (epoch_us(b.ts_stats_update) - epoch_us(a.ts_stats_update)) / 86400e6 AS observed_days,
        ln(1 + greatest(b.stats_views - a.stats_views, 0) / observed_days),
        date_diff('day', CAST(ts_video_published AS DATE), CAST(a.ts_stats_update AS DATE)),
        ln(1 + a.stats_views::DOUBLE), ln(1 + a.stats_likes::DOUBLE), ln(1 + a.stats_dislikes::DOUBLE), 1
    FROM spans JOIN videos USING (video_id) WHERE observed_days >= 7 AND ts_video_published IS NOT NULL
"""


@pytest.mark.parametrize(
    "dislikes", [lambda n: 7, lambda n: n * n % 31], ids=["constant", "equal to likes"]
)
def test_rank_weights_are_empty_for_collinear_features(spark, dislikes):
    readings = [
        reading(
            2 * n + poll_index,
            str(n),
            before_run_day(days=9 - 8 * poll_index),
            n * (poll_index + 1),
        )
        | {"stats_likes": n * n % 31, "stats_dislikes": dislikes(n)}
        for n in range(40)
        for poll_index in (0, 1)
    ]
    videos = make_dataframe(spark, [video(str(n), 100 + n % 7) for n in range(40)])
    assert learn_rank_weights(
        videos, make_dataframe(spark, readings, "video_stats")
    ).isEmpty()


def test_likes_are_not_imputed_when_training_views_are_constant(spark):
    rows = [video(str(n), stats_views=1234, stats_likes=n) for n in range(30)]
    rows.append(video("hidden", stats_views=5, stats_likes=None, stats_dislikes=-3))
    assert to_sorted_tuples(impute_hidden_likes(make_dataframe(spark, rows))) == [
        ("hidden", None, -3.0, 30)
    ]


def assert_valid_segments(videos):
    valid_df = videos.filter(
        "stats_views >= 0 AND stats_likes >= 0 AND stats_dislikes >= 0"
    )
    rows = to_sorted_tuples(
        valid_df.select("stats_views", "video_id", "stats_likes", "stats_dislikes")
    )
    result = {
        video_id: rest
        for video_id, *rest in to_sorted_tuples(cluster_by_engagement(videos))
    }
    assert result.keys() == {row[1] for row in rows}
    if not rows:
        return
    points = np.log1p(
        np.array(
            [(views, likes, dislikes) for views, _, likes, dislikes in rows], float
        )
    )
    segments, distances = (
        np.array(column)
        for column in zip(*(result[row[1]] for row in rows), strict=True)
    )
    num_distinct = len(np.unique(points, axis=0))
    assert set(segments) == set(range(min(8, num_distinct)))
    assert len(np.unique(np.column_stack([points, segments]), axis=0)) == num_distinct

    centroids = np.array(
        [
            points[segments == segment].mean(axis=0)
            for segment in range(min(8, num_distinct))
        ]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (np.diff(centroids[:, 0]) >= -1e-9).all()
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), segments], abs=1e-9
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.97
    baseline_sse = sum(
        ((part - part.mean(axis=0)) ** 2).sum()
        for part in np.array_split(points, 8)
        if len(part)
    )
    assert (distances**2).sum() <= baseline_sse + 1e-9


def test_clustering_converges_and_beats_equal_size_baseline(spark, data_dir):
    assert_valid_segments(load_table(spark, data_dir, "videos"))


@pytest.mark.parametrize("different", [1, 3, 8, 9])
def test_clustering_handles_mostly_duplicate_points(spark, different):
    duplicates = [video(f"c{n}", stats_views=10, stats_likes=2) for n in range(100)]
    outliers = [
        video(f"o{n}", stats_views=10, stats_likes=3**n) for n in range(1, different)
    ]
    assert_valid_segments(make_dataframe(spark, duplicates + outliers))


def test_category_model_uses_requested_feature_count_or_raises(spark):
    videos = make_dataframe(
        spark, [video(str(n), video_category_id=str(n)) for n in range(100)]
    )
    assert train_category_model(videos, features=512).stages[1].numFeatures == 512
    with pytest.raises(ValueError, match="need fewer features"):
        train_category_model(videos, features=1 << 20)
