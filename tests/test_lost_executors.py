"""Tests that results remain correct when shuffle output is lost mid-job, as happens on executor loss."""

import pytest

from reelrank.plans.registry import QUERIES
from tests.comparing import assert_same_rows, run_sql
from tests.test_queries_against_sql import SQL_BY_QUERY


@pytest.mark.parametrize(
    "name",
    [
        "export_data",
        "balanced_rank_shards",
        "rank_within_channel",
        "daily_view_gains",
        "stream_feed_counts",
    ],
)
def test_results_match_sql_after_stage_recomputation(
    spark, awkward_dir, as_if_large, losing_shuffle_output, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, SQL_BY_QUERY[name])
    )
