"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from reelrank.jobs.search_index import build_index, read_index_size, read_postings
from reelrank.operators import search
from reelrank.operators.ranking import rank_videos
from reelrank.operators.records import render_records
from reelrank.operators.search import build_postings
from reelrank.plans.registry import QUERIES
from reelrank.sources.scan import load_table
from reelrank.sources.schemas import EXPORT_COLUMNS
from reelrank.sources.shards import rebalance_by_shard
from tests.building import RUN_DAY
from tests.comparing import assert_same_rows

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000

PROJECTION_QUERIES = [
    "export_fields",
    "parse_shard_records",
    "rank_aging_changes",
    "rank_text_fields",
    "rank_videos",
    "render_records",
    "repair_video_seconds",
    "route_records",
    "score_fallback",
]
REPORT_QUERIES = [
    "audit_shard_records",
    "channel_scorecard",
    "rank_bucket",
    "reconcile_export",
    "shard_load_report",
]


@pytest.fixture
def explain(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_export_prunes_columns_and_shuffles_once(spark, sample_dir, explain):
    plan = explain(
        render_records(
            rebalance_by_shard(
                rank_videos(load_table(spark, sample_dir, "videos"), RUN_DAY)
            )
        )
    )
    assert set(re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2])) == set(
        EXPORT_COLUMNS
    )
    assert plan.count("Exchange") == plan.count("REBALANCE_PARTITIONS_BY_COL") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("name", PROJECTION_QUERIES)
def test_projection_queries_avoid_shuffles_and_python_udfs(
    spark, sample_dir, explain, name
):
    assert not re.search(
        "Exchange|Python|Arrow", explain(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize("name", PROJECTION_QUERIES + REPORT_QUERIES)
def test_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, explain, configure, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(QUERIES[name](spark, sample_dir), "codegen")
    )
    assert max(map(int, sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_build_postings_tokenizes_once_without_shuffle(spark, sample_dir, explain):
    plan = explain(
        build_postings(
            rank_videos(load_table(spark, sample_dir, "videos"), RUN_DAY)
        ).drop("in_title")
    )
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_filter_on_parsed_records_does_not_reevaluate_split(spark, sample_dir, explain):
    assert explain(QUERIES["reconcile_export"](spark, sample_dir)).count("split(") == 1


def test_title_filter_is_pushed_down(spark, sample_dir, explain):
    assert "PushedFilters: [IsNotNull(video_title)]" in explain(
        QUERIES["preview_sql"](spark, sample_dir)
    )


@pytest.mark.parametrize("name", ["top_videos_per_period", "sample_per_tier"])
def test_top_k_queries_apply_partial_limit_before_shuffle(
    spark, sample_dir, explain, name
):
    assert re.search(
        r"WindowGroupLimit .*_lane.*Partial", explain(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize("name", ["search_by_rank", "search_by_relevance"])
def test_search_does_not_shuffle_by_search_and_video_id(
    spark, sample_dir, explain, monkeypatch, name
):
    monkeypatch.setattr(search, "checkpointed", lambda df: df)
    assert not re.search(
        r"hashpartitioning\(search_id#\w+, video_id",
        explain(QUERIES[name](spark, sample_dir)),
    )


@pytest.mark.parametrize("order", ["rank", "relevance"])
def test_term_filter_is_pushed_down_to_index_scan(
    spark, awkward_dir, tmp_path, explain, monkeypatch, order
):
    monkeypatch.setattr(search, "checkpointed", lambda df: df)
    build_index(load_table(spark, awkward_dir, "videos"), str(tmp_path), RUN_DAY)
    inputs = read_postings(spark, str(tmp_path)), load_table(
        spark, awkward_dir, "saved_searches"
    )
    sizes = read_index_size(spark, str(tmp_path)) if order == "relevance" else ()
    result_df = getattr(search, f"search_index_by_{order}")(*inputs, *sizes)
    scans = [
        line
        for line in explain(result_df).splitlines()
        if "FileScan" in line and "postings" in line
    ]
    assert scans and all(
        re.search(r"PushedFilters: \[.*In\(term", scan) for scan in scans
    )
    assert_same_rows(result_df, QUERIES[f"search_by_{order}"](spark, awkward_dir))


def test_approx_top_tags_scans_once_and_aggregates_before_shuffle(
    spark, sample_dir, explain
):
    plan = explain(QUERIES["approx_top_tags"](spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert "partial_approx_top_k" in plan.rpartition("Exchange")[2]
