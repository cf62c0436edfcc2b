"""End-to-end CLI tests covering argument parsing, written files and console output."""

import pytest

from reelrank.cli import main
from reelrank.plans.registry import QUERIES
from reelrank.sources.shards import read_shards
from tests.building import before_run_day, reading, update, video, write_tables
from tests.comparing import to_dict_by_key


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to the test data directory and returns the captured output."""
    tables = {
        "videos": [
            video(
                "a",
                video_title="red fox",
                video_tags="[wild life]",
                video_category_id="1",
            ),
            video("b", video_title=None),
        ],
        "video_updates": [update(1, "c", before_run_day(days=2))],
        "video_stats": [
            reading(1, "a", before_run_day(hours=30), 1000),
            reading(2, "a", before_run_day(hours=29), 5000),
        ],
        "video_dump": [{"line_id": 1, "video_id": "a"}],
        "saved_searches": [{"search_id": 77, "query_text": "Fox"}],
    }
    write_tables(tmp_path, **tables)

    def run_command(line, status=0):
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in line.split()], spark)
            == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


VIDEOS_ARG = "--source ~/videos.parquet"
UPDATES_ARG = "--updates ~/video_updates.parquet"
READINGS_ARG = "--readings ~/video_stats.parquet"
RUN_DAY_ARG = "--run-day 2016-12-27"


def test_export_and_publish_end_to_end(spark, run, tmp_path):
    export_cmd = f"export {VIDEOS_ARG} {RUN_DAY_ARG} --output ~/shards"
    assert "paused" in run(
        f"{export_cmd} --run-id night --instalments 2 --stop-after 1"
    )
    assert "no finished output" in run(
        "publish --export ~/shards --output ~/flat", status=1
    )
    assert "finished" in run(f"{export_cmd} --run-id night --instalments 2")
    assert "already holds output" in run(export_cmd, status=1)
    run(f"{export_cmd} --mode replace")
    run(f"{export_cmd} --mode append")
    run("compact-export ~/shards")
    verify_cmd = f"verify-export {VIDEOS_ARG} {RUN_DAY_ARG} --export ~/shards"
    assert "intact" in run(verify_cmd)
    run(f"update-export {VIDEOS_ARG} {UPDATES_ARG} {RUN_DAY_ARG} --export ~/shards")
    assert "[100]" in run(verify_cmd, status=1)
    assert to_dict_by_key(
        read_shards(spark, str(tmp_path / "shards")), "video_id", "bucket"
    ) == {"a": 100, "b": 0, "c": 100}
    assert run("runs ~/shards").count("finished") == 3
    assert run("retired ~/shards") == ""
    assert "video_0.dat" in run("publish --export ~/shards --output ~/flat")
    assert "red fox" in run("read-published ~/flat")


def test_nightly_requires_replace_mode_to_overwrite_delivery(run):
    nightly_cmd = f"nightly {VIDEOS_ARG} {UPDATES_ARG} {READINGS_ARG} {RUN_DAY_ARG} --table ~/merged --output ~/flat"
    run(f"publish {VIDEOS_ARG} {RUN_DAY_ARG} --output ~/flat --mode append")
    assert "already holds shard files" in run(nightly_cmd, status=1)
    run(f"{nightly_cmd} --mode replace")
    assert "5000|" in run("read-published ~/flat")


def test_as_of_and_autocomplete_lookups(run):
    run(f"history {VIDEOS_ARG} {UPDATES_ARG} --output ~/history")
    assert [
        "  c|" in run(f"as-of ~/history --at {as_of}")
        for as_of in ("2016-12-24T23:59", "2016-12-25")
    ] == [False, True]
    run(f"completions {VIDEOS_ARG} --output ~/completions")
    assert "wild life" in run("complete ~/completions --typed Wi")


def test_table_sizes_are_aligned(run):
    assert run(
        "table-sizes videos=~/videos.parquet a_rather_long_name=~/shard_records.parquet"
    ).splitlines() == [
        "  videos                         2",
        "  a_rather_long_name                0",
    ]


@pytest.mark.parametrize("order", ["rank", "relevance"])
def test_search_reads_stored_index(run, order):
    run(f"index {VIDEOS_ARG} --output ~/index")
    assert "77|    1|       a|" in run(
        f"search --index ~/index --searches ~/saved_searches.parquet --order {order}"
    )


def test_lists_queries_and_saves_results(spark, run, tmp_path):
    assert [line.split()[0] for line in run("queries").splitlines()] == sorted(QUERIES)
    run(f"query rank_videos --data ~ {RUN_DAY_ARG} --save ~/ranks")
    assert to_dict_by_key(
        spark.read.parquet(str(tmp_path / "ranks")), "video_id", "score"
    ) == {"a": 100, "b": 0}


def test_invalid_source_reports_error(run):
    assert "video_title is missing" in run(
        "schema --source ~/video_stats.parquet", status=1
    )
    assert "does not exist" in run("count-all --source ~/nothing", status=1)
    assert "name the input" in run("count-all", status=1)
    assert "no export has been started" in run("runs ~/nothing", status=1)


def test_stream_succeeds_on_empty_source(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    assert "nothing yet" in run(
        "stream-counts --updates ~/inbox --output ~/out --checkpoint ~/progress"
    )


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (f"schema {VIDEOS_ARG}", "video_title: string"),
        ("count-all --format parquet --option path=~/videos.parquet", " 2|"),
        (f"count-null {VIDEOS_ARG} --columns video_title", "|video_title|        1|"),
        ("table-keys polled=~/video_stats.parquet", "polled|            1|"),
        (f"sql {VIDEOS_ARG}", "red fox"),
        (
            f"sql {VIDEOS_ARG} --statement SELECT(upper(video_title))FROM(video)",
            "RED FOX",
        ),
        (f"publish {VIDEOS_ARG} --output ~/out --prefix clip_", "clip_0.dat"),
        (
            f"learn-categories {VIDEOS_ARG} --output ~/out --published-before 2016-09-01",
            "accuracy",
        ),
        (
            f"stream-counts {UPDATES_ARG}* --output ~/out --checkpoint ~/progress",
            "deliveries",
        ),
        (
            f"stream-scores {VIDEOS_ARG} {READINGS_ARG}* {RUN_DAY_ARG} --output ~/out --checkpoint ~/progress",
            "105|",
        ),
        (
            f"stream-trending {READINGS_ARG}* --batch-bytes 1000 --output ~/out --checkpoint ~/progress",
            "4000|",
        ),
        (
            f"stream-rescore {UPDATES_ARG}* {READINGS_ARG}* {RUN_DAY_ARG} --output ~/out --checkpoint ~/progress",
            "100|",
        ),
    ],
)
def test_commands_print_expected_output(run, line, expected):
    assert expected in run(line)


@pytest.mark.parametrize(
    "line",
    [
        f"export-region {VIDEOS_ARG} --region XA",
        f"export-safe {VIDEOS_ARG} --rejects ~/rejects",
        "shard-records --source ~/shard_records.parquet --rejects ~/rejects",
        "compact-records --source ~/shard_records.parquet --rejects ~/rejects",
        f"merge-updates {VIDEOS_ARG} {UPDATES_ARG} --rejects ~/rejects",
        f"merge-stats {VIDEOS_ARG} {READINGS_ARG}",
        "load-dump --source ~/video_dump.parquet --rejects ~/rejects",
        f"snapshot {VIDEOS_ARG}",
        f"backfill {VIDEOS_ARG} {READINGS_ARG} --first-day 2016-12-26 --last-day 2016-12-27",
        f"stream-export {UPDATES_ARG}* --journal ~/journal --checkpoint ~/progress",
        f"stream-upsert {VIDEOS_ARG} {UPDATES_ARG}* {RUN_DAY_ARG} --checkpoint ~/progress",
    ],
)
def test_write_commands_commit_output(run, tmp_path, line):
    run(f"{line} --output ~/out")
    assert list((tmp_path / "out" / "_commits").glob("*.json"))
