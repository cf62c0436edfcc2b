"""Command-line interface. Run ``reelrank <command> --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any, get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.dates import today
from reelrank.jobs import (
    catalogue,
    categories,
    export,
    history,
    nightly,
    records,
    search_index,
    upkeep,
)
from reelrank.operators import audit, profiling, search, selection
from reelrank.operators.categories import NUM_FEATURES
from reelrank.operators.records import parse_as_indexer, build_video_records
from reelrank.plans.registry import QUERIES
from reelrank.session import build_session
from reelrank.sources import delivery
from reelrank.sources.run_log import read_run_log
from reelrank.sources.scan import read_source
from reelrank.sources.schemas import (
    VIDEO_STATS_SCHEMA,
    VIDEO_UPDATES_SCHEMA,
    VIDEOS_SCHEMA,
    enforce_schema,
)
from reelrank.sources.shards import read_shards
from reelrank.sources.tables import read_table
from reelrank.sources.versions import NotCommittedError, SaveMode, VersionedFolder
from reelrank.streaming import readings, rescoring, updates
from reelrank.streaming.feeds import read_parquet_stream

Handler = Callable[[SparkSession, Namespace], DataFrame | None]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS: dict[str, dict[str, Any]] = {
    "--source": {
        "help": "path or name of the input table; a connector may need only options"
    },
    "--format": {
        "default": "parquet",
        "help": "Spark data source of the input, or 'table' (default: parquet)",
    },
    "--option": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "help": "reader option, NAME=VALUE",
    },
    "--schema": {
        "help": "for CSV or JSON: column definitions, or 'videos' for those of the video table"
    },
    "--updates": {"help": "Parquet path of the change feed"},
    "--readings": {"help": "Parquet path of the counter readings"},
    "--searches": {"help": "Parquet path of the saved searches"},
    "--export": {"help": "folder of a finished export"},
    "--index": {"help": "folder of a search index"},
    "--data": {"help": "folder of <table>.parquet files"},
    "--output": {"help": "folder to write to"},
    "--table": {"help": "folder for the merged video table"},
    "--rejects": {"help": "folder for the table of rows that are set aside"},
    "--journal": {"help": "folder for the table that ties records to their messages"},
    "--checkpoint": {"help": "shared folder for the stream's progress"},
    "--mode": {
        "choices": get_args(SaveMode),
        "default": "errorifexists",
        "help": "what to do with earlier output",
    },
    "--run-day": {
        **_DATE_ARG_KWARGS,
        "help": "day to rank for (default: today in UTC)",
    },
    "--first-day": {**_DATE_ARG_KWARGS, "help": "first run day"},
    "--last-day": {**_DATE_ARG_KWARGS, "help": "last run day"},
    "--published-before": {
        **_DATE_ARG_KWARGS,
        "help": "train on videos published before this day",
    },
    "--at": {
        "type": _parse_timestamp,
        "help": "ISO 8601 time, in UTC unless it names a zone",
    },
    "--features": {
        "type": int,
        "default": NUM_FEATURES,
        "help": "number of hashed terms in the model",
    },
    "--typed": {"help": "what has been typed into the search box"},
    "--reload-videos": {
        "action": "store_true",
        "help": "read the video table again, to take in new videos",
    },
    "--seed": {
        "type": int,
        "default": 0,
        "help": "seed of the scatter over the end shards",
    },
    "--run-id": {
        "help": "name under which the run can be resumed and is never applied twice"
    },
    "--instalments": {
        "type": int,
        "default": 1,
        "help": "number of separately resumable parts",
    },
    "--stop-after": {"type": int, "help": "pause after this many instalments"},
    "--region": {"help": "region code, such as XA"},
    "--prefix": {
        "default": delivery.DEFAULT_PREFIX,
        "help": "start of the flat files' names",
    },
    "--columns": {"nargs": "+", "help": "columns to count (default: all)"},
    "--key": {"default": "video_id", "help": "key column (default: video_id)"},
    "--order": {
        "choices": ("rank", "relevance"),
        "default": "rank",
        "help": "order of the results",
    },
    "--every": {
        "help": "keep running with this interval, such as '5 minutes' (default: catch up and stop)"
    },
    "--batch-bytes": {
        "type": int,
        "help": "input per batch of a feed (default: all that is new)",
    },
    "--statement": {
        "help": "SQL over the view 'video' (default: a preview of titled videos)"
    },
    "folder": {"help": "folder that a job wrote"},
    "tables": {"type": _parse_key_value, "nargs": "+", "metavar": "NAME=PATH"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
}
_SOURCE_FLAGS = "--source --format --option --schema"
_STREAM_FLAGS = "--every --batch-bytes"
_COMMANDS: dict[str, tuple[Handler, list[str], list[str]]] = {}


def _register_command(
    name: str, requires: str = "", takes: str = ""
) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, requires.split(), takes.split()
        return handler

    return register


def _read_source(
    spark: SparkSession, args: Namespace, path: str | None = None
) -> DataFrame:
    path = path or args.source
    if not path and not args.option:
        raise ValueError(
            "name the input with --source, or with --option for a connector"
        )
    schema = VIDEOS_SCHEMA if args.schema == "videos" else args.schema
    return read_source(
        spark,
        args.format,
        schema,
        **dict(args.option) | ({"path": path} if path else {}),
    )


def _read_if_exists(
    read_fn: Callable[[SparkSession, str], DataFrame], spark: SparkSession, path: str
) -> DataFrame | None:
    """Read a stream's output, or return None if no batch has been committed yet."""
    try:
        return read_fn(spark, path)
    except NotCommittedError:
        print("the feed has delivered nothing yet")
        return None


@_register_command(
    "export",
    "--output",
    f"{_SOURCE_FLAGS} --run-day --seed --mode --run-id --instalments --stop-after",
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Rank, clean and render the video table into rank shards."""
    resume_kwargs = {
        "run_id": args.run_id,
        "instalments": args.instalments,
        "stop_after": args.stop_after,
    }
    is_complete = export.export_data(
        _read_source(spark, args),
        args.output,
        args.run_day,
        args.seed,
        args.mode,
        **resume_kwargs,
    )
    print(
        "finished"
        if is_complete
        else "paused; run again with the same arguments to go on"
    )


@_register_command(
    "export-region", "--output --region", f"{_SOURCE_FLAGS} --run-day --seed --mode"
)
def _export_region(spark: SparkSession, args: Namespace) -> None:
    """Export only videos that are family-safe in the given region."""
    export.export_for_region(
        _read_source(spark, args),
        args.output,
        args.region,
        args.run_day,
        args.seed,
        args.mode,
    )


@_register_command(
    "export-safe", "--output --rejects", f"{_SOURCE_FLAGS} --run-day --seed --mode"
)
def _export_safe(spark: SparkSession, args: Namespace) -> None:
    """Export only records that can be parsed and routed safely, and quarantine the other videos."""
    videos_df = _read_source(spark, args)
    export.export_with_quarantine(
        videos_df, args.output, args.rejects, args.run_day, args.seed, args.mode
    )


@_register_command(
    "update-export", "--updates --export", f"{_SOURCE_FLAGS} --run-day --rejects"
)
def _update_export(spark: SparkSession, args: Namespace) -> None:
    """Apply the change feed to an export using the export's original settings."""
    updates_df = read_source(spark, path=args.updates)
    num_replaced = upkeep.update_export(
        _read_source(spark, args),
        updates_df,
        args.export,
        args.run_day,
        quarantine_path=args.rejects,
    )
    print(f"replaced {num_replaced} files")


@_register_command("compact-export", "folder", "--journal")
def _compact_export(spark: SparkSession, args: Namespace) -> None:
    """Compact an export after appends, keeping the latest record for each video."""
    upkeep.compact_export(spark, args.folder, args.journal)


@_register_command("verify-export", "--export", f"{_SOURCE_FLAGS} --run-day")
def _verify_export(spark: SparkSession, args: Namespace) -> None:
    """Reconcile an export's records with the source and fail on any mismatch."""
    folder = VersionedFolder.committed(spark, args.export)
    videos_df = export.select_exportable_videos(
        _read_source(spark, args), selection.ExportFilter.stored_in(folder.settings)
    )
    expected_df = build_video_records(
        videos_df, *upkeep.resolve_ranking_params(folder, args.run_day)
    )
    comparison_df = audit.compare_shards(expected_df, read_shards(spark, args.export))
    if mismatched_shards := sorted(
        row.bucket for row in comparison_df.filter("NOT intact").collect()
    ):
        raise ValueError(f"these shards differ from the source: {mismatched_shards}")
    print("all shards are intact")


@_register_command(
    "publish",
    "--output",
    f"--export {_SOURCE_FLAGS} --run-day --seed --prefix --mode --run-id",
)
def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create, append to or overwrite one flat file per shard, from a completed export or directly from the source."""
    publish_args = args.prefix, args.mode, args.run_id
    if args.export:
        return delivery.publish_shards(spark, args.export, args.output, *publish_args)
    return nightly.publish_videos(
        _read_source(spark, args), args.output, args.run_day, args.seed, *publish_args
    )


@_register_command(
    "nightly",
    "--table --output",
    f"{_SOURCE_FLAGS} --updates --readings --run-day --seed --mode",
)
def _nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the feeds into the video table and publish it as flat files."""
    feeds = (
        read_source(spark, path=path) if path else None
        for path in (args.updates, args.readings)
    )
    run_args = args.run_day or today(), args.seed, args.mode
    return nightly.run_nightly_pipeline(
        _read_source(spark, args), *feeds, args.table, args.output, *run_args
    )


@_register_command("read-published", "folder", "--prefix")
def _read_published(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read published flat files using the indexer's parsing rules."""
    return parse_as_indexer(delivery.read_published(spark, args.folder, args.prefix))


@_register_command("shard-records", "--output --rejects", f"{_SOURCE_FLAGS} --mode")
def _shard_records(spark: SparkSession, args: Namespace) -> None:
    """Write pre-rendered text records to the shards specified in their tag lines."""
    records.shard_text_records(
        _read_source(spark, args), args.output, args.rejects, args.mode
    )


@_register_command("compact-records", "--output --rejects", f"{_SOURCE_FLAGS} --mode")
def _compact_records(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate text records, writing only the latest for each video."""
    records.compact_records(
        _read_source(spark, args), args.output, args.rejects, args.mode
    )


@_register_command("runs", "folder")
def _show_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the run log of an export."""
    return read_run_log(spark, args.folder).orderBy("started_at")


@_register_command("retired", "folder")
def _list_retired_paths(spark: SparkSession, args: Namespace) -> None:
    """List obsolete paths from previous runs that can be deleted."""
    for path in VersionedFolder.committed(spark, args.folder).retired():
        print(path)


@_register_command("schema", takes=_SOURCE_FLAGS)
def _show_schema(spark: SparkSession, args: Namespace) -> None:
    """Print the source schema and validate it for export."""
    videos_df = _read_source(spark, args)
    videos_df.printSchema()
    enforce_schema(videos_df)


@_register_command("count-all", takes=_SOURCE_FLAGS)
def _count_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows of a table."""
    return profiling.count_all(_read_source(spark, args))


@_register_command("count-null", takes=f"{_SOURCE_FLAGS} --columns")
def _count_null(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count null values per column of a table."""
    return profiling.count_null(_read_source(spark, args), args.columns)


@_register_command("table-sizes", "tables", "--format --option --schema")
def _show_table_sizes(spark: SparkSession, args: Namespace) -> None:
    """Print the exact row count of each table."""
    counts_df = profiling.table_row_counts(
        {name: _read_source(spark, args, path) for name, path in args.tables}
    )
    print("\n".join(row.report_line for row in counts_df.collect()))


@_register_command("table-keys", "tables", "--format --option --schema --key")
def _estimate_distinct_keys(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate the number of distinct keys in each table."""
    tables = {name: _read_source(spark, args, path) for name, path in args.tables}
    return profiling.table_key_estimates(tables, args.key)


@_register_command("sql", takes=f"{_SOURCE_FLAGS} --statement")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the video table as the SQL view 'video'."""
    videos_df = _read_source(spark, args)
    return (
        selection.query_videos(videos_df, args.statement)
        if args.statement
        else selection.preview_sql(videos_df)
    )


@_register_command("merge-updates", "--updates --output --rejects", _SOURCE_FLAGS)
def _merge_updates(spark: SparkSession, args: Namespace) -> None:
    """Write the video table with the change feed applied."""
    catalogue.merge_updates(
        _read_source(spark, args),
        read_source(spark, path=args.updates),
        args.output,
        args.rejects,
    )


@_register_command("merge-stats", "--readings --output", _SOURCE_FLAGS)
def _merge_stats(spark: SparkSession, args: Namespace) -> None:
    """Write the video table with the latest counter readings applied."""
    catalogue.merge_stats(
        _read_source(spark, args), read_source(spark, path=args.readings), args.output
    )


@_register_command("load-dump", "--output --rejects", f"{_SOURCE_FLAGS} --mode")
def _load_dump(spark: SparkSession, args: Namespace) -> None:
    """Parse a text dump into typed columns and validate it."""
    catalogue.load_dump(_read_source(spark, args), args.output, args.rejects, args.mode)


@_register_command("snapshot", "--output", _SOURCE_FLAGS)
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the video table to Parquet, partitioned by publication month."""
    catalogue.snapshot_videos(_read_source(spark, args), args.output)


@_register_command(
    "backfill", "--readings --output --first-day --last-day", _SOURCE_FLAGS
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill scores for past run dates."""
    readings_df = read_source(spark, path=args.readings)
    history.backfill_scores(
        _read_source(spark, args),
        readings_df,
        args.output,
        args.first_day,
        args.last_day,
    )


@_register_command("history", "--updates --output", _SOURCE_FLAGS)
def _write_history(spark: SparkSession, args: Namespace) -> None:
    """Write every version of each video with its validity interval (SCD Type 2)."""
    history.write_history(
        _read_source(spark, args), read_source(spark, path=args.updates), args.output
    )


@_register_command("as-of", "folder --at")
def _read_as_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the video table from its history as of the given timestamp."""
    return history.read_catalogue_as_of(spark, args.folder, args.at)


@_register_command("completions", "--output", f"{_SOURCE_FLAGS} --run-day")
def _build_completions(spark: SparkSession, args: Namespace) -> None:
    """Build the search autocomplete table."""
    search_index.build_completions(_read_source(spark, args), args.output, args.run_day)


@_register_command("complete", "folder --typed")
def _lookup_completions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up a search prefix in an autocomplete table."""
    return search_index.complete(spark, args.folder, args.typed)


@_register_command("index", "--output", f"{_SOURCE_FLAGS} --run-day --seed")
def _build_index(spark: SparkSession, args: Namespace) -> None:
    """Build the inverted index."""
    search_index.build_index(
        _read_source(spark, args), args.output, args.run_day, args.seed
    )


@_register_command("search", "--index --searches", "--order")
def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run saved searches against an index."""
    postings_df = search_index.read_postings(spark, args.index)
    searches_df = read_source(spark, path=args.searches)
    if args.order == "rank":
        return search.search_index_by_rank(postings_df, searches_df)
    return search.search_index_by_relevance(
        postings_df, searches_df, *search_index.read_index_size(spark, args.index)
    )


@_register_command(
    "learn-categories", "--output --published-before", f"{_SOURCE_FLAGS} --features"
)
def _train_category_model(spark: SparkSession, args: Namespace) -> None:
    """Train and save the category model, then predict categories for held-out videos."""
    accuracy = categories.learn_categories(
        _read_source(spark, args), args.output, args.published_before, args.features
    )
    print(f"accuracy on held-out videos: {accuracy}")


@_register_command(
    "stream-export",
    "--updates --output --journal --checkpoint",
    f"--run-day --seed {_STREAM_FLAGS}",
)
def _stream_export(spark: SparkSession, args: Namespace) -> None:
    """Append each changed video to its shard as it arrives."""
    updates_stream = read_parquet_stream(
        spark, args.updates, VIDEO_UPDATES_SCHEMA, args.batch_bytes
    )
    paths = args.output, args.journal, args.checkpoint
    updates.export_updates(
        updates_stream, *paths, args.run_day, args.seed, args.every
    ).awaitTermination()


@_register_command(
    "stream-upsert",
    "--updates --output --checkpoint --run-day",
    f"{_SOURCE_FLAGS} {_STREAM_FLAGS}",
)
def _stream_upsert(spark: SparkSession, args: Namespace) -> None:
    """Stream upserts from the change feed into a ranked video table."""
    videos_df = _read_source(spark, args)
    updates_stream = read_parquet_stream(
        spark, args.updates, VIDEO_UPDATES_SCHEMA, args.batch_bytes
    )
    updates.upsert_videos(
        videos_df,
        updates_stream,
        args.output,
        args.checkpoint,
        args.run_day,
        args.every,
    ).awaitTermination()


@_register_command("stream-counts", "--updates --output --checkpoint", _STREAM_FLAGS)
def _stream_counts(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Maintain hourly counts of the change feed."""
    updates_stream = read_parquet_stream(
        spark, args.updates, VIDEO_UPDATES_SCHEMA, args.batch_bytes
    )
    updates.track_hourly_feed_counts(
        updates_stream, args.output, args.checkpoint, args.every
    ).awaitTermination()
    return _read_if_exists(read_table, spark, args.output)


@_register_command(
    "stream-scores",
    "--readings --output --checkpoint --run-day",
    f"{_SOURCE_FLAGS} {_STREAM_FLAGS} --reload-videos",
)
def _stream_scores(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Track each polled video's current and peak score."""
    videos_df = _read_source(spark, args)
    readings_stream = read_parquet_stream(
        spark, args.readings, VIDEO_STATS_SCHEMA, args.batch_bytes
    )
    paths = args.output, args.checkpoint
    readings.track_scores(
        videos_df, readings_stream, *paths, args.run_day, args.every, args.reload_videos
    ).awaitTermination()
    return _read_if_exists(read_table, spark, args.output)


@_register_command("stream-trending", "--readings --output --checkpoint", _STREAM_FLAGS)
def _stream_trending(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Track each day's fastest-growing videos."""
    readings_stream = read_parquet_stream(
        spark, args.readings, VIDEO_STATS_SCHEMA, args.batch_bytes
    )
    readings.track_trending(
        readings_stream, args.output, args.checkpoint, every=args.every
    ).awaitTermination()
    return _read_if_exists(readings.read_trending, spark, args.output)


@_register_command(
    "stream-rescore",
    "--updates --readings --output --checkpoint --run-day",
    _STREAM_FLAGS,
)
def _stream_rescore(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Rescore each update using the first subsequent counter reading."""
    streams = (
        read_parquet_stream(
            spark, args.updates, VIDEO_UPDATES_SCHEMA, args.batch_bytes
        ),
        read_parquet_stream(spark, args.readings, VIDEO_STATS_SCHEMA, args.batch_bytes),
    )
    rescoring.rescore_updates(
        *streams, args.output, args.checkpoint, args.run_day, args.every
    ).awaitTermination()
    return _read_if_exists(rescoring.read_rescored, spark, args.output)


@_register_command("query", "name --data", "--run-day")
def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a directory of tables."""
    query = QUERIES[args.name]
    accepts_run_day = "run_day" in inspect.signature(query).parameters
    return (
        query(spark, args.data, args.run_day or today())
        if accepts_run_day
        else query(spark, args.data)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reelrank", description="Rank a video catalogue and export it for search."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, required_flags, optional_flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag in required_flags + optional_flags:
            required_kwargs = (
                {"required": True}
                if flag in required_flags and flag.startswith("--")
                else {}
            )
            subparser.add_argument(flag, **_ARGUMENTS[flag], **required_kwargs)
        if inspect.signature(handler, eval_str=True).return_annotation is not None:
            subparser.add_argument(
                "--rows", type=int, default=50, help="rows to print (default: 50)"
            )
            subparser.add_argument(
                "--save",
                help="write the whole result to this new Parquet folder instead",
            )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            "\n".join(
                f"{name:26}{query.__doc__}" for name, query in sorted(QUERIES.items())
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    try:
        result = args.handler(spark or build_session(), args)
        if result is not None and args.save:
            result.write.parquet(args.save)
        elif result is not None:
            result.show(args.rows, truncate=60)
    except (ValueError, OSError, AnalysisException) as error:
        print(f"reelrank {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
