"""Rank a video catalogue and export it for search indexing with Apache Spark.

* ``functions``: column expressions for scores, tags, text cleaning and records.
* ``operators``: DataFrame transformations.
* ``sources``: readers and writers for tables, rank shards and flat files.
* ``jobs``: batch jobs that write their results to a directory.
* ``streaming``: streaming jobs that consume the crawler's feeds.
* ``plans``: predefined queries over a directory of Parquet tables.
"""

from reelrank.jobs.export import export_data
from reelrank.operators.ranking import rank_videos
from reelrank.operators.records import render_records
from reelrank.session import build_session
from reelrank.sources.delivery import publish_shards
from reelrank.sources.scan import scan_videos
from reelrank.sources.shards import read_shards, write_shards
from reelrank.sources.tables import read_table

__all__ = [
    "build_session",
    "export_data",
    "publish_shards",
    "rank_videos",
    "read_shards",
    "read_table",
    "render_records",
    "scan_videos",
    "write_shards",
]
