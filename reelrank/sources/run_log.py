"""Event log of export runs, stored inside the export folder."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, when

from reelrank.sources.files import Location

STARTED = "started"
PROGRESSED = "progressed"
STOPPED = "stopped"
FAILED = "failed"
FINISHED = "finished"


class RunLog:
    """Log of all attempts of one run. Each entry is a separate file because not every store supports appends."""

    def __init__(self, folder: Location, run_id: str):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", run_id):
            raise ValueError(
                f"a run id consists of letters, digits, '_', '.' and '-', got {run_id!r}"
            )
        self.run_id = run_id
        self._folder = folder / f"_runs/{run_id}"

    def note(self, event: str, **details: Any) -> None:
        now = datetime.now(UTC)
        entry = {
            "run_id": self.run_id,
            "event": event,
            "at": now.isoformat(),
            **details,
        }
        self._folder.add_json(f"{now:%Y%m%dT%H%M%S%f}-{event}.json", entry)

    def entries(self, event: str) -> list[dict[str, Any]]:
        return [
            (self._folder / name).read_json()
            for name in self._folder.find(f"*-{event}.json")
        ]


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per run: ``run_id``, ``started_at``, ``ended_at``, ``attempts`` and latest ``status``.

    ``ended_at`` is null for unfinished runs, including those killed before logging a final event.
    """
    folder = Location(spark, path)
    run_paths = [f"{folder.uri}/{run_dir}" for run_dir in folder.find("_runs/*")]
    if not run_paths:
        raise FileNotFoundError(f"no export has been started in {path}")
    entries = spark.read.schema("run_id string, event string, at timestamp").json(
        run_paths
    )
    event = col("event")
    return entries.groupBy("run_id").agg(
        F.min("at").alias("started_at"),
        F.max(when(event == FINISHED, col("at"))).alias("ended_at"),
        count_if(event == STARTED).alias("attempts"),
        max_by(event, "at").alias("status"),
    )
