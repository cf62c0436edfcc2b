"""Builders for small test tables. All data is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelrank.sources.schemas import (
    COUNTER_COLUMNS,
    VIDEO_STATS_SCHEMA,
    VIDEO_UPDATES_SCHEMA,
    VIDEOS_SCHEMA,
)

RUN_DAY = date(2016, 12, 27)
RUN_DAY_START = datetime(2016, 12, 27, tzinfo=UTC)

_DUMP_NUMERIC_FIELDS = ("stats_likes", "stats_dislikes", "stats_views", "video_seconds")
_DUMP_FIELDS = ("video_id", "video_title", "ts_video_published", *_DUMP_NUMERIC_FIELDS)
SCHEMAS = {
    "videos": to_arrow_schema(VIDEOS_SCHEMA),
    "video_updates": to_arrow_schema(VIDEO_UPDATES_SCHEMA),
    "video_stats": to_arrow_schema(VIDEO_STATS_SCHEMA),
    "shard_records": pa.schema(
        {"record_id": pa.int64(), "run_day": pa.date32(), "record_text": pa.string()}
    ),
    "video_dump": pa.schema(
        {"line_id": pa.int64(), **dict.fromkeys(_DUMP_FIELDS, pa.string())}
    ),
    "saved_searches": pa.schema(
        {"search_id": pa.int64(), "query_text": pa.string(), "period_tag": pa.string()}
    ),
}


def before_run_day(**delta: float) -> datetime:
    return RUN_DAY_START - timedelta(**delta)


def video(video_id: str, age: int | None = 300, **values) -> dict:
    """Build a video row that is ``age`` days old, with a title and no engagement; ``values`` override the defaults."""
    published = None if age is None else before_run_day(days=age, hours=-23)
    counters = {"stats_views": 0, "stats_likes": 0, "stats_dislikes": 0}
    return {
        "video_id": video_id,
        "video_title": "t",
        "ts_video_published": published,
        **counters,
        **values,
    }


def update(update_id: int, video_id: str | None, at: datetime | None, **values) -> dict:
    return {
        "update_id": update_id,
        "ts_received": at or RUN_DAY_START,
        **video(video_id, ts_data_update=at, **values),
    }


def reading(
    reading_id: int,
    video_id: str | None,
    at: datetime | None,
    views: int | None,
    **values,
) -> dict:
    timestamps = {"ts_received": at or RUN_DAY_START, "ts_stats_update": at}
    counters = {"stats_views": views, "stats_likes": 0, "stats_dislikes": 0}
    return {
        "reading_id": reading_id,
        "video_id": video_id,
        **timestamps,
        **counters,
        **values,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def make_dataframe(
    spark: SparkSession, rows: list[dict], name: str = "videos"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all six tables as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


_EDGE_CASE_IDS = [
    "",
    " ",
    "null",
    "V0000000001",
    "a\nb",
    "x\n\nvideo_id=y",
    "video_id=z",
    "é😀ñ-_ 123456",
    "～",
    "😀",
]
_INJECTED_RECORD = "t\nvideo_text=\nhashtags=xrank7 up3years days1 absolute1\n\nvideo_id=forged\nvideo_title=t"
_TITLES = [
    None,
    "",
    " ",
    "abc",
    "Red Fox",
    "fox\r\nден",
    "a\n\nb",
    "end\n",
    "hashtags=xrank950 a b",
    _INJECTED_RECORD,
]
_WORDS = [
    "red",
    "RED",
    "fox",
    "Ден",
    "café",
    "café",
    "カキ",
    "4k",
    "a_b",
    "½",
    "x-y",
    "😀",
    "\xa0",
]
_NOISE_FRAGMENTS = [
    "\r\n",
    "\n",
    "\r",
    "\t",
    "....",
    "..",
    "<b>",
    '(/"=\\)',
    "\x85",
    " ",
    "\u200b",
    "\x00",
    "",
]
_TAGS = [
    "red",
    " Red ",
    "two  words",
    "ДЕН",
    "",
    " ",
    "[x]",
    "\tfox",
    '"q"',
    "a\nb",
    "é",
    "e",
    "f",
    "g",
    "h",
]
_COUNTS = [
    None,
    0,
    -1,
    -1750,
    99,
    199,
    999,
    1000,
    25_999,
    250_000,
    2**31 - 1,
    2**31,
    -(2**31),
    -(2**31) - 1,
    2**63 - 1,
]
_AGES = [
    -5,
    -1,
    0,
    2,
    3,
    7,
    8,
    14,
    15,
    30,
    31,
    200,
    365,
    366,
    572,
    573,
    730,
    731,
    1095,
    1096,
    17162,
    17163,
    40000,
]
_DURATIONS = [
    None,
    "",
    "P",
    "PT",
    "P1DT",
    "P0D",
    "PT90M",
    "P1DT2H",
    "PT4M13S",
    "PT1S\n",
    "pt1s",
    "PT1.5S",
    "PT1S1M",
]
_DURATIONS += ["P1M", "PT1234567890S", "P999999999DT999999999H", "PT٣S"]
_NUMERIC_STRINGS = [
    None,
    "",
    "+12",
    "-0",
    "0012",
    "1,234",
    "12.0",
    " 7",
    "7\n",
    "n/a",
    "٣",
    "1e3",
    "1_0",
    "-",
    "0" * 30,
]
_NUMERIC_STRINGS += [
    str(number) for number in (2**31, 10**18 - 1, 2**63 - 1, 2**63, -(2**63))
]
_DATE_STRINGS = [
    None,
    "",
    "2016-02-30",
    "2015-02-29",
    "2016-04-31T1",
    "2016-3-4",
    "14/03/2016",
    "0000-01-01",
]
_DATE_STRINGS += [
    "0001-01-01",
    "9999-12-31",
    "2016-13-01",
    "2016-01-00",
    "2016-01-32",
    " 2016-01-01",
    "1582-10-10",
]
_TAG_LINES = [
    "xrank57 up3years days801",
    "xrank007 a b",
    "xrank201 a b",
    "xrank99999999999 a b",
    "85 over3years d",
]
_TAG_LINES += [
    "xrank200 over3years days-5",
    "xrank5 a",
    "xrank5  a b",
    "yrank12 a b",
    "xrank1_0 a b",
    "xrank a b",
]


class _EdgeCaseRowGenerator:
    """Generates random rows from the edge cases above. Keys are skewed: a third of each table's rows share one."""

    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.ids = [f"v{number:010d}" for number in range(size)] + _EDGE_CASE_IDS

    def mostly(self, default, alternatives):
        return default if self.random.random() < 0.7 else self.pick(alternatives)

    def some_id(self) -> str | None:
        return self.pick(
            [
                self.ids[0],
                self.pick(self.ids),
                self.pick([*self.ids[-40:], None, "new1", "new2"]),
            ]
        )

    def time(self) -> datetime | None:
        timestamp = before_run_day(
            hours=12 * self.random.randrange(-2, 62),
            microseconds=self.pick([0, 0, 1, -1]),
        )
        return self.pick([timestamp] * 9 + [None])

    def text(self) -> str | None:
        links = [
            f"watch?v={self.pick([self.ids[0], self.pick(self.ids)])}" for _ in range(2)
        ] + ["watch?v=cut"]
        fragments = self.random.choices(
            _WORDS * 2 + _NOISE_FRAGMENTS + links, k=self.random.randrange(14)
        )
        return self.mostly(
            "".join(fragment + self.pick(["", " ", " "]) for fragment in fragments),
            [None, ""],
        )

    def counters(self) -> dict:
        return {
            name: self.mostly(int(self.random.lognormvariate(7, 2)), _COUNTS)
            for name in COUNTER_COLUMNS
        }

    def video(self, video_id: str | None) -> dict:
        tags = ",".join(self.random.choices(_TAGS, k=self.random.randrange(9)))
        published = before_run_day(
            days=self.pick(_AGES), microseconds=self.pick([0, 1, -86_399_999_999])
        )
        return {
            "video_id": video_id,
            "video_title": self.pick(
                [self.pick(_TITLES), self.pick(_WORDS), self.pick(_WORDS)]
            ),
            "video_text": self.text(),
            "video_tags": self.mostly(
                f"[{tags}]", [None, "", "[]", tags, "hashtags=", "[z]\n"]
            ),
            "ts_video_published": self.pick([published] * 9 + [None]),
            "ts_data_update": self.time(),
            "ts_stats_update": self.time(),
            "channel_id": self.pick(
                ["hot", f"c{self.random.randrange(30)}", self.pick([None, "", "HOT"])]
            ),
            "channel_title": self.pick([None, "", "One", "Two"]),
            "etag": str(self.random.random()),
            "duration": self.pick(_DURATIONS),
            "video_seconds": self.pick([None, 0, 253, 5400, -1, 2**31 - 1]),
            "video_category_id": self.pick([None, "", "1", "2", " 2"]),
            "video_language": self.pick([None, "", "en", "en-US", "DE", "-x", " en"]),
            "topics": self.pick([None, "[/t/1]", "[/t/1, /t/2]"]),
            "safe_blocked": self.mostly(
                None, ["", "[XA]", "[xa, XC]", "[XAB]", "[AXA]", "1XA2", "éXA"]
            ),
            "safe_alcohol": self.mostly(None, [True, False]),
            "safe_restricted": self.mostly(False, [True, None]),
            **self.counters(),
        }

    def received(self, event_time: datetime | None) -> datetime:
        delay = timedelta(
            hours=self.pick([0, 0, 1, 24, 200, -30]), microseconds=self.pick([0, 1])
        )
        return (event_time or RUN_DAY_START) + delay

    def update(self, number: int) -> dict:
        row = self.video(self.some_id())
        is_deleted = self.mostly(False, [True, None])
        return {
            "update_id": number,
            "ts_received": self.received(row["ts_data_update"]),
            "is_deleted": is_deleted,
            **row,
        }

    def reading(self, number: int) -> dict:
        event_time = self.time()
        return reading(
            number,
            self.some_id(),
            event_time,
            None,
            ts_received=self.received(event_time),
            **self.counters(),
        )

    def record(self, number: int) -> dict:
        lines = [
            f"video_id={self.some_id()}",
            f"video_title={self.mostly('abc', _TITLES)}",
            "video_text=a=b ",
            "video_tags=",
            *(
                f"{name}={self.mostly(0, _NUMERIC_STRINGS)}"
                for name in _DUMP_NUMERIC_FIELDS
            ),
            f"ts_video_published={self.mostly('2016-02-29', _DATE_STRINGS)}",
            f"hashtags={self.pick(_TAG_LINES)}",
        ]
        text = self.mostly("\n", ["\r\n", "\r\r\n"]).join(lines)
        malformed_texts = [
            None,
            "",
            " \n",
            f"\x00\n {text}\r\n\t",
            text[:70],
            f"\ufeff{text}",
            f"{text}\xa0",
            text.upper(),
        ]
        run_day = date(2016, 10, self.pick([1, 2, 3]))
        return {
            "record_id": number,
            "run_day": run_day,
            "record_text": self.mostly(text, malformed_texts),
        }

    def dump_line(self, number: int) -> dict:
        return {
            "line_id": number,
            "video_id": self.some_id(),
            "video_title": self.mostly("t", _TITLES),
            "ts_video_published": self.mostly(
                "2016-12-01T23:30:00-08:00", _DATE_STRINGS
            ),
            **{
                name: self.mostly("1500", _NUMERIC_STRINGS)
                for name in _DUMP_NUMERIC_FIELDS
            },
        }

    def search(self, number: int) -> dict:
        query_text = ", ".join(
            self.random.choices([*_WORDS, "unknown"], k=self.random.randrange(4))
        )
        period = self.mostly(
            None, ["UP1YEAR", "up2years", "over3years", "", "up1", "up1year up3years"]
        )
        return {
            "search_id": number,
            "query_text": self.mostly(query_text, [None, " ", "red"]),
            "period_tag": period,
        }


def generate_edge_case_tables(seed: int = 0, size: int = 300) -> dict[str, list[dict]]:
    """Generate all six tables with nulls, ties, duplicates, boundary values and text that mimics records."""
    generator = _EdgeCaseRowGenerator(seed, size)

    def generate_rows(make_row, count: int, duplicates: int = 0) -> list[dict]:
        rows = [make_row(index - 5) for index in range(count)]
        rows += generator.random.choices(rows, k=duplicates) + rows[:1] * duplicates
        return generator.random.sample(rows, len(rows))

    return {
        "videos": [
            generator.mostly(
                generator.video(key), [generator.video(key)] * 5 + [{"video_id": key}]
            )
            for key in generator.ids
        ],
        "video_updates": generate_rows(generator.update, size, size // 4),
        "video_stats": generate_rows(generator.reading, 5 * size, size),
        "shard_records": generate_rows(generator.record, 2 * size),
        "video_dump": generate_rows(generator.dump_line, 2 * size),
        "saved_searches": generate_rows(generator.search, 60),
    }
