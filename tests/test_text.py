"""Tests for text cleaning, tokenization, record rendering and routing. Malformed inputs are synthetic."""

import unicodedata
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reelrank.functions.parsing import duration_seconds
from reelrank.functions.records import route_record
from reelrank.functions.text import (
    clean_tags,
    clean_text,
    linked_ids,
    list_entries,
    contains_region,
    terms,
)
from reelrank.operators.records import parse_records, build_video_records
from tests.building import RUN_DAY, make_dataframe, video
from tests.comparing import to_dict_by_key

few_examples = settings(max_examples=15, deadline=None, database=None, derandomize=True)
texts = st.lists(
    st.text('aB9 ,.-_[]<=\\"\r\n\t\x00\x85\xa0\u0301\u200b İΣд😀', max_size=30),
    min_size=30,
)


def apply_column_function(spark, function, values):
    df = spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))
    return df.select(function(col("text"))).toArrow().column(0).to_pylist()


def check(spark, function, cases):
    assert (
        dict(
            zip(cases, apply_column_function(spark, function, list(cases)), strict=True)
        )
        == cases
    )


def test_clean_text(spark):
    cases = {
        "a\r\nb": "a b",
        "a\n\n\tb": "a   b",
        "<b>(x)</b>": " b  x   b ",
        'k="v"-w\\z': "k  v  w z",
        "a..b...c....d": "a..b c .d",
        "a b\x85c ": "a b c ",
        "a\u200bb\xadc\U000e0041": "a b c ",
        "\xe9\xa0\U0001f600[x]": "\xe9\xa0\U0001f600[x]",
        "a\u0378b": "a b",
        "\r...\n": "   ",
        "": "",
        None: None,
    }
    check(spark, clean_text, cases)


@few_examples
@given(texts)
def test_clean_text_returns_single_line_and_is_idempotent(spark, values):
    cleaned = apply_column_function(spark, clean_text, values)
    assert all(len(text.splitlines()) <= 1 for text in cleaned)
    assert apply_column_function(spark, clean_text, cleaned) == cleaned


def test_clean_text_fully_cleans_long_input(spark):
    assert apply_column_function(spark, clean_text, ["é-" * 200_000]) == [
        "é " * 200_000
    ]


def test_clean_tags(spark):
    check(spark, clean_tags, {"[a, b-c]": " a, b-c ", "][\n": "  \n", None: None})


@few_examples
@given(texts)
def test_terms_are_lowercase_alphanumeric_tokens(spark, values):
    def tokenize(text):
        grouped = groupby(
            text, lambda character: unicodedata.category(character)[0] in "LN"
        )
        return ["".join(chars).lower() for is_term, chars in grouped if is_term]

    assert apply_column_function(spark, terms, values) == [
        tokenize(text) for text in values
    ]


@few_examples
@given(texts)
def test_list_entries_are_trimmed_lowercased_and_deduplicated(spark, values):
    def parse_entries(text):
        entries = text.replace("[", " ").replace("]", " ").split(",")
        return sorted({entry.strip(" ").lower() for entry in entries} - {""})

    assert list(map(sorted, apply_column_function(spark, list_entries, values))) == [
        parse_entries(text) for text in values
    ]


def test_linked_ids_finds_id_after_truncated_link(spark):
    [video_ids] = apply_column_function(
        spark,
        linked_ids,
        ["watch?v=ab watch?v=AAAAAAAAAAAxyz watch?v=AAAAAAAAAAA watch?v=b"],
    )
    assert video_ids == ["ab watch?v=", "AAAAAAAAAAA"]


def test_contains_region_matches_only_whole_codes(spark):
    cases = {
        "[xa]": True,
        "[XC,XA]": True,
        "1XA2": True,
        "[XAB]": False,
        "[AXA]": False,
        None: False,
    }
    check(spark, lambda text: contains_region(text, "XA"), cases)
    with pytest.raises(ValueError, match="ASCII letters"):
        contains_region("text", "X.")


def test_duration_seconds(spark):
    valid_cases = {
        "P0D": 0,
        "PT90M": 5400,
        "P1DT2H3M4S": 93_784,
        "P999999999D": 86_399_999_913_600,
    }
    check(
        spark,
        duration_seconds,
        valid_cases
        | dict.fromkeys(["P", "PT", "P1DT", "P1M", "PT1S1M", "PT1S\n", None]),
    )


def test_route_record(spark):
    cases = {
        "hashtags=xrank129 up1year up3years days300 absolute129": 129,
        "hashtags=xrank200 over3years days-5 absolute0": 200,
        "hashtags=other0950 a b": 950,
        "hashtags=57 up3years days801": 0,
        "hashtags=xrank2147483648 a b\nhashtags=xrank1 a b": 0,
        "video_title=hashtags=xrank7 a b\nhashtags=xrank129 up1year up3years": 7,
        "video_title=hashtags=xrank7 a\nhashtags=xrank129 up1year up3years": 129,
        "video_id=v1": 0,
        None: 0,
    }
    check(spark, route_record, cases)


def test_builds_records_for_complete_and_id_only_rows(spark):
    counters = {
        "stats_views": 25999,
        "stats_likes": 1399,
        "stats_dislikes": 299,
        "video_seconds": 61,
    }
    complete_row = video(
        "v1", video_title="Demo (HD)", video_text="a-b", video_tags="[x],y", **counters
    )
    records_df = build_video_records(
        make_dataframe(spark, [complete_row, {"video_id": "v2"}]), RUN_DAY
    )
    assert to_dict_by_key(records_df, "bucket", "record") == {
        129: "video_id=v1\nvideo_title=Demo (HD)\nvideo_text=a b\nvideo_tags= x ,y\nstats_likes=1399\n"
        "stats_dislikes=299\nstats_views=25999\nvideo_seconds=61\nts_video_published=2016-03-02\n"
        "hashtags=xrank129 up1year up3years days300 absolute129",
        0: "video_id=v2\nvideo_title=abc\nvideo_text=null\nvideo_tags=null\nstats_likes=0\n"
        "stats_dislikes=0\nstats_views=0\nvideo_seconds=0\nts_video_published=2000-01-01\n"
        "hashtags=xrank0 over3years days0 absolute0",
    }


@few_examples
@given(texts)
def test_description_cannot_corrupt_or_misroute_record(spark, values):
    rows = [
        video(str(index), index * 20, video_text=f"hashtags=xrank1 a b{text}")
        for index, text in enumerate(values)
    ]
    parsed_df = parse_records(
        build_video_records(make_dataframe(spark, rows), RUN_DAY), "record"
    )
    assert parsed_df.filter(
        col("well_formed") & (route_record("record") == col("bucket"))
    ).count() == len(rows)
