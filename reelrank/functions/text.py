"""Cleaning and tokenization of a video's free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    format_number,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
)

# Noise to remove from descriptions before indexing. Each match is replaced with one space: first the two
# sequences, then markup characters, Unicode category C and the line and paragraph separators.
_NOISE_SEQUENCES = ("\r\n", "...")
_NOISE_CHARACTERS = r'[<>()/"=\\\-\p{C}\p{Zl}\p{Zp}]'

_BLANKS_AND_CONTROLS = "".join(map(chr, range(0x21)))
_TERM_PATTERN = r"[\p{L}\p{N}]+"
# Match the ID in a lookahead so that a truncated link does not consume the next one.
_VIDEO_LINK_PATTERN = r"(?s)watch\?v=(?=(.{11}))"


def clean_text(text: Column | str) -> Column:
    """Replace line breaks, markup and other noise with spaces, without trimming or collapsing whitespace."""
    for sequence in _NOISE_SEQUENCES:
        text = replace(text, lit(sequence), lit(" "))
    return regexp_replace(text, _NOISE_CHARACTERS, " ")


def clean_tags(tags: Column | str) -> Column:
    """Replace each square bracket in a tag list with a space."""
    for bracket in "[]":
        tags = replace(tags, lit(bracket), lit(" "))
    return tags


def strip_padding(text: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters (up to U+0020)."""
    return btrim(text, lit(_BLANKS_AND_CONTROLS))


def contains_any(columns: tuple[str, ...], *substrings: str) -> Column:
    """Check whether any column contains any of the substrings. Null values never match."""
    has_match = lit(False)
    for column in columns:
        for substring in substrings:
            has_match = has_match | col(column).contains(substring)
    return coalesce(has_match, lit(False))


def terms(*fields: Column | str) -> Column:
    """Tokenize the fields into lowercase alphanumeric terms, keeping duplicates.

    Tokenization runs first because lowercasing can expand a letter into a letter and a combining mark.
    """
    tokens = regexp_extract_all(concat_ws(" ", *fields), lit(_TERM_PATTERN), 0)
    return array_remove(split(lower(array_join(tokens, " ")), " "), "")


def extract_video_terms() -> Column:
    """Extract the search terms from a video's title, description and tags."""
    return terms("video_title", "video_text", "video_tags")


def list_entries(text: Column | str) -> Column:
    """Parse a list such as ``[one, Two words]`` into distinct lowercase entries. Returns null for null input."""
    # The lookbehind keeps the split linear-time on long runs of spaces not followed by a comma.
    entries = split(lower(trim(clean_tags(text))), "(?:(?<! ) ++)?, *+")
    return array_distinct(array_remove(entries, ""))


def linked_ids(text: Column | str) -> Column:
    """Extract the distinct video IDs linked from a description. Returns null for null input."""
    return array_distinct(regexp_extract_all(text, lit(_VIDEO_LINK_PATTERN), 1))


def contains_region(regions: Column | str, region: str) -> Column:
    """Check whether ``region`` matches a whole entry in a list such as ``[XA, XC]``, ignoring case."""
    if not (region.isascii() and region.isalpha()):
        raise ValueError(f"a region consists of ASCII letters, got {region!r}")
    return coalesce(regions, lit("")).rlike(f"(?i)(?<![a-z]){region}(?![a-z])")


def format_thousands(number: Column | str) -> Column:
    """Format an integer with commas as thousands separators, regardless of locale."""
    return format_number(number, 0)
