"""Score document quality with heuristic rules and similarity to trusted text (based on Xie et al., 2023).

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
estimated from trusted documents and one from the raw corpus. A document's ``likeness`` score is its
log-likelihood ratio between the two, divided by its feature count. The score is near or above zero for text
the trusted model fits as well as the raw model, and strongly negative for text found only in the raw corpus.

Everything runs as column expressions; no text is shuffled and no Python runs on executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    col,
    concat,
    concat_ws,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelrank.functions.evaluation import with_pushdown_barrier
from reelrank.llm.frames import (
    WORD_PATTERN,
    array_literal,
    bind_once,
    text_or_empty,
    unpack_row,
    pack_row,
)

NUM_BUCKETS = 1 << 14
MAX_TRUSTED_DOCS = 200_000
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
# In nats per feature: reject text that is over 20% less likely per feature under the trusted model.
MIN_LOG_RATIO = math.log(0.8)

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]++|[^\p{L}\p{M}\p{N}\s]++"
# Interpolation weight of the raw multinomial in the trusted one, which bounds the penalty from any single feature.
_RAW_SHARE = 0.02
# Additive smoothing for both counts of a bucket, which keeps the weights of rare features near zero.
_PRIOR_COUNT = 5
# Weights are fixed-point integers (thousandths), so sums do not depend on summation order.
_WEIGHT_SCALE = 1000

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED_DOCS
) -> DataFrame:
    """Select documents labelled ``quality`` 1 and not ``toxic``, limited to the ``max_trusted`` lowest id hashes."""
    if "toxic" in labels.columns:
        labels = labels.filter(~col("toxic").eqNullSafe(1))
    trusted_ids = (
        labels.filter(col("quality") == 1).select("doc_id").dropna().distinct()
    )
    sampled_ids = trusted_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_trusted)
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def compute_log_ratio_weights(
    raw_docs: DataFrame, trusted_docs: DataFrame, num_buckets: int = NUM_BUCKETS
) -> list[int]:
    """Compute each bucket's log ratio of trusted to raw probability, in thousandths, without sampling.

    If either input has no tokens, there is nothing to compare and all weights are 0.
    """
    tagged_dfs = [
        df.select("text", lit(index).alias("side"))
        for index, df in enumerate((raw_docs, trusted_docs))
    ]
    features = (
        tagged_dfs[0]
        .unionByName(tagged_dfs[1])
        .select("side", explode_outer(_hash_features(num_buckets)).alias("bucket"))
    )
    counts = [[0] * num_buckets, [0] * num_buckets]
    for side, bucket, count in features.groupBy("side", "bucket").count().collect():
        if bucket is not None:
            counts[side][bucket] = count
    raw_total, trusted_total = map(sum, counts)
    if not raw_total or not trusted_total:
        return [0] * num_buckets

    def compute_weight(raw_count: int, trusted_count: int) -> int:
        expected = raw_count * trusted_total / raw_total
        ratio = (trusted_count + _PRIOR_COUNT) / (expected + _PRIOR_COUNT)
        return round(_WEIGHT_SCALE * math.log(_RAW_SHARE + (1 - _RAW_SHARE) * ratio))

    return list(map(compute_weight, *counts))


def evaluate_quality(
    docs: DataFrame, weights: Sequence[int], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics and filter flags to each document.

    * ``n_words``: word count; ``word_chars``: code points in words; ``n_symbols``: characters from ``#*$%&|<>``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text;
    * ``base_failed``: fewer than 10 words, or more than 20% of words in repeated 5-grams;
    * ``kept``: not ``base_failed``, and ``likeness`` is at least ``min_log_ratio``.

    Null text is treated as empty: all its metrics are 0 and it fails. Rows are evaluated in full and
    independently, so null ids, duplicate rows and empty input need no special handling. Existing columns
    with these names are overwritten.
    """
    text = text_or_empty(col("row.text"))
    weight_lookup = array_literal(weights, "int")

    def mean_weight(features: Column) -> Column:
        total = aggregate(
            features,
            lit(0).cast("long"),
            lambda acc, bucket: acc + get(weight_lookup, bucket),
        )
        return total / greatest(size(features), lit(1)) / _WEIGHT_SCALE

    metrics = bind_once(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: _compute_metrics(text, words),
    )
    scores = struct(
        metrics.alias("measures"),
        bind_once(_hash_features(len(weights), text), mean_weight).alias("likeness"),
    )
    scored = docs.select(pack_row()).select(
        "row", with_pushdown_barrier(scores).alias("found")
    )

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    flag_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("likeness") >= min_log_ratio),
    }
    flagged = scored.select("row", "found.measures.*", "found.likeness").withColumns(
        flag_columns
    )
    return unpack_row(flagged, *_METRIC_COLUMNS, *flag_columns, "likeness")


def _hash_features(num_buckets: int, text: Column | str = "text") -> Column:
    """Hash each unigram and bigram to a bucket. Runs of punctuation also count as tokens."""

    def append_bigrams(unigrams: Column) -> Column:
        bigrams = transform(
            unigrams,
            lambda unigram, i: pmod(
                F.hash(unigram, get(unigrams, i + 1)), lit(num_buckets)
            ),
        )
        return concat(unigrams, bigrams)

    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return bind_once(
        transform(tokens, lambda token: pmod(F.hash(token), lit(num_buckets))),
        append_bigrams,
    )


def _compute_metrics(text: Column, words: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    values = (
        size(words),
        length(concat_ws("", words)),
        regexp_count(text, lit("[#*$%&|<>]")),
        bind_once(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        bind_once(
            bind_once(transform(words, lambda word: xxhash64(word)), _window_hashes),
            _count_repeated_words,
        ),
    )
    return struct(
        *(
            value.cast("long").alias(name)
            for name, value in zip(_METRIC_COLUMNS, values, strict=True)
        )
    )


def _window_hashes(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    offsets = range(1, REPEAT_WINDOW)
    return transform(
        start_words,
        lambda word, i: xxhash64(word, *(get(words, i + offset) for offset in offsets)),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes duplicates adjacent, avoiding a quadratic scan."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (get(sorted_windows, i - 1)["hash"] == window["hash"]) | (
                get(sorted_windows, i + 1)["hash"] == window["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    sorted_windows = sort_array(
        transform(
            windows, lambda window, i: struct(window.alias("hash"), i.alias("start"))
        )
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        bind_once(bind_once(sorted_windows, find_duplicate_starts), count_covered_words)
    )
