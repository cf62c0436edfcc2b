"""Exact Jaccard self-join on word shingles, using universe partitioning (Deng, Li, Wen and Feng, 2015).

At threshold ``t``, a set of size ``n`` differs from any similar set in at most ``d = n * (1 - t) / t`` shingles.
Sets are grouped into *bands* by size, and each band hash-partitions the shingles into a fixed number of
*segments*. Each set is indexed by its subset in every segment, and by every single-shingle deletion of that
subset. A segment therefore supports two *probes*: one for exact matches, and a second for subsets that differ
by one shingle. By the pigeonhole principle any ``d + 1`` probes find all similar sets, so each set uses those
with the shortest posting lists. Candidate pairs go through a bitmap filter (Sandes, Teodoro and Melo, 2017),
which has no false negatives, and are then verified against the original texts.

The cost stays linear for groups of duplicates. Identical texts are deduplicated into one node. Sets with
``d + 1`` zero-cost probes have no match and are pruned within their block. When computing connected components,
each set is first compared with a single central neighbour; after that, posting list members in its own
component are excluded from both probe costs and candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    base64,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.blocks import (
    Block,
    map_with_totals,
    required_key_bits,
    tally,
    build_word_blocks,
)
from reelrank.llm.frames import WORD_PATTERN, stage, text_or_empty, unpack_row, pack_row
from reelrank.llm.words import (
    LOWER_CASE_BYTE_MAP,
    splitmix64,
    segment_positions,
    segment_offsets,
    slice_text_batches,
    hash_ngrams,
)
from reelrank.operators.components import connected_components
from reelrank.operators.joins import lookup_join, salted_join
from reelrank.sources.scratch import scratch_scope

_ROWS_PER_LANE = 2_000
_BITMAP_WORDS = 16
_ENTRY = "signature: long, segment: int, deletions: array<long>"
_SETS = f"node long, size long, spare long, centrality double, bitmap array<long>, entries array<struct<{_ENTRY}>>"
_GUEST = -1


class SimilarityConfig(NamedTuple):
    """Near-duplicate threshold: Jaccard similarity of at least ``percent`` on shingles of ``shingle_words`` words.

    A-Z are lowercased. A text with fewer words forms a single shingle, and a text without words matches nothing.
    """

    shingle_words: int = 5
    percent: int = 80

    def max_difference(self, size: np.ndarray) -> np.ndarray:
        return size * (100 - self.percent) // self.percent

    def bands(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each band's minimum set size and segment count. Similar sets are at most one band apart."""
        min_sizes = [1]
        while min_sizes[-1] < 1 << 32:
            min_sizes.append(
                max(min_sizes[-1] * 100 // self.percent, min_sizes[-1] * 3 // 2) + 1
            )
        # The largest set in a band then needs at most two thirds of its probes, so it can still skip costly ones.
        return (
            np.array(min_sizes[:-1]),
            self.max_difference(np.array(min_sizes[1:]) - 1) * 3 // 4 + 1,
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Null texts are treated as empty, and a row without words is its own component. Rows with null ids are matched
    normally but ignored when choosing the minimum id. Duplicate rows are preserved. Other columns are ignored,
    texts are never truncated, and empty input returns an empty result.
    """
    docs = docs.select("doc_id", "text")
    with scratch_scope(docs.sparkSession):
        texts = stage(_deduplicate_texts(docs))
        sets, roots = _find_connected_components(texts, similarity)
        nodes = texts.select("node", "digest", col("row.doc_id").alias("own_id"))
        representatives = _select_representatives(texts, roots).select(
            "node", col("leader.doc_id").alias("least_id")
        )
        clusters = nodes.join(sets.select("node", "size"), "node").join(
            representatives, "node", "left"
        )
        clusters = stage(
            clusters.select(
                "digest", "size", coalesce("least_id", "own_id").alias("least_id")
            ),
            True,
        )

    doc_digests = stage(docs.select("doc_id", _text_digest().alias("digest")))
    return lookup_join(doc_digests, clusters, "digest", "doc_id", "left").select(
        "doc_id",
        zeroifnull("size").alias("n_shingles"),
        coalesce("least_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the minimum id (nulls last) in each component, plus all rows without words."""
    with scratch_scope(docs.sparkSession):
        texts = stage(_deduplicate_texts(docs), lasting=True)
        representatives = _select_representatives(
            texts, _find_connected_components(texts, similarity)[1]
        )
        duplicates = stage(
            representatives.filter(col("node") != col("leader.node")).select("node"),
            lasting=True,
        )
    deduplicated = unpack_row(
        lookup_join(texts, duplicates, "node", "node", "left_anti")
    )
    return deduplicated.union(docs.filter(~text_or_empty().rlike(WORD_PATTERN)))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct texts: ``doc_id``, ``other_id``, and ``shared`` and ``union`` shingle counts.

    Identical texts are represented by their minimum id; :func:`count_near_duplicates` returns that mapping. A group
    of near duplicates can have quadratically many pairs; :func:`cluster_near_duplicates` avoids enumerating them.
    """
    with scratch_scope(docs.sparkSession):
        edges = _find_edges(
            stage(_deduplicate_texts(docs.select("doc_id", "text"))), similarity
        )
        id_cols = least("left_id", "right_id").alias("doc_id"), greatest(
            "left_id", "right_id"
        ).alias("other_id")
        return stage(edges.select(*id_cols, "shared", "union"), lasting=True)


def count_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its text's ``representative_id`` and ``n_links``, the count of other similar rows.

    Exact duplicates are counted without generating pairs. A row without words represents itself and has no matches.
    Null ids and duplicate rows are counted normally, other columns are ignored, and empty input returns an empty result.
    """
    docs = docs.select("doc_id", "text")
    doc_digests = stage(docs.select("doc_id", _text_digest().alias("digest")))
    with scratch_scope(docs.sparkSession):
        texts = stage(_deduplicate_texts(docs))
        copy_counts = doc_digests.groupBy("digest").agg(count("*").alias("copies"))
        nodes = stage(
            texts.select("node", "digest", col("row.doc_id").alias("least_id")).join(
                copy_counts, "digest"
            )
        )
        directions = expr(
            "array(struct(left AS node, right AS other), struct(right AS node, left AS other))"
        )
        edges = stage(_find_edges(texts, similarity).select(inline(directions)))
        weighted_edges = lookup_join(
            edges, nodes.selectExpr("node AS other", "copies"), "other", "node"
        )
        link_counts = nodes.join(
            weighted_edges.groupBy("node").agg(F.sum("copies").alias("near_copies")),
            "node",
            "left",
        )
        n_links = (col("copies") - 1 + zeroifnull("near_copies")).alias("n_links")
        link_counts = stage(
            link_counts.select("digest", "least_id", n_links), lasting=True
        )
    return lookup_join(doc_digests, link_counts, "digest", "doc_id", "left").select(
        "doc_id",
        coalesce("least_id", "doc_id").alias("representative_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def _find_edges(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sets = _build_indexed_sets(texts, similarity).withColumn("root", col("node"))
    return _verified(_generate_candidate_pairs(sets, similarity), texts, similarity)


def _text_digest() -> Column:
    return base64(unhex(substring(sha2(text_or_empty(), 256), 1, 36)))


def _id_sort_keys(doc_id: str) -> list[Column]:
    return [isnull(doc_id).alias("lacks_id"), col(doc_id).alias("doc_id")]


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Keep the ``row`` with the minimum id for each text that has words, and assign it a unique ``node`` id."""
    non_blank = docs.filter(text_or_empty().rlike(WORD_PATTERN)).select(
        pack_row(), _text_digest().alias("digest")
    )
    deduplicated = non_blank.groupBy("digest").agg(
        min_by("row", struct(*_id_sort_keys("row.doc_id"))).alias("row")
    )
    return deduplicated.withColumn("node", monotonically_increasing_id())


def _select_representatives(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each matched node to its component's representative (``leader``), the node with the minimum ``doc_id``."""
    sort_key = struct(*_id_sort_keys("row.doc_id"), "digest", "node").alias("key")
    members = stage(texts.select("node", sort_key).join(roots, "node"))
    return lookup_join(
        members,
        members.groupBy("root").agg(F.min("key").alias("leader")),
        "root",
        "node",
    )


def _find_connected_components(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all indexed sets, and the component ``root`` of each node that has an edge."""
    sets = _build_indexed_sets(texts, similarity)
    entries = _explode_entries(sets)
    roots = connected_components(
        _verified(_find_central_neighbours(entries), texts, similarity).select(
            "left", "right"
        )
    )

    with_roots = stage(sets.filter(F.size("entries") > 0).join(roots, "node", "left"))
    candidates = _generate_candidate_pairs(
        with_roots.withColumn("root", coalesce("root", "node")), similarity
    )
    cross_edges = stage(
        _verified(candidates, texts, similarity).select("left", "right")
    )
    return sets, (
        roots
        if cross_edges.isEmpty()
        else connected_components(cross_edges.union(roots))
    )


def _build_indexed_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's set ``size`` and the index ``entries`` that could produce a match."""
    if not 1 <= similarity.percent <= 100 or similarity.shingle_words < 1:
        raise ValueError(
            "a similarity needs at least one word per shingle and 1 to 100 percent"
        )
    blocks = build_word_blocks(texts, col("node"), col("row.text"), LOWER_CASE_BYTE_MAP)
    n_entries = 2 * blocks.agg(zeroifnull(F.sum("n_words"))).first()[0]
    signature_counts = tally(
        blocks,
        partial(_compute_signatures, similarity),
        n_entries,
        required_key_bits(n_entries),
    )
    return stage(
        map_with_totals(
            blocks,
            [signature_counts],
            partial(_filter_shared_entries, similarity),
            _SETS,
        )
    )


def _explode_entries(sets: DataFrame) -> DataFrame:
    return sets.select("*", inline("entries")).drop("entries")


class _BlockIndex(NamedTuple):
    """Index data for one block. A *listing* is a set indexed in one band: its own, or the one below (as a *guest*)."""

    shingles: np.ndarray
    sizes: np.ndarray
    doc_of_listing: np.ndarray
    segments_of_listing: np.ndarray
    # One signature per segment of each listing, followed by one per single-shingle deletion.
    signatures: np.ndarray
    segment_of_deletion: np.ndarray


def _build_shingle_sets(
    shingle_words: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingles in one flat array, and the shingle count per document."""
    padding = np.maximum(shingle_words - block.lengths, 0)
    words = np.insert(block.words, np.repeat(np.cumsum(block.lengths), padding), 0)
    counts = block.lengths + padding - shingle_words + 1
    doc, position = segment_positions(counts)
    shingles = hash_ngrams(words, shingle_words)[
        segment_offsets(block.lengths + padding)[doc] + position
    ]
    for start, end in pairwise([0, *np.cumsum(counts).tolist()]):
        shingles[start:end].sort()
    is_first = (position == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first], np.bincount(doc[is_first], minlength=len(counts))


def _build_block_index(similarity: SimilarityConfig, block: Block) -> _BlockIndex:
    shingles, sizes = _build_shingle_sets(similarity.shingle_words, block)
    min_sizes, segments_per_band = similarity.bands()
    primary_band = np.searchsorted(min_sizes, sizes, side="right") - 1
    in_lower_band = -(-sizes * similarity.percent // 100) < min_sizes[primary_band]
    doc = np.append(np.arange(len(sizes)), np.flatnonzero(in_lower_band))
    band = np.append(primary_band, primary_band[in_lower_band] - 1)
    segment_counts = segments_per_band[band]

    shingles = np.append(shingles, shingles[np.repeat(in_lower_band, sizes)])
    hash_bucket = (shingles >> np.uint64(33)).view(np.int64) * np.repeat(
        segment_counts, sizes[doc]
    ) >> 31
    segment = np.repeat(segment_offsets(segment_counts), sizes[doc]) + hash_bucket
    # A subset's signature sums its shingle hashes, so deleting a shingle is a single subtraction.
    listing, position = segment_positions(segment_counts)
    sums = splitmix64(((band[listing] + 1 << 32) + position).view(np.uint64))
    np.add.at(sums, segment, shingles)
    return _BlockIndex(
        shingles[: sizes.sum()],
        sizes,
        doc,
        segment_counts,
        np.append(sums, sums[segment] - shingles),
        segment,
    )


def _compute_signatures(
    similarity: SimilarityConfig, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    index = _build_block_index(similarity, block)
    return (
        index.signatures,
        np.arange(len(index.signatures)) >= index.segments_of_listing.sum(),
    )


def _filter_shared_entries(
    similarity: SimilarityConfig, block: Block, totals: np.ndarray
) -> pa.Table:
    """Drop unmatched entries, and all entries of sets with enough zero-cost probes to rule out a match."""
    index = _build_block_index(similarity, block)
    listing, position = segment_positions(index.segments_of_listing)
    n_docs = len(index.sizes)
    n_segments = len(listing)
    subset_counts, deletion_counts = totals
    exact_matches = subset_counts[:n_segments] - 1
    near_matches = deletion_counts[:n_segments] + np.bincount(
        index.segment_of_deletion, subset_counts[n_segments:], n_segments
    )
    zero_cost_probes = np.bincount(
        listing, (exact_matches == 0) * (1 + (near_matches == 0))
    )
    required_probes = similarity.max_difference(index.sizes) + 1
    is_candidate = zero_cost_probes < required_probes[index.doc_of_listing]

    keep_mask = (exact_matches + near_matches > 0) & is_candidate[listing]
    matched_deletions = np.flatnonzero(
        keep_mask[index.segment_of_deletion] & (subset_counts[n_segments:] > 0)
    )
    signatures = index.signatures.view(np.int64)
    entry_of_deletion = (np.cumsum(keep_mask) - 1)[
        index.segment_of_deletion[matched_deletions]
    ]
    entries = {
        "signature": signatures[:n_segments][keep_mask],
        "segment": np.where(listing < n_docs, position, _GUEST)[keep_mask].astype(
            np.int32
        ),
        "deletions": _group_by_owner(
            pa.array(signatures[n_segments + matched_deletions]),
            entry_of_deletion,
            keep_mask.sum(),
        ),
    }
    doc = index.doc_of_listing[listing[keep_mask]]
    is_non_empty = np.bincount(index.segment_of_deletion, minlength=n_segments) > 0
    centrality = np.bincount(
        listing, np.log1p(exact_matches) * is_non_empty
    ) / np.bincount(listing, is_non_empty)
    return pa.table(
        {
            "node": block.keys,
            "size": index.sizes,
            "spare": 2 * index.segments_of_listing[:n_docs] - required_probes,
            "centrality": centrality[:n_docs],
            "bitmap": _build_bitmaps(index, np.bincount(doc, minlength=n_docs) > 0),
            "entries": _group_by_owner(
                pa.record_batch(entries).to_struct_array(), doc, n_docs
            ),
        }
    )


def _group_by_owner(
    values: pa.Array, owner_ids: np.ndarray, n_owners: int
) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(np.bincount(owner_ids, minlength=n_owners)))
    return pa.ListArray.from_arrays(
        offsets, values.take(np.argsort(owner_ids, kind="stable"))
    )


def _build_bitmaps(index: _BlockIndex, doc_mask: np.ndarray) -> pa.ListArray:
    """Build bitmaps by flipping one bit per shingle. Their Hamming distance is a lower bound on differing shingles."""
    shingles = index.shingles[np.repeat(doc_mask, index.sizes)].view(np.int64)
    bitmaps = np.zeros(doc_mask.sum() * _BITMAP_WORDS, np.int64)
    word_idx = (
        segment_positions(index.sizes[doc_mask])[0] * _BITMAP_WORDS
        + (shingles >> 6) % _BITMAP_WORDS
    )
    np.bitwise_xor.at(bitmaps, word_idx, 1 << (shingles & 63))
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(doc_mask)) * _BITMAP_WORDS, bitmaps
    )


def _find_central_neighbours(entries: DataFrame) -> DataFrame:
    """Pair each node with its most-voted neighbour, where each posting list votes for its most central set."""
    most_central = F.max(struct("centrality", "node")).alias("best")
    posting_lists = entries.groupBy("signature").agg(
        most_central, count("*").alias("n")
    )
    centres = stage(
        posting_lists.filter(col("n") > 1).selectExpr(
            "signature", "best.centrality", "best.node AS right"
        )
    )
    votes = salted_join(
        entries.select("signature", "node"), centres, "signature", "node"
    )
    votes = votes.filter(col("node") != col("right"))
    votes = votes.groupBy(col("node").alias("left"), "right", "centrality").count()
    return votes.groupBy("left").agg(
        F.max(struct("count", "centrality", "right"))["right"].alias("right")
    )


def _generate_candidate_pairs(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct pairs of nodes with different roots, found using the smaller set's lowest-cost probes."""
    entries = _explode_entries(sets)
    probe_costs = stage(_compute_probe_costs(entries))
    entry_costs = salted_join(
        entries.select("signature", "node", "segment"), probe_costs, "signature", "node"
    )
    entry_costs = stage(entry_costs.join(sets.drop("entries").hint("merge"), "node"))
    probes = stage(_select_probe_keys(entry_costs))

    keys = concat(
        array(_join_key("signature", "whole")),
        transform("deletions", lambda sig: _join_key(sig, "deleted")),
    )
    index_keys = probe_costs.select("signature", explode(keys).alias("key"))
    probed_keys = stage(
        lookup_join(
            index_keys, probes.select("key").distinct(), "key", "signature", "left_semi"
        )
    )
    members = salted_join(entry_costs, probed_keys, "signature", "node").select(
        probes.columns
    )
    return _join_probes_to_members(probes, stage(members), similarity)


def _join_key(signature: Column | str, side: str) -> Column:
    """Build the join key for a signature of either a ``whole`` subset or a subset with one shingle ``deleted``."""
    return xxhash64(signature, lit(side))


def _compute_probe_costs(entries: DataFrame) -> DataFrame:
    """Compute the ``cost`` of each subset's two probes: the number of other sets at distance 0 and at distance 1.

    The ``major`` root is the subset's most frequent root. Sets with that root use ``major_cost``, which excludes
    their own component. Subsets that cannot produce a cross-component pair are dropped.
    """
    deletions = first("deletions").alias("deletions")
    root_counts = entries.groupBy("signature", "root").agg(
        count("*").alias("rows"), deletions
    )
    major = F.max(struct("rows", "root"))
    totals = (
        F.sum("rows").alias("rows"),
        major["root"].alias("major"),
        major["rows"].alias("major_rows"),
    )
    posting_lists = stage(root_counts.groupBy("signature").agg(*totals, deletions))

    summary = struct("signature", "rows", "major", "major_rows")
    supersets = posting_lists.select(
        summary.alias("one"), explode("deletions").alias("signature")
    )
    edges = salted_join(
        supersets,
        posting_lists.select("signature", summary.alias("other")),
        "signature",
        "one.signature",
    )
    reversed_edge = struct(col("other").alias("one"), col("one").alias("other"))
    same_root_rows = when(
        col("one.major") == col("other.major"), col("other.major_rows")
    ).otherwise(0)
    near_counts = (
        edges.select(inline(array(struct("one", "other"), reversed_edge)))
        .groupBy("one.signature")
        .agg(
            F.sum("other.rows").alias("near"),
            F.sum(col("other.rows") - same_root_rows).alias("near_others"),
        )
    )
    probe_costs = posting_lists.join(near_counts, "signature", "left").select(
        *("signature", "deletions", "major"),
        array(col("rows") - 1, zeroifnull("near")).alias("cost"),
        array(col("rows") - col("major_rows"), zeroifnull("near_others")).alias(
            "major_cost"
        ),
    )
    return probe_costs.filter(array_max("major_cost") > 0)


def _select_probe_keys(entry_costs: DataFrame) -> DataFrame:
    """Return each set's probe keys, skipping its ``spare`` most expensive probes. Unlisted probes have zero cost."""
    costs = when(col("root") == col("major"), col("major_cost")).otherwise(col("cost"))
    exact_keys = array(_join_key("signature", "whole"))
    near_keys = concat(
        array(_join_key("signature", "deleted")),
        transform("deletions", lambda sig: _join_key(sig, "whole")),
    )

    def build_probe(distance: int, keys: Column) -> Column:
        # The distance-1 probe is only useful together with the exact probe, so it must never sort before it.
        cost = array_max(F.slice(costs, 1, distance + 1)).alias("price")
        return struct(
            cost,
            lit(distance).alias("number"),
            when(costs[distance] > 0, keys).alias("keys"),
        )

    by_node = entry_costs.filter(col("segment") != _GUEST).groupBy(
        "node", "root", "size", "spare", "bitmap"
    )
    probes = by_node.agg(
        sort_array(
            flatten(
                collect_list(
                    array(build_probe(0, exact_keys), build_probe(1, near_keys))
                )
            )
        ).alias("units")
    )
    selected_keys = F.slice(
        "units.keys", 1, greatest(F.size("units") - col("spare"), lit(0)).cast("int")
    )
    return probes.select(
        explode(flatten(array_compact(selected_keys))).alias("key"),
        "size",
        "node",
        "root",
        "bitmap",
    )


def _join_probes_to_members(
    probes: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join probes to posting list members by key, in tiles of bounded size, and apply the size and bitmap filters.

    Probes from a key's most frequent root are joined only to members of other roots.
    """
    is_probe = col("is_probe")
    combined = probes.withColumn("is_probe", lit(True)).unionByName(
        members.withColumn("is_probe", lit(False))
    )
    side_counts = count_if(is_probe).alias("probes"), count_if(~is_probe).alias(
        "members"
    )
    root_counts = combined.groupBy("key", "root").agg(*side_counts)
    salt_counts = (
        ceil(F.sum(side) / _ROWS_PER_LANE).alias(f"{side}_lanes")
        for side in ("probes", "members")
    )
    major_root = F.max(struct(col("probes") + col("members"), "root"))["root"].alias(
        "commonest"
    )
    tile_grids = stage(
        root_counts.groupBy("key")
        .agg(*salt_counts, major_root)
        .filter(col("members_lanes") > 0)
    )

    def assign_tiles(
        df: DataFrame, this_side: str, other_side: str, major_root_flags: Column
    ) -> DataFrame:
        return (
            lookup_join(df, tile_grids, "key", "node")
            .withColumn("of_commonest", explode(major_root_flags))
            .select(
                *("key", "of_commonest"),
                pmod(xxhash64("node"), f"{this_side}_lanes").alias(f"{this_side}_lane"),
                explode(
                    sequence(lit(0).cast("long"), col(f"{other_side}_lanes") - 1)
                ).alias(f"{other_side}_lane"),
                struct("size", "node", "root", "bitmap").alias(this_side),
            )
        )

    is_major_root = col("root") == col("commonest")
    tiled_probes = assign_tiles(probes, "probes", "members", array(is_major_root))
    tiled_members = assign_tiles(
        members, "members", "probes", array_distinct(array(lit(False), ~is_major_root))
    )
    joined = tiled_probes.join(
        tiled_members.hint("merge"),
        ["key", "of_commonest", "probes_lane", "members_lane"],
    )

    left = col("probes")
    right = col("members")
    percent = similarity.percent
    hamming_distance = sum(
        bit_count(left["bitmap"][n].bitwiseXOR(right["bitmap"][n]))
        for n in range(_BITMAP_WORDS)
    )
    is_candidate = (
        (left["root"] != right["root"])
        & (left < right)
        & (100 * left["size"] >= percent * right["size"])
        & (
            (100 + percent) * hamming_distance
            <= (100 - percent) * (left["size"] + right["size"])
        )
    )
    return (
        joined.filter(is_candidate)
        .select(left["node"].alias("left"), right["node"].alias("right"))
        .distinct()
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold, comparing actual words rather than hashes."""
    pairs = stage(pairs)
    paired_nodes = pairs.select(
        explode(array("left", "right")).alias("node")
    ).distinct()
    texts = stage(
        lookup_join(
            texts.select("node", "row.doc_id", "row.text"),
            paired_nodes,
            "node",
            "node",
            "left_semi",
        )
    )
    # Salt both joins: either side can be a hot key that appears in many pairs.
    pairs = stage(
        salted_join(pairs, texts.toDF("left", "left_id", "left_text"), "left", "right")
    )
    pairs = salted_join(
        pairs, texts.toDF("right", "right_id", "right_text"), "right", "left"
    )

    def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(similarity.shingle_words)),
                strict=False,
            )
        ) or {tuple(words)}

    def compute_overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The join emits a text's pairs consecutively, so a cluster's central text is shingled only once.
        cached_shingles = lru_cache(maxsize=2)(extract_shingles)
        for batch in slice_text_batches(batches, "right_text"):
            shared, union = [], []
            text_columns = (
                batch[name].cast(pa.binary()).to_pylist()
                for name in ("left_text", "right_text")
            )
            for text_pair in zip(*text_columns, strict=True):
                left, right = map(cached_shingles, text_pair)
                shared.append(len(left & right))
                union.append(len(left) + len(right) - shared[-1])
            pair_ids = batch.drop_columns(["left_text", "right_text"])
            yield pair_ids.append_column("shared", pa.array(shared)).append_column(
                "union", pa.array(union)
            )

    schema = f"{pairs.drop('left_text', 'right_text').schema.toDDL()}, shared long, union long"
    return pairs.mapInArrow(compute_overlap, schema).filter(
        100 * col("shared") >= similarity.percent * col("union")
    )
