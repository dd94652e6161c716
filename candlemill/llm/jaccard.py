"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prefix filtering: shingles are counted over the corpus. Two similar sets must share one of their
   rarest shingles (their *prefix*), so documents whose prefix shingles occur nowhere else are
   pruned. Identical sets are deduplicated into one *member*.
2. Candidate generation: members that share a prefix shingle and pass the size and bitmap signature
   filters form a candidate group (``family``). Links never cross groups.
3. Verification: each group is split into size bands, such that similar sets are at most one band
   apart, and then into tiles of bounded size. Within a tile, signature popcounts give an upper
   bound on each pair's overlap, and the remaining pairs are intersected exactly.
4. Clustering: each tile returns a spanning forest instead of all its pairs, and the forests are
   merged into connected components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    find_sorted,
    from_lists,
    enable_memory_reuse,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    to_lists,
)
from candlemill.llm.components import connected_components, union_components
from candlemill.llm.corpus import (
    with_doc_key,
    map_texts,
    select_keyed_documents,
    settle,
    sparse_join,
)
from candlemill.llm.counting import (
    count_keys,
    estimated_words,
    fingerprint_bits,
    fingerprints,
    lookup_counts,
)
from candlemill.llm.shingles import (
    max_symmetric_difference,
    bitmap_signatures,
    symmetric_difference_sizes,
    shingle_sets,
)
from candlemill.operators.skew import salted_join

# A tile compares two slices of a band. These roughly cap the members and shingles per slice.
SLICE_MEMBERS = 512
_SHINGLES_PER_MEMBER = 1024
# Members sharing a prefix shingle are filtered pairwise only up to this document frequency.
RARE_USES = 256
_SIGNATURE_WORDS = 16
_POSTINGS_PER_GROUP = 50_000
_PREFIX_SCHEMA = "doc_id long, size long, commonness double, prefix array<long>, prefix_uses array<long>"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Link and cluster documents whose shingle sets have Jaccard similarity >= ``threshold``.

    Sets come from ``shingles.shingle_sets``. The threshold is inclusive and treated as an exact
    decimal. A null or blank text has an empty set and no links.

    Args:
        count_links: Whether to return ``n_links``. Counting requires comparing all pairs within a
            group of near-duplicates. Otherwise, members that match the group's centre are not
            compared with each other, so a very large group takes linear time. Components are exact
            either way.

    Returns:
        One row per document, as identified by ``corpus.with_doc_key``: ``doc_id``, ``n_shingles``,
        ``component_id`` (the smallest id in its connected component) and ``n_links`` (the number of
        other documents similar to it). Documents without a key get nulls.
    """
    documents = with_doc_key(docs)
    sizes, linked = _link_documents(documents, shingle_words, threshold, count_links)
    has_key = F.col("doc_key").isNotNull()
    result = (
        documents.select("doc_key", "doc_id")
        .join(sizes, "doc_key", "left")
        .join(linked, "doc_key", "left")
        .select(
            "doc_id",
            F.coalesce("size", F.when(has_key, 0)).alias("n_shingles"),
            F.coalesce("component_id", "doc_key").alias("component_id"),
            F.coalesce("n_links", F.when(has_key, 0)).alias("n_links"),
        )
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Keep only the document with the smallest id in each ``jaccard_join`` component.

    Returns:
        ``doc_id``, ``text`` and the columns in ``keep``. All documents without words or without a
        key are retained. Repeated rows are deduplicated.
    """
    documents = with_doc_key(docs, keep)
    _, linked = _link_documents(documents, shingle_words, threshold, count_links=False)
    duplicates = linked.filter(F.col("component_id") != F.col("doc_key")).drop(
        "n_links"
    )
    rows = documents.select("doc_key", F.struct(*documents.columns[1:]).alias("row"))
    flagged = sparse_join(rows, settle(duplicates, "copies"), ["doc_key"], "left")
    return flagged.filter(F.col("component_id").isNull()).select("row.*")


def _link_documents(
    documents: DataFrame, width: int, threshold: float, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each set's ``size``, and each candidate's component and link count, by ``doc_key``."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word or more, and the threshold must be in (0, 1]."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_keyed_documents(documents)
    prefixes = settle(_compute_prefixes(texts, width, exact_threshold), "prefixes")
    candidates = sparse_join(texts, prefixes.filter(F.size("prefix") > 0), ["doc_id"])
    sets = settle(_with_shingle_sets(candidates, width), "sets")

    members = sets.groupBy("digest").agg(
        F.min("doc_id").alias("member"),
        F.count("*").alias("copies"),
        *(F.max(name).alias(name) for name in ("size", "commonness")),
    )
    members = settle(members, "members")
    member_sets = sets.withColumnRenamed("doc_id", "member")
    shingles = member_sets.select("member", "shingles")
    groups = _find_candidate_groups(members, member_sets, exact_threshold)
    centre_matches = _match_group_centres(
        members, shingles, groups.limit(0) if count_links else groups, exact_threshold
    )
    forests = settle(
        _compare_tiles(members, shingles, groups, centre_matches, exact_threshold),
        "forests",
    )

    roots = connected_components(forests.select("member", "root").union(centre_matches))
    link_counts = forests.groupBy("member").agg(F.sum("links").alias("links"))
    components = (
        members.join(roots.toDF("member", "root"), "member", "left")
        .join(link_counts, "member", "left")
        .select(
            "digest",
            F.coalesce("root", "member").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    key = F.col("doc_id").alias("doc_key")
    linked = salted_join(
        sets.select(key, "digest"), components, ["digest"], row_id="doc_key"
    )
    return prefixes.select(key, "size"), linked.drop("digest")


def _compute_prefixes(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each set's ``size`` and the ``prefix`` shingles that also occur in other documents.

    ``prefix_uses`` holds their document frequencies. ``commonness`` is the mean document frequency
    over the whole set, counting unshared shingles as 0.
    """
    expected_words = estimated_words(texts)
    bits = fingerprint_bits(expected_words)

    def build_entries(block: pa.RecordBatch) -> np.ndarray:
        shingles, sizes = shingle_sets(block["text"], width)
        # The first entry of each set carries its size and is always returned by the lookup.
        size_markers = np.zeros(len(shingles), np.int64)
        size_markers[lengths_to_offsets(sizes)[:-1][sizes > 0]] = sizes[sizes > 0]
        doc_ids = np.repeat(np.asarray(block["doc_id"]), sizes)
        return np.stack((fingerprints(shingles, bits), doc_ids, size_markers))

    def add_doc_freqs(entries: np.ndarray, counts: np.ndarray) -> np.ndarray:
        idx = find_sorted(counts[0], entries[0])
        doc_freqs = np.append(counts[1], 0)[idx]
        return np.vstack((entries[[1, 0, 2]], doc_freqs))[
            :, (doc_freqs > 0) | (entries[2] > 0)
        ]

    def select_prefixes(lookup_results: np.ndarray) -> pa.RecordBatch:
        doc_ids, keys, size_markers, doc_freqs = lookup_results
        starts, lengths = find_runs(doc_ids)
        sizes = list_sums(size_markers, lengths)
        n_shared = list_sums(doc_freqs > 0, lengths)
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        # Unshared shingles are the rarest, so they fill the prefix first.
        prefix_len = np.maximum(n_shared - min_overlap + 1, 0)
        idx = np.flatnonzero((doc_freqs > 0) & np.repeat(prefix_len > 0, lengths))
        idx = idx[np.lexsort((keys[idx], doc_freqs[idx], parent_indices(lengths)[idx]))]
        prefix_idx = idx[
            concat_ranges(
                lengths_to_offsets(n_shared * (prefix_len > 0))[:-1], prefix_len
            )
        ]
        return pa.record_batch(
            {
                "doc_id": doc_ids[starts],
                "size": sizes,
                "commonness": list_sums(doc_freqs, lengths) / sizes,
                "prefix": to_lists(keys[prefix_idx], prefix_len),
                "prefix_uses": to_lists(doc_freqs[prefix_idx], prefix_len),
            }
        )

    counts = count_keys(
        texts, lambda block: build_entries(block)[:2], bits, expected_words
    )
    return lookup_counts(
        counts, texts, build_entries, add_doc_freqs, select_prefixes, _PREFIX_SCHEMA
    )


def _with_shingle_sets(candidates: DataFrame, width: int) -> DataFrame:
    """Replace each text with its ``shingles``, their ``digest`` and their bitmap ``signature``."""

    def compute_set_columns(block: pa.RecordBatch) -> list:
        shingles, sizes = shingle_sets(block["text"], width)
        sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        return [
            to_lists(shingles.view(np.int64), sizes),
            [hashlib.sha256(shingle_set).digest() for shingle_set in sets],
            [
                bitmap.tobytes()
                for bitmap in bitmap_signatures(shingles, sizes, _SIGNATURE_WORDS)
            ],
        ]

    schema = "shingles array<long>, digest binary, signature binary"
    return map_texts(
        candidates, compute_set_columns, schema, candidates.drop("text").columns
    )


def _find_candidate_groups(
    members: DataFrame, member_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate group (``family``) of each ``member`` that may be similar to another."""
    signatures = member_sets.select(
        "member", "size", "signature", "prefix", "prefix_uses"
    )
    signatures = settle(signatures.join(members, "member", "left_semi"), "signatures")
    postings = signatures.select(
        "member", "size", "signature", F.inline(F.arrays_zip("prefix", "prefix_uses"))
    )
    n_postings = signatures.agg(F.sum(F.size("prefix"))).first()[0] or 0
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_groups = max(n_postings // _POSTINGS_PER_GROUP, 2 * n_partitions)

    def find_links(group: pa.Table) -> pa.Table:
        return _find_candidate_links(group, threshold)

    is_rare = F.col("prefix_uses") <= RARE_USES
    rare = postings.filter(is_rare).withColumn(
        "group", F.pmod("prefix", F.lit(n_groups))
    )
    rare_links = rare.groupBy("group").applyInArrow(
        find_links, "member long, root long"
    )
    common = postings.filter(~is_rare).select("prefix", "member")
    roots = common.groupBy("prefix").agg(F.min("member").alias("root"))
    common_links = salted_join(common, roots, ["prefix"], row_id="member").select(
        "member", "root"
    )

    components = connected_components(rare_links.union(common_links)).toDF(
        "member", "family"
    )
    return components.union(components.select("family", "family").distinct())


def _find_candidate_links(postings: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest of the pairs that pass the prefix, size and signature filters."""
    postings = postings.sort_by([("prefix", "ascending"), ("size", "ascending")])
    shingle = np.asarray(postings["prefix"])
    ids, first_idx, member = np.unique(
        postings["member"], return_index=True, return_inverse=True
    )
    sizes = np.asarray(postings["size"])[first_idx]
    signatures = np.frombuffer(
        b"".join(postings["signature"].take(first_idx).to_pylist()), np.uint64
    )
    signatures = signatures.reshape(-1, _SIGNATURE_WORDS)

    roots = np.arange(len(ids))
    idx = np.arange(len(member))
    step = 0
    while len(idx):
        step += 1
        idx = idx[idx + step < len(member)]
        left, right = member[idx], member[idx + step]
        max_diff = max_symmetric_difference(sizes[left], sizes[right], threshold)
        in_range = (shingle[idx] == shingle[idx + step]) & (
            sizes[right] - sizes[left] <= max_diff
        )
        idx = idx[in_range]
        is_new = in_range & (roots[left] != roots[right])
        left, right = left[is_new], right[is_new]
        is_candidate = (
            np.bitwise_count(signatures[left] ^ signatures[right]).sum(axis=1)
            <= max_diff[is_new]
        )
        roots = union_components(roots, left[is_candidate], right[is_candidate])
    return pa.table({"member": ids, "root": ids[roots]}).filter(ids != ids[roots])


def _match_group_centres(
    members: DataFrame, shingles: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """For groups larger than a slice, return each ``member`` similar to its group's ``centre``."""
    centrality = F.struct("commonness", "copies", "member")
    large_groups = (
        members.join(groups, "member")
        .groupBy("family")
        .agg(F.max(centrality)["member"].alias("centre"), F.count("*").alias("members"))
        .filter(F.col("members") > SLICE_MEMBERS)
    )
    large_groups = settle(large_groups, "large-families")
    if large_groups.isEmpty():
        return large_groups.select(F.col("centre").alias("member"), "centre")
    centres = settle(
        sparse_join(shingles.toDF("centre", "theirs"), large_groups, ["centre"]),
        "centres",
    )
    group_members = salted_join(
        groups, large_groups.select("family"), ["family"], row_id="member"
    )
    group_members = sparse_join(shingles, group_members, ["member"])

    overlap = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    sizes = F.size("shingles").cast("long") + F.size("theirs")
    similar = (
        overlap * (threshold.denominator + threshold.numerator)
        >= sizes * threshold.numerator
    )
    pairs = salted_join(group_members, centres, ["family"], row_id="member")
    return settle(pairs.filter(similar).select("member", "centre"), "anchored")


def _compare_tiles(
    members: DataFrame,
    shingles: DataFrame,
    groups: DataFrame,
    centre_matches: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return the ``root`` and number of ``links`` of each linked ``member``, per tile.

    A *cell* holds a group's members in one size band, plus replicas (``guest``) of those in the
    next band. Slices of members that match their centre (``anchored``) are numbered last. A tile
    pairs two of a cell's slices, at least one of which is not anchored.
    """
    # Bands are slightly wider than necessary, so rounding cannot put similar sets two bands apart.
    band = F.floor(F.log("size") / (math.log(1 / threshold) + 1e-6))
    banded = (
        members.select("member", "size", "copies")
        .join(groups, "member")
        .join(centre_matches, "member", "left")
        .withColumn("guest", F.explode(F.lit([False, True])))
        .withColumn("band", band - F.col("guest").cast("int"))
        .withColumn("anchored", F.col("centre").isNotNull())
    )
    banded = settle(banded.drop("centre"), "cells")

    def count_slices(condition: Column) -> Column:
        weight = F.when(
            condition, F.greatest(F.col("size") / _SHINGLES_PER_MEMBER, F.lit(1))
        )
        n_required = F.ceil(F.sum(F.ceil(weight)) / SLICE_MEMBERS)
        return F.least(n_required, F.count(weight))

    is_anchored = F.col("anchored")
    n_unanchored = F.col("loose")
    n_slices = F.col("loose") + F.col("firm")
    cells = (
        banded.groupBy("family", "band")
        .agg(
            count_slices(~is_anchored).alias("loose"),
            count_slices(is_anchored).alias("firm"),
            ((F.count("*") > 1) & ~F.every("guest")).alias("has_pairs"),
        )
        .filter(F.col("has_pairs") & (n_unanchored > 0))
    )
    member_hash = F.xxhash64("member")
    slice_id = F.when(
        is_anchored, n_unanchored + F.pmod(member_hash, "firm")
    ).otherwise(F.pmod(member_hash, n_unanchored))
    paired_slices = F.sequence(
        F.lit(0), F.when(is_anchored, n_unanchored).otherwise(n_slices) - 1
    )
    cell_members = salted_join(banded, cells, ["family", "band"], row_id="member")
    tile_members = (
        sparse_join(shingles, cell_members, ["member"])
        .select("*", slice_id.alias("slice"), F.explode(paired_slices).alias("partner"))
        .withColumns(
            {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
        )
        .drop("size", "loose", "firm", "has_pairs", "partner")
    )

    def compare(tile: pa.Table) -> pa.Table:
        enable_memory_reuse()
        return _compare_tile(tile, threshold)

    tiles = tile_members.groupBy("family", "band", "low", "high")
    return tiles.applyInArrow(compare, "member long, root long, links long")


def _compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    ids, copies, is_replica, slice_ids = (
        np.asarray(tile[name]) for name in ("member", "copies", "guest", "slice")
    )
    shingles, sizes = from_lists(tile["shingles"])
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left, right = np.ix_(slice_ids == low, slice_ids == high)

    min_diff = np.zeros((left.size, right.size), np.int32)
    signatures = bitmap_signatures(shingles, sizes, int(sizes.max()) // 64 + 1)
    chunk_size = max((1 << 20) // max(min_diff.size, 1), 1)
    for start in range(0, signatures.shape[1], chunk_size):
        chunk = signatures[:, start : start + chunk_size]
        min_diff += np.bitwise_count(chunk[left] ^ chunk[right]).sum(
            axis=2, dtype=np.int32
        )
    max_diff = max_symmetric_difference(sizes[left], sizes[right], threshold)
    is_candidate = np.maximum(min_diff, np.abs(sizes[left] - sizes[right])) <= max_diff
    # Two replicas are compared in their own cell, and pairs within a slice are counted only once.
    is_candidate &= ~(is_replica[left] & is_replica[right]) & (
        (left < right) | (low != high)
    )

    rows, columns = np.nonzero(is_candidate)
    left, right = left[rows, 0], right[0, columns]
    similar = (
        symmetric_difference_sizes(shingles, sizes, left, right)
        <= max_diff[is_candidate]
    )
    left, right = left[similar], right[similar]
    links = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = union_components(np.arange(len(ids)), left, right)
    linked = links > 0
    columns = [ids[linked], ids[roots[linked]], links[linked].astype(np.int64)]
    return pa.table(columns, ["member", "root", "links"])
