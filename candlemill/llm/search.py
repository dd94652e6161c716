"""Exact top-k maximum inner product search over integer vectors.

Items are scanned in descending norm order. Those with the largest norms seed each query's
threshold, its k-th best score so far, and the query skips items whose norm is too small to reach
it. The rest are rotated into their SVD basis so that the leading coordinates account for most of
the inner product. The partial sum over those coordinates, plus the Cauchy-Schwarz bound on the
remainder, prunes most pairs. The remaining candidates are scored with integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from candlemill.llm.corpus import settle, sparse_join
from candlemill.operators.skew import top_n_per_key

MAX_SCORE = 2**63 - 1
_LEADERS = 1024
_BANDS_PER_DOUBLING = 4
_HEAD_ENERGY = 0.85
_STEP = 256
_VALUES_PER_BATCH = 1 << 20
# Pad upper bounds by this fraction of the norm product, which far exceeds any rounding error.
_TOLERANCE = 1e-9


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x), or null if it does not fit a 64-bit integer."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_same_id: bool = True,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return up to ``k`` items with the largest inner product for each query.

    Both inputs have ``vec_id`` and an integer ``vector``. Rows with a null ID, vector or component
    are dropped. Rows that share an ID are deduplicated to the lexicographically smallest vector.
    Short and empty vectors are zero-padded, and scores that overflow 64 bits are clamped to
    ``MAX_SCORE`` or its negative. Tasks compare query blocks with item blocks, so neither input
    has to fit in memory.

    Args:
        exclude_same_id: Whether to exclude the item with the same ID as the query.
        block_values: Approximate number of vector components per block of either input.

    Returns:
        ``query_id``, ``rank`` (1-based; ties go to the smaller ID), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    items = settle(_filter_valid_vectors(items), "items")
    queries = settle(_filter_valid_vectors(queries), "queries")
    band = F.floor(F.log2(F.col("norm") + 1) * _BANDS_PER_DOUBLING).alias("band")
    # Safe to collect: 64-bit components yield fewer than 300 norm bands.
    bands = items.groupBy(band).agg(
        F.count("*").alias("rows"),
        F.max("norm").alias("longest"),
        F.max(F.size("vector")).alias("width"),
    )
    bands = sorted(bands.collect(), reverse=True)
    dim = max([1, *(row.width for row in bands)])
    block_rows = max(block_values // dim, 1)
    block_offsets = lengths_to_offsets(
        np.array([-(-row.rows // block_rows) for row in bands], np.int64)
    )
    max_norms = np.array([row.longest for row in bands])

    searcher = _BlockSearcher(*_compute_svd_basis(items, dim), k, exclude_same_id)
    top_by_norm = (
        items.select("vec_id", "norm").orderBy(F.desc("norm"), "vec_id").limit(_LEADERS)
    )
    seed_items = sparse_join(
        items, settle(top_by_norm.drop("norm"), "leaders"), ["vec_id"]
    ).toArrow()

    def add_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            thresholds = np.full(len(batch), -np.inf)
            searcher.scan(batch, thresholds, seed_items)
            norm_bounds = np.outer(np.asarray(batch["norm"]), max_norms) * (
                1 + _TOLERANCE
            )
            blocks_to_scan = block_offsets[
                (norm_bounds >= thresholds[:, None]).sum(axis=1)
            ]
            yield batch.append_column("floor", pa.array(thresholds)).append_column(
                "reach", pa.array(blocks_to_scan)
            )

    def search_block(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        candidates = searcher.scan(
            query_block, query_block["floor"].to_numpy().copy(), item_block
        )
        return pa.table(list(candidates), ["query_id", "vec_id", "score"])

    num_groups = max(-(-queries.count() // block_rows), 1)
    threshold_schema = (
        "vec_id long, vector array<long>, norm double, floor double, reach long"
    )
    query_blocks = (
        settle(queries.mapInArrow(add_thresholds, threshold_schema), "floors")
        .filter(F.col("reach") > 0)
        .withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(num_groups)))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
    )
    block_id = F.lit(0).cast("long")
    for row, start, end in zip(
        bands, block_offsets.tolist(), block_offsets[1:].tolist()
    ):
        block_in_band = F.pmod(F.xxhash64("vec_id"), F.lit(end - start))
        block_id = (block_id.when if start else F.when)(
            band == row.band, start + block_in_band
        )
    group_ids = F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1).cast("long")))
    item_blocks = items.withColumn("group", group_ids).withColumn("block", block_id)

    cogrouped = query_blocks.groupBy("group", "block").cogroup(
        item_blocks.groupBy("group", "block")
    )
    candidates = cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _BlockSearcher:
    """Finds the top-k items in an item block for each query in a query block.

    Attributes:
        basis: The items' right singular vectors as columns, by descending singular value.
        head: Number of leading rotated coordinates used in the partial sums.
    """

    basis: np.ndarray
    head: int
    k: int
    exclude_same_id: bool

    def scan(
        self, queries: pa.Table, thresholds: np.ndarray, items: pa.Table
    ) -> np.ndarray:
        """Return IDs and scores of the top-k pairs meeting ``thresholds``, which is updated in place."""
        items = items.sort_by([("norm", "descending")])
        query_ids, query_values, query_norms, query_reduced = self._prepared(queries)
        item_ids, item_values, item_norms, item_reduced = self._prepared(items)
        top_k = np.zeros((3, 0), np.int64)
        for start in range(0, len(items), _STEP):
            norm_bounds = query_norms * item_norms[start]
            cutoffs = np.where(
                thresholds > -MAX_SCORE, thresholds - norm_bounds * _TOLERANCE, -np.inf
            )
            active = np.flatnonzero(norm_bounds >= cutoffs)
            if not len(active):
                break
            upper_bounds = query_reduced[active] @ item_reduced[start : start + _STEP].T
            rows, columns = np.nonzero(upper_bounds >= cutoffs[active, None])
            query_idx = active[rows]
            item_idx = start + columns
            if self.exclude_same_id:
                ids_differ = query_ids[query_idx] != item_ids[item_idx]
                query_idx = query_idx[ids_differ]
                item_idx = item_idx[ids_differ]

            scores = np.empty(len(query_idx), np.int64)
            batch_size = max(_VALUES_PER_BATCH // len(self.basis), 1)
            for offset in range(0, len(query_idx), batch_size):
                batch = slice(offset, offset + batch_size)
                pairs = query_values[query_idx[batch]], item_values[item_idx[batch]]
                scores[batch] = np.einsum("ij,ij->i", *pairs)
            for pair in np.flatnonzero(
                query_norms[query_idx] * item_norms[item_idx] > MAX_SCORE / 2
            ):
                exact_score = (
                    query_values[query_idx[pair]].astype(object)
                    @ item_values[item_idx[pair]]
                )
                scores[pair] = max(min(exact_score, MAX_SCORE), -MAX_SCORE)
            candidates = np.stack((query_idx, item_ids[item_idx], scores))[
                :, scores >= thresholds[query_idx]
            ]
            top_k = self._merged(top_k, candidates, thresholds)
        top_k[0] = query_ids[top_k[0]]
        return top_k

    def _prepared(self, table: pa.Table) -> tuple[np.ndarray, ...]:
        """Return IDs, components, norms and reduced vectors.

        A reduced vector holds the leading rotated coordinates followed by the residual norm. The
        inner product of two of them is the partial sum plus the upper bound on the remainder.
        """
        values = _to_matrix(table["vector"], len(self.basis))
        rotated = values @ self.basis
        residual_norms = np.linalg.norm(rotated[:, self.head :], axis=1)
        reduced = np.column_stack((rotated[:, : self.head], residual_norms))
        return np.asarray(table["vec_id"]), values, np.asarray(table["norm"]), reduced

    def _merged(
        self, top_k: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        affected = np.isin(top_k[0], candidates[0])
        pairs = np.concatenate((top_k[:, affected], candidates), axis=1)
        pairs = pairs[:, np.lexsort((pairs[1], -pairs[2], pairs[0]))]
        rank = concat_ranges(1, find_runs(pairs[0])[1])
        thresholds[pairs[0, rank == self.k]] = pairs[2, rank == self.k]
        return np.concatenate((top_k[:, ~affected], pairs[:, rank <= self.k]), axis=1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Add the L2 norm (null if any component is), drop rows with nulls and deduplicate by ID."""
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return top_n_per_key(
        df.withColumn("norm", F.sqrt(squared_norm)).dropna(), ["vec_id"], ["vector"]
    )


def _compute_svd_basis(items: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the items' singular vectors and the number needed to capture most of the energy."""

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            values = _to_matrix(batch["vector"], dim).astype(np.float64)
            total += values.T @ values
        yield pa.record_batch([np.arange(total.size), total.ravel()], ["cell", "value"])

    partial_sums = items.select("vector").mapInArrow(
        compute_gram_matrix, "cell long, value double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[np.asarray(cells["cell"])] = np.asarray(cells["value"])
    basis, energy, _ = np.linalg.svd(gram.reshape(dim, dim))
    return (
        basis,
        int(np.searchsorted(np.cumsum(energy), _HEAD_ENERGY * energy.sum())) + 1,
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to rows of size ``dim``; extra components would multiply zeros."""
    values, lengths = from_lists(vectors)
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = values[concat_ranges(0, lengths) < dim]
    return matrix
