"""Exact Hamming-distance self-join of 64-bit fingerprints using a Gray-ordered tree index.

Fingerprints that are adjacent in Gray order share many bits. Each tree node stores masks of the
bits that are 1, and the bits that are 0, in every fingerprint below it. These masks give a lower
bound on the distance between two nodes, and a pair of subtrees is pruned once that bound exceeds
the maximum distance. See Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce" (EDBT 2015).

If the bits are split into k + r blocks, fingerprints within distance k match on at least r blocks.
Each fingerprint is therefore indexed once per combination of r blocks, with those blocks moved to
the front, and only nodes that share this prefix (a *bucket*) are compared. A larger r creates more
index entries but much smaller buckets, so r grows with the number of fingerprints. It does not
affect the connected components.

The sorted entries are split into fixed-size pages regardless of bucket, so a skewed bucket is
spread across many tasks. Spark traverses the tree from the root down to page pairs, and NumPy
continues from there down to individual fingerprints.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from orderlens.operators.ranking import with_global_row_number
from orderlens.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_BUCKET_BITS = 40
_MAX_LEADING_BLOCKS = 4
_UPPER_FAN_OUT = 64
_NODE_COLUMNS = ("node", "first", "last", "ones", "zeros")
_PAIR_BATCH_SIZE = 2**16

# Sorting and storing an entry takes about as long as searching a bucket of this size for it.
_NEIGHBOURS_PER_ENTRY = 1500


def with_gray_rank(df: DataFrame, code: Column) -> DataFrame:
    """Add a ``rank`` column with the position of a 64-bit code in the reflected Gray sequence."""
    ranked = df.withColumn("rank", code)
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return ranked


def choose_leading_blocks(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of leading blocks that minimizes cost, assuming uniform fingerprints."""

    def cost_per_fingerprint(n_leading: int) -> float:
        n_blocks = max_distance + n_leading
        bucket_size = n_fingerprints / 2 ** min(
            _FINGERPRINT_BITS * n_leading / n_blocks, _BUCKET_BITS
        )
        return math.comb(n_blocks, n_leading) * (_NEIGHBOURS_PER_ENTRY + bucket_size)

    max_leading = min(_MAX_LEADING_BLOCKS, _FINGERPRINT_BITS - max_distance)
    return min(range(1, max_leading + 1), key=cost_per_fingerprint)


def _block_permutations(widths: list[int], leading_blocks: int) -> Iterator[Column]:
    """Yield the ``choice`` id, prefix ``width`` and block ``shifts`` of each leading-block set."""
    blocks = range(len(widths))
    for choice, leading in enumerate(combinations(blocks, leading_blocks)):
        order = [*leading, *(block for block in blocks if block not in leading)]
        ends = dict(zip(order, accumulate(widths[block] for block in order)))
        yield struct(
            lit(choice).cast("long").alias("choice"),
            lit(min(ends[leading[-1]], _BUCKET_BITS)).alias("width"),
            lit([_FINGERPRINT_BITS - ends[block] for block in blocks]).alias("shifts"),
        )


def _build_index_entries(
    fingerprints: DataFrame, max_distance: int, leading_blocks: int
) -> DataFrame:
    n_blocks = max_distance + leading_blocks
    starts = [_FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    widths = [end - start for start, end in zip(starts, starts[1:])]
    permuted_expr = " | ".join(
        f"shiftleft(shiftleft(fingerprint, {start}) >>> {_FINGERPRINT_BITS - width}, shifts[{block}])"
        for block, (start, width) in enumerate(zip(starts, widths))
    )
    permutations = inline(array(*_block_permutations(widths, leading_blocks)))
    ranked = with_gray_rank(
        fingerprints.select("fingerprint", permutations), expr(permuted_expr)
    )
    bucket = expr(
        f"shiftleft(choice, {_BUCKET_BITS}) | (rank >>> ({_FINGERPRINT_BITS} - width))"
    )
    return ranked.select(bucket.alias("bucket"), "rank", "fingerprint")


def _build_pages(entries: DataFrame, page_size: int) -> DataFrame:
    numbered = with_global_row_number(entries, ["bucket", "rank"], "number")
    pages = numbered.groupBy(expr(f"(number - 1) div {page_size} AS node")).agg(
        F.min("bucket").alias("first"),
        F.max("bucket").alias("last"),
        bit_and("fingerprint").alias("ones"),
        bitwise_not(bit_or("fingerprint")).alias("zeros"),
        sort_array(collect_list(struct("number", "bucket", "fingerprint"))).alias(
            "entries"
        ),
    )
    content_expr = "struct(entries.bucket AS bucket, entries.fingerprint AS fingerprint) AS content"
    return pages.selectExpr(*_NODE_COLUMNS, content_expr)


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    children = nodes.select(expr(f"node div {_UPPER_FAN_OUT}"), struct(*_NODE_COLUMNS))
    return (
        children.toDF("node", "child")
        .groupBy("node")
        .agg(
            F.min("child.first").alias("first"),
            F.max("child.last").alias("last"),
            bit_and("child.ones").alias("ones"),
            bit_and("child.zeros").alias("zeros"),
            collect_list("child").alias("content"),
        )
    )


def _join_node_contents(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each pair of node ids ``a`` and ``b`` to their contents, as ``in_a`` and ``in_b``."""
    for side in "ab":
        pairs = pairs.join(
            nodes.select("node", "content").toDF(side, f"in_{side}"), side
        )
    return pairs


def find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the page pairs (``a <= b``) that remain after pruning the upper tree levels."""
    levels, n_nodes = [pages], pages.count()
    while n_nodes > 1:
        levels.append(_build_parent_nodes(levels[-1]))
        n_nodes = -(-n_nodes // _UPPER_FAN_OUT)

    pairs = levels[-1].select("node", "node").toDF("a", "b")
    for nodes in reversed(levels[1:]):
        pairs = (
            _join_node_contents(pairs, nodes)
            .select(explode("in_a").alias("a"), "in_b")
            .select("a", explode("in_b").alias("b"))
            .filter("a.node <= b.node AND a.last >= b.first")
            .filter(
                f"bit_count((a.ones & b.zeros) | (a.zeros & b.ones)) <= {max_distance}"
            )
            .select(col("a.node").alias("a"), col("b.node").alias("b"))
        )
    return pairs


class _TreeLevel(NamedTuple):
    """The nodes at one depth of a page's binary tree."""

    first: np.ndarray
    last: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray


def _build_page_tree(page: pa.StructScalar, height: int) -> list[_TreeLevel]:
    buckets = page["bucket"].values.to_numpy()
    fingerprints = page["fingerprint"].values.to_numpy().view(np.uint64)
    levels = [_TreeLevel(buckets, buckets, fingerprints, ~fingerprints)]
    reducers = (np.minimum, np.maximum, np.bitwise_and, np.bitwise_and)
    for _ in range(height):
        starts = np.arange(0, len(levels[-1].first), 2)
        levels.append(
            _TreeLevel(
                *(op.reduceat(field, starts) for op, field in zip(reducers, levels[-1]))
            )
        )
    return levels


def _find_close_entries(
    left: list[_TreeLevel], right: list[_TreeLevel], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search two pages depth first, yielding bounded batches of indices of close fingerprints."""
    root = np.zeros(1, np.int64)
    stack = [(len(left) - 1, root, root)]
    while stack:
        height, a, b = stack.pop()
        if height == 0:
            yield a, b
            continue
        level_a = left[height - 1]
        level_b = right[height - 1]
        a = (2 * a[:, None] + (0, 0, 1, 1)).ravel()
        b = (2 * b[:, None] + (0, 1, 0, 1)).ravel()
        is_valid = (a < len(level_a.first)) & (b < len(level_b.first))
        if left is right:
            is_valid &= a <= b
        a, b = a[is_valid], b[is_valid]
        min_distance = np.bitwise_count(
            level_a.ones[a] & level_b.zeros[b] | level_a.zeros[a] & level_b.ones[b]
        )
        candidates = np.flatnonzero(
            (min_distance <= max_distance) & (level_a.last[a] >= level_b.first[b])
        )
        for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
            batch = candidates[start : start + _PAIR_BATCH_SIZE]
            stack.append((height - 1, a[batch], b[batch]))


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each ``a``, ``b`` pair in place; ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (compressed := roots[roots])).any():
            roots[:] = compressed


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int, height: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_same_page, page_a, page_b in zip(*batch.columns):
            left = _build_page_tree(page_a, height)
            right = left if is_same_page.as_py() else _build_page_tree(page_b, height)
            fingerprints = np.concatenate((left[0].ones, right[0].ones)).view(np.int64)
            vertices, vertex_ids = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(vertices))
            for a, b in _find_close_entries(left, right, max_distance):
                _union_sets(roots, vertex_ids[a], vertex_ids[len(left[0].ones) + b])
            is_non_root = vertices != vertices[roots]
            yield pa.record_batch(
                {"a": vertices[is_non_root], "b": vertices[roots[is_non_root]]}
            )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    page_size: int = 2048,
    leading_blocks: int | None = None,
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect fingerprints within ``max_distance`` bits.

    ``fingerprints`` must have distinct values in its ``fingerprint`` column. Each page pair emits
    a spanning forest of its matches, which preserves the connected components without emitting
    every pair in a dense cluster.

    ``page_size`` and ``leading_blocks`` only affect performance. If ``leading_blocks`` is omitted,
    it is chosen by counting the fingerprints, so the input should be materialized.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS or page_size < 2:
        raise ValueError("max_distance must be from 0 to 63, and page_size at least 2")
    if leading_blocks is None:
        leading_blocks = choose_leading_blocks(fingerprints.count(), max_distance)
    if (
        not 1
        <= leading_blocks
        <= min(_MAX_LEADING_BLOCKS, _FINGERPRINT_BITS - max_distance)
    ):
        raise ValueError(
            f"{leading_blocks} blocks cannot lead at a distance of {max_distance}"
        )
    pages = materialize(
        _build_pages(
            _build_index_entries(fingerprints, max_distance, leading_blocks), page_size
        )
    )
    pairs = _join_node_contents(find_candidate_page_pairs(pages, max_distance), pages)
    find_edges = partial(
        _find_spanning_edges,
        max_distance=max_distance,
        height=(page_size - 1).bit_length(),
    )
    return pairs.selectExpr("a = b", "in_a", "in_b").mapInArrow(
        find_edges, "a long, b long"
    )
