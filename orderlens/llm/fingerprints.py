"""FracMinHash fingerprints, which keep every shingle hash below a fixed fraction of the hash range.

All texts use the same sampling threshold, so sketches grow with text length and merge by union.
Unlike fixed-size sketches, they can estimate the containment of a short text in a very long one.
See Irber et al., "Lightweight compositional analysis of metagenomes with FracMinHash" (2022).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from orderlens.llm.columns import let, make_text_udf, with_struct_fields
from orderlens.llm.shingles import shingle_hashes

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class ScaledSketch:
    """Builds and compares sketches that sample a text's distinct shingles at rate ``1 / scale``.

    A sketch is a sorted array of 63-bit hashes. A text too short to have a hash under the
    threshold keeps its minimum hash instead, to avoid false matches between unrelated short texts.
    Only null texts and texts without words produce an empty sketch.
    """

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.scale < 1 or self.shingle_words < 1:
            raise ValueError("scale and shingle_words must be at least 1")

    @property
    def threshold(self) -> int:
        """The maximum hash value included in the sample."""
        return _MAX_HASH // self.scale

    def of(self, text: Column) -> Column:
        """Compute the sketch of the full text."""
        threshold = self.threshold
        width = self.shingle_words

        def sample_hashes(hashes: np.ndarray) -> np.ndarray:
            return hashes[hashes <= max(threshold, hashes.min())]

        def compute_sketch(value: str | None) -> np.ndarray:
            blocks = [
                sample_hashes(hashes >> np.uint64(1))
                for hashes in shingle_hashes(value, width)
            ]
            return np.unique(
                sample_hashes(np.concatenate(blocks)) if blocks else []
            ).astype(np.int64)

        return make_text_udf(compute_sketch, "array<bigint>")(text)

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches by union, downsampling any that were built with a smaller ``scale``."""
        hashes = sort_array(array_distinct(concat(*sketches)))
        return F.filter(
            hashes, lambda value, index: (value <= self.threshold) | (index == 0)
        )

    def _sample(self, sketch: Column) -> Column:
        return F.filter(sketch, lambda value: value <= self.threshold)

    def shingle_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        return size(self._sample(sketch)).cast("long") * self.scale

    def containment(self, query: Column, target: Column) -> Column:
        """Estimate the fraction of ``query`` shingles found in ``target``, which can be any size.

        Returns null if no shingle of ``query`` was sampled.
        """
        return let(
            self._sample(query),
            lambda sample: try_divide(
                size(array_intersect(target, sample)), size(sample)
            ),
        )

    @staticmethod
    def resemblance(left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets, returning 1 if both are empty."""
        overlap = size(array_intersect(left, right))
        return coalesce(
            try_divide(overlap, size(left) + size(right) - overlap), lit(1.0)
        )

    @staticmethod
    def as_text(sketch: Column) -> Column:
        """Encode a sketch as a string with 16 lowercase hex digits per hash."""
        hex_hashes = transform(sketch, lambda value: lpad(F.hex(value), 16, "0"))
        return lower(array_join(hex_hashes, ""))


def fingerprint_documents(
    docs: DataFrame,
    sketcher: ScaledSketch = ScaledSketch(),
    text_col: str = "text",
    output_col: str = "sketch",
) -> DataFrame:
    """Add the sketch of ``text_col`` as ``output_col``, replacing any column with that name.

    Each row's full text is sketched independently, without a shuffle, so duplicate rows are kept
    and empty input returns no rows. Null and empty texts get an empty sketch.
    """
    return with_struct_fields(
        docs, struct(sketcher.of(col(text_col)).alias(output_col))
    )
