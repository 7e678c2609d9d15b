"""Word shingle hashing for a single text."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_digest

SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def shingle_hashes(text: str | None, width: int) -> Iterator[np.ndarray]:
    """Yield the unsigned XXH64 of every ``width``-word shingle, in batches of big-endian integers.

    Words are split on ASCII whitespace, lowercased (ASCII only) and joined with single spaces.
    A text shorter than ``width`` words has one shingle; null or blank text has none. The hashes
    are bit-identical to Spark's ``xxhash64``.
    """
    words = (text or "").encode().lower().split()
    width = min(width, len(words)) or 1
    for start in range(0, len(words) - width + 1, _SHINGLE_BATCH_SIZE):
        batch = words[start : start + _SHINGLE_BATCH_SIZE + width - 1]
        shingles = map(b" ".join, zip(*(batch[shift:] for shift in range(width))))
        yield np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), ">u8")
