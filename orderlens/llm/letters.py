"""Convert text to code point arrays for character-level models."""

import unicodedata
from functools import cache

import numpy as np

SPACE = ord(" ")

# Unicode has letters only in its first four planes.
_TABLE_SIZE = 0x40000


@cache
def folding_table() -> np.ndarray:
    """Build a table mapping letters and combining marks to lowercase, and the rest to ``SPACE``."""
    characters = map(chr, range(_TABLE_SIZE))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return code_points("".join(folded))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text`` as an array."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def fold_code_points(points: np.ndarray, fold_table: np.ndarray) -> np.ndarray:
    """Map code points through the ``folding_table``, preserving character positions."""
    return fold_table.take(points, mode="clip")
