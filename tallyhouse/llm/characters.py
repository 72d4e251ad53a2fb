"""Code point arrays and lookup tables for vectorized Unicode character classification."""

import sys
import unicodedata
from functools import cache

import numpy as np


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def in_category(initials: str) -> np.ndarray:
    """Return a mask of all code points whose Unicode category starts with one of ``initials``."""
    return np.isin(_category_initials(), code_points(initials))


@cache
def _category_initials() -> np.ndarray:
    categories = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    return np.frombuffer(categories.encode(), np.uint8)[::2]
