"""Character classification for Unicode code points."""

import sys
import unicodedata
from functools import cache

import numpy as np

LOWER, UPPER, MARK, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(7)
N_CLASSES = 7

# Keyed by Unicode category or its first letter. Caseless letters are treated as lowercase.
CLASS_OF_CATEGORY = {
    "Lu": UPPER,
    "L": LOWER,
    "M": MARK,
    "N": DIGIT,
    "Z": SPACE,
    "P": PUNCTUATION,
}
# Unicode classifies these as punctuation, but they are rare in prose, so treat them as symbols.
SYMBOL_LIKE = "#%&*/@\\_{}"


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table of character classes, indexed by code point."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(
        (
            CLASS_OF_CATEGORY.get(c, CLASS_OF_CATEGORY.get(c[0], SYMBOL))
            for c in categories
        ),
        np.uint8,
    )
    classes[to_code_points("\t\n\v\f\r")] = SPACE
    classes[to_code_points(SYMBOL_LIKE)] = SYMBOL
    return classes


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
