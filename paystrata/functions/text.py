"""String cleaning and normalization expressions."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    nullif,
    regexp_replace,
    sort_array,
    split,
    translate,
    trim,
)

# Maps accented lowercase Latin letters to their base letters.
_UNACCENTED = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
} | {"ø": "o", "đ": "d", "ł": "l"}


def as_written(text: Column | str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return nullif(text, lit(""))


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only); return null if the result is empty."""
    return as_written(trim(text))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, strip accents and punctuation, and sort its words; null if no letters."""
    folded = translate(lower(name), "".join(_UNACCENTED), "".join(_UNACCENTED.values()))
    words = split(regexp_replace(folded, r"\p{M}", ""), r"\P{L}+")
    return trimmed(array_join(sort_array(words), " "))
