"""String expressions for trimming whitespace and extracting URL segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, get, lit, split, substring_index

# Characters with the Unicode White_Space property; Spark's trim() removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Zero-based index of the category among the '/'-separated segments of a product image URL.
_CATEGORY_PIECE = 5


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or only whitespace; null for null input."""
    return strip(text) == ""


def url_piece(url: Column | str, index: int) -> Column:
    """Return the '/'-separated segment at zero-based `index`; null if it is out of range."""
    return get(split(url, "/", index + 2), index)


def last_url_piece(url: Column | str) -> Column:
    """Return the segment after the last '/', or the whole string if it has no '/'."""
    return substring_index(url, "/", -1)


def file_stem(path: Column | str) -> Column:
    """A file's name up to its first dot: `users` for `raw/users.json`."""
    return substring_index(last_url_piece(path), ".", 1)


def thumbnail_category(thumbnail: Column | str) -> Column:
    """Extract the category from a product image URL; null if the URL has too few segments."""
    return strip(url_piece(thumbnail, _CATEGORY_PIECE))
