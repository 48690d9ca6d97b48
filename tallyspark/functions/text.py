"""Text cleaning expressions.

Catalogue text is trimmed the way Python's ``str.strip()`` trims: of every
white-space character, not only the ASCII space that SQL ``TRIM`` removes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts: tab, line feed, vertical tab,
# form feed, carriage return, the four information separators, space, next line,
# no-break space, ogham space mark, en quad through hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim leading and trailing white space of every kind; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_id(c: str | Column) -> Column:
    """A product code as stored: trimmed, case and inner spaces kept."""
    return strip_ws(c)


def clean_name(c: str | Column) -> Column:
    """A product name as stored: lower-cased (full Unicode mapping), then trimmed."""
    return strip_ws(F.lower(_col(c)))


def has_uppercase(c: str | Column) -> Column:
    """True when the text holds any character with the Unicode Uppercase property.

    After lower-casing only letters without a lower-case form remain, such as
    the double-struck capital C.
    """
    return _col(c).rlike(r"\p{IsUppercase}")


def is_missing(c: str | Column) -> Column:
    """NULL or the empty string (white space alone is not missing)."""
    col = _col(c)
    return col.isNull() | (col == F.lit(""))


def is_blank(c: str | Column) -> Column:
    """NULL, empty, or white space only."""
    col = _col(c)
    return col.isNull() | (strip_ws(col) == F.lit(""))


def upper_key(c: str | Column) -> Column:
    """An answer key or choice as compared when grading: trimmed and upper-cased."""
    return F.upper(strip_ws(c))
