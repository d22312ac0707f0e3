"""Parsing and normalising the scrape's text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII space and controls, file separators, NEL,
# no-break space, the U+2000 block, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
                      + "".join(chr(c) for c in range(0x2000, 0x200B))
                      + "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space (plain ``trim`` only
    removes spaces); a set-of-characters trim, no regular expression."""
    return F.trim(_col(c), F.lit(UNICODE_WHITESPACE))


def clean_category(c, missing: str = "Unknown") -> Column:
    """Stripped category text; a missing value becomes ``missing`` so keys stay non-null."""
    return F.coalesce(strip_unicode(c), F.lit(missing))


def parse_price(c) -> Column:
    """Money text to a number: every character except digits and '.' is removed,
    then the rest is read as a double; empty or malformed text gives null.

    A leading minus is dropped with the other symbols, as the scrape's own
    parser does, so ``-$40.00`` reads as 40.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9.]", "")
    return F.when(digits.rlike(r"^[0-9]*\.?[0-9]*$") & digits.rlike("[0-9]"),
                  digits.try_cast("double"))


def parse_iso_date(c) -> Column:
    """A real calendar date written ``yyyy-mm-dd`` (a time of day after it is
    ignored, surrounding white space trimmed); anything else gives null.
    Impossible days such as 2019-02-29 give null."""
    s = strip_unicode(c)
    head = F.substring(s, 1, 10)
    tail_ok = (F.length(s) == 10) | F.substring(s, 11, 1).isin("T", " ")
    shaped = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & tail_ok
    return F.when(shaped, F.try_to_date(head, "yyyy-MM-dd"))


def tf_to_bool(c) -> Column:
    """``t`` → true, ``f`` → false, anything else null."""
    c = _col(c)
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


# Property-type groups: the first lower-case substring found wins.
PROPERTY_TYPE_GROUPS = [
    ("entire", "Entire place"),
    ("private room", "Private room"),
    ("shared room", "Shared room"),
    ("hotel", "Hotel room"),
]


def property_type_group(c) -> Column:
    """Coarse property group; anything unmatched (or null) is ``Other``."""
    low = F.lower(_col(c))
    expr = None
    for needle, label in PROPERTY_TYPE_GROUPS:
        cond = F.coalesce(low.contains(needle), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("Other"))


# Amenity flags: regular expressions searched in the lower-cased amenity text.
# They over-match on purpose ("washer" also hits "dishwasher", "pool" also
# hits "pool table"), as the established feature definitions do.
AMENITY_PATTERNS = [
    ("has_wifi", "wifi"),
    ("has_kitchen", "kitchen"),
    ("has_parking", "free parking"),
    ("has_washer", "washer"),
    ("has_aircon", "air conditioning"),
    ("has_workspace", "dedicated workspace"),
    ("has_elevator", "elevator"),
    ("has_pool_or_hottub", "pool|hot tub"),
]


def amenity_flag(c, pattern: str) -> Column:
    """1 when the lower-cased text matches ``pattern``, else 0 (null gives 0)."""
    return F.coalesce(F.lower(_col(c)).rlike(pattern), F.lit(False)).cast("int")


def first_number(c) -> Column:
    """The first decimal number in a text such as ``1.5 shared baths``."""
    return F.regexp_extract(_col(c), r"(\d+(?:\.\d+)?)", 1).try_cast("double")


def host_segment(n) -> Column:
    """Host segment from the number of listings the host holds."""
    n = _col(n)
    return (F.when(n == 1, F.lit("Single listing"))
            .when(n <= 5, F.lit("Small operator (2-5)"))
            .otherwise(F.lit("Professional operator (6+)")))
