"""Line-level text expressions for catalog dumps.

Dump lines are stripped of white space at both ends (the set Python's
``str.isspace`` accepts, so tabs and a final CR go too) and then matched by
case-sensitive prefixes. Field values are cut out with anchored patterns; the
``(?U)`` flag makes Java's ``\\s``/``\\S``/``\\d`` Unicode-aware, matching how the
dumps are conventionally parsed with Python regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (all lie below U+3001).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Record marker and field prefixes, case-sensitive, tested on stripped lines.
ID_PREFIX = "Id:"
ASIN_PREFIX = "ASIN:"
TITLE_PREFIX = "title:"
GROUP_PREFIX = "group:"
SIMILAR_PREFIX = "similar:"
TOTAL_PREFIX = "Total items:"

# White space as Python's \s sees it: Unicode White_Space plus U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
_NON_WS = r"[^\s\x{1C}-\x{1F}]"

# A raw (unstripped) line that opens a record.
ID_LINE_PATTERN = r"(?U)^" + _WS + r"*Id:"
# A raw line carrying a record marker or one of the fields the jobs use.
FIELD_LINE_PATTERN = r"(?U)^" + _WS + r"*(?:Id:|ASIN:|title:|group:|similar:)"
# ASIN: <key> -> the first token after the prefix.
ASIN_PATTERN = r"(?U)^ASIN:" + _WS + r"*(" + _NON_WS + r"+)"
# title: <text> / group: <text> -> the rest of the line, possibly empty.
TITLE_PATTERN = r"(?sU)^title:" + _WS + r"*(.*)"
GROUP_PATTERN = r"(?sU)^group:" + _WS + r"*(.*)"
# similar: <n> <key> ... -> group 1 the declared count, group 2 the key list.
SIMILAR_PATTERN = r"(?sU)^similar:" + _WS + r"*(\d+)" + _WS + r"+(.*)"
# A white-space-separated token.
TOKEN_PATTERN = r"(?U)" + _NON_WS + r"+"
# <date>  customer: <id>  rating: <1-5> -> group 1 the customer, group 2 the rating; more text may follow.
REVIEW_PATTERN = (
    r"(?sU)^\d+-\d+-\d+" + _WS + r"+customer:" + _WS + r"+(" + _NON_WS + r"+)" + _WS + r"+rating:" + _WS + r"+([1-5])(?:" + _WS + r".*)?$"
)
# A raw line that may be a review or opens a record.
REVIEW_LINE_PATTERN = r"(?U)^" + _WS + r"*(?:Id:|\d+-\d+-\d+" + _WS + r"+customer:)"
# Total items: <n>
TOTAL_PATTERN = r"(?U)^Total items:" + _WS + r"*(\d+)"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space, including a final CR."""
    return F.btrim(col, F.lit(WHITESPACE))


def tokens(col: Column) -> Column:
    """Split text into its white-space-separated tokens (empty array for none)."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def asin_value(s: Column) -> Column:
    """Key on an ``ASIN:`` line, null when the line has no key or is no ASIN line."""
    return F.when(
        s.startswith(ASIN_PREFIX), F.nullif(F.regexp_extract(s, ASIN_PATTERN, 1), F.lit(""))
    )


def title_value(s: Column) -> Column:
    return F.when(s.startswith(TITLE_PREFIX), F.regexp_extract(s, TITLE_PATTERN, 1))


def group_value(s: Column) -> Column:
    return F.when(s.startswith(GROUP_PREFIX), F.regexp_extract(s, GROUP_PATTERN, 1))


def similar_matches(s: Column) -> Column:
    return s.startswith(SIMILAR_PREFIX) & s.rlike(SIMILAR_PATTERN)


def similar_declared(s: Column) -> Column:
    return F.regexp_extract(s, SIMILAR_PATTERN, 1).try_cast("int")


def similar_rest(s: Column) -> Column:
    return F.regexp_extract(s, SIMILAR_PATTERN, 2)


def total_items(s: Column) -> Column:
    return F.when(s.rlike(TOTAL_PATTERN), F.regexp_extract(s, TOTAL_PATTERN, 1).try_cast("long"))


def na_fill(col: Column, token: str = "N/A") -> Column:
    """Replace a null or empty string by ``token``."""
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(token))
