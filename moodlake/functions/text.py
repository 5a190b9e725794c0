"""Text expressions: url hosts and phrase tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url: Column | str) -> Column:
    """Lower-cased host of a url: the text after the first '://' up to the next
    '/', ':', '?' or '#' (or the end).  NULL when the url is NULL or has no '://'."""
    url = _col(url)
    return F.when(F.instr(url, "://") > 0,
                  F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/:?#]*)", 1)))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    return F.coalesce(F.trim(_col(c), F.lit(" \t\n\r\f\u000b")) == "", F.lit(True))


def contains_lower(text: Column | str, lowered_phrase: Column | str) -> Column:
    """Whether the Unicode lower-cased text contains an already lower-cased phrase.

    NULL text never matches.
    """
    return F.coalesce(F.instr(F.lower(_col(text)), _col(lowered_phrase)) > 0, F.lit(False))


def normalized_title(c: Column | str) -> Column:
    """Title for story matching: outer spaces, tabs, CR and LF removed, lower-cased."""
    return F.lower(F.trim(_col(c), F.lit(" \t\r\n")))


def words(c: Column | str) -> Column:
    """Lower-cased words: the longest runs of letters, combining marks and decimal digits."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def word_pairs(c: Column | str) -> Column:
    """Every two neighbouring words of a text, joined by one space; none for NULL."""
    found = F.coalesce(words(c), F.array().cast("array<string>"))
    after = F.slice(found, F.lit(2), F.greatest(F.size(found) - 1, F.lit(0)))
    return F.zip_with(F.slice(found, F.lit(1), F.size(after)), after, lambda a, b: F.concat_ws(" ", a, b))
