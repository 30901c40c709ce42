"""Column functions over hashtags and typed search tags."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.functions._cols import as_col

# A search tag that may name a folder: Unicode letters, decimal digits and
# underscores only. A '#', white space, '/', a combining mark or an empty tag fails.
VALID_TAG_PATTERN = r"\A[\p{L}\p{Nd}_]+\z"

# White space of any script that makes a landed line blank.
BLANK_LINE_PATTERN = r"(?U)\A\s*\z"


def is_valid_tag(tag) -> Column:
    """True when the typed tag is safe to use in a path; NULL tags are not valid."""
    return F.coalesce(as_col(tag).rlike(VALID_TAG_PATTERN), F.lit(False))


def is_valid_tag_text(tag: str) -> bool:
    """The check of :func:`is_valid_tag` for one tag in Python."""
    return bool(tag) and all(c == "_" or unicodedata.category(c) in ("Lu", "Ll", "Lt", "Lm", "Lo", "Nd") for c in tag)


def has_hashtag(hashtags, tag) -> Column:
    """True when one array element equals ``tag`` after lower-casing both.

    Only whole elements count and nothing else is normalized. A NULL or empty
    array, or NULL elements, never match.
    """
    t = F.lower(as_col(tag) if not isinstance(tag, str) else F.lit(tag))
    return F.coalesce(F.exists(as_col(hashtags), lambda h: F.lower(h) == t), F.lit(False))


def lower_tag_set(hashtags) -> Column:
    """Distinct lower-cased elements of a hashtag array, NULL and empty elements removed."""
    lowered = F.transform(as_col(hashtags), lambda h: F.lower(h))
    return F.array_distinct(F.filter(lowered, lambda h: h.isNotNull() & (h != F.lit(""))))


def lower_tags_no_nulls(hashtags) -> Column:
    """Distinct lower-cased elements of a hashtag array with NULL elements removed."""
    lowered = F.transform(as_col(hashtags), lambda h: F.lower(h))
    return F.array_distinct(F.filter(lowered, lambda h: h.isNotNull()))


def normalize_search_tag(tag) -> Column:
    """Outer white space removed, then one leading '#', then lower-cased."""
    stripped = F.regexp_replace(as_col(tag), r"(?U)\A\s+|\s+\z", "")
    return F.lower(F.regexp_replace(stripped, r"^#", ""))


def is_blank(line) -> Column:
    """True for an empty line or one of white space only."""
    return as_col(line).rlike(BLANK_LINE_PATTERN)
