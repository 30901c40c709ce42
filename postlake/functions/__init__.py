"""Scalar Column functions: pure, JVM-side expressions with no Python UDFs."""

from postlake.functions.dates import (
    calendar_day,
    date_parts,
    day_window,
    local_hour,
    post_day,
    post_instant,
    run_stamp,
)
from postlake.functions.labels import narrow_count, normalize_source, retweet_class, source_family
from postlake.functions.tags import (
    has_hashtag,
    is_blank,
    is_valid_tag,
    lower_tag_set,
    lower_tags_no_nulls,
    normalize_search_tag,
)

__all__ = [
    "calendar_day",
    "date_parts",
    "day_window",
    "has_hashtag",
    "is_blank",
    "is_valid_tag",
    "local_hour",
    "lower_tag_set",
    "lower_tags_no_nulls",
    "narrow_count",
    "normalize_search_tag",
    "normalize_source",
    "post_day",
    "post_instant",
    "retweet_class",
    "run_stamp",
    "source_family",
]
