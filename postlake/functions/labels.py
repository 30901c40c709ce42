"""Column functions over client labels and engagement counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.functions._cols import as_col

# Client families: an upper-cased label that starts with one of these prefixes
# belongs to that family. The prefixes do not overlap, so their order is free.
SOURCE_FAMILY_PREFIXES = ("TWITTER", "TWEETDECK", "FS POSTER")

RETWEET = "RETWEET"
NORMAL = "NORMAL"


def normalize_source(label) -> Column:
    """Full Unicode upper-casing of the client label, without trimming."""
    return F.upper(as_col(label))


def source_family(upper_label) -> Column:
    """Family of an upper-cased label: its known prefix, else the label itself.

    There is no word boundary, so ``TWITTERKIT RELAY`` is ``TWITTER``. NULL stays NULL.
    """
    c = as_col(upper_label)
    out = None
    for prefix in SOURCE_FAMILY_PREFIXES:
        test = c.startswith(prefix)
        out = F.when(test, F.lit(prefix)) if out is None else out.when(test, F.lit(prefix))
    return out.otherwise(c)


def retweet_class(retweet_count) -> Column:
    """``RETWEET`` when the post was retweeted at least once, else ``NORMAL`` (NULL too)."""
    return F.when(as_col(retweet_count) > 0, F.lit(RETWEET)).otherwise(F.lit(NORMAL))


def narrow_count(count) -> Column:
    """A 64-bit count as INT, NULL when it does not fit."""
    return as_col(count).try_cast("int")
