"""Licence notices in texts, found by comparing word bigrams with templates.

Lines, paragraphs and stretches inside them are normalised to lower-case words. Their sets of bigrams
are compared with each template's by the Dice coefficient, twice the shared bigrams over the sum of
both sizes. Whatever reaches the threshold shares at least one of a template's rarest bigrams, its
anchors. So only texts with an anchor's words are read closely, and only what lies around an anchor is
compared. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.license_texts import TEXTS

# How notices introduce a licence, and the licences' names by SPDX identifier.
NOTICES = [
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This file is distributed under the terms of {}",
]
NAMES = {
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC0-1.0": "the CC0 1.0 Universal Public Domain Dedication",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "ISC": "the ISC License",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
}
# Opening paragraphs of licences that are usually copied whole.
GRANTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:""",
}


def license_templates(spark: SparkSession) -> DataFrame:
    """(``license``, ``template``): every notice with every name, the opening grants, standard headers and texts."""
    notices = [(spdx, notice.format(name)) for spdx, name in NAMES.items() for notice in NOTICES]
    return spark.createDataFrame([*notices, *GRANTS.items(), *TEXTS], "license string, template string")


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _pairs(words: Column) -> Column:
    """Each word but the last with its follower."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b))


def _anchors(templates: list[list[str]], least_dice: float) -> tuple[list[set[str]], list[tuple[str, ...]]]:
    """For each template the bigrams of which a match holds one at least, and the words that tell if a text has any.

    A match shares at least ``least`` of a template's bigrams, so it misses fewer than any chosen set
    of ``all - least + 1``. Chosen are bigrams with long words, as they are rare; words that are in
    many bigrams or already chosen come first, which keeps the words few. Of a bigram without a long
    word, both words must be there.
    """
    chosen: set[tuple[str, ...]] = set()
    anchors = []
    for pairs in templates:
        wanted = len(pairs) - math.ceil(least_dice * len(pairs) / (2 - least_dice)) + 1
        left, found = {tuple(p.split(" ")) for p in pairs}, set()
        while len(found) < wanted:
            long = sorted({w for pair in left for w in pair if len(w) > 5})
            if long:
                word = max(long, key=lambda w: (((w,) in chosen) + 1) * sum(w in pair for pair in left))
                group, hit = (word,), {pair for pair in left if word in pair}
            else:
                group = max(sorted(left), key=lambda pair: max(map(len, pair)))
                hit = {group}
            chosen.add(group)
            found |= hit
            left -= hit
        anchors.append({" ".join(pair) for pair in found})
    return anchors, sorted(chosen)


def _without_overlap(found: Column) -> Column:
    """Of the notices in a text (best first): whole lines and paragraphs, and stretches that add to them.

    A stretch gives way to a better one that it overlaps, and to a line or paragraph with mostly the
    same bigrams that shares as many with its template. Whatever shares fewer than another notice with
    mostly the same bigrams goes too, as a clause does to its whole licence.
    """

    def same(one: Column, other: Column) -> Column:
        return 2 * F.size(F.array_intersect(one["pairs"], other["pairs"])) >= F.least(F.size(one["pairs"]), F.size(other["pairs"]))

    apart = F.aggregate(
        F.filter(found, lambda x: x["inside"]),
        F.filter(found, lambda x: F.lit(False)),
        lambda kept, x: F.when(F.exists(kept, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])), kept).otherwise(F.concat(kept, F.array(x))),
    )
    whole = F.filter(found, lambda x: ~x["inside"])
    added = F.filter(apart, lambda x: ~F.exists(whole, lambda k: (k["shared"] >= x["shared"]) & same(k, x)))
    both = F.concat(whole, added)
    return F.filter(both, lambda x: ~F.exists(both, lambda k: (k["shared"] > x["shared"]) & same(k, x)))


def find_licenses(
    docs: DataFrame, templates: DataFrame, text_col: str = "text", id_col: str = "doc_id", least_dice: float = 0.8
) -> DataFrame:
    """One row per notice found: ``id_col``, ``segment`` (where it stands), ``license``, ``template`` and ``dice``.

    A segment is a line, a paragraph or, inside a longer one or across several, a stretch of as many
    words as the template has. Lines without a letter or digit, such as empty comment lines, end a
    paragraph. Every segment gets its best template, ties going to the smaller identifier and text.
    NULL and empty texts hold none, a repeated row is searched on its own, and a template of fewer
    than two words fits nothing. ``templates`` has ``license`` and ``template``, and is small.
    """
    spark = docs.sparkSession
    pairs = _pairs(_words(F.col("template")))
    known = [r for r in templates.select("license", "template", pairs.alias("pairs")).distinct().collect() if r["pairs"]]
    sets = [list(dict.fromkeys(r["pairs"])) for r in known]
    anchors, needed = _anchors(sets, least_dice)
    least = min(map(len, sets), default=1) * least_dice / (2 - least_dice)
    most = max(map(len, sets), default=0) * (2 - least_dice) / least_dice
    longest = max((len(r["pairs"]) + 1 for r in known), default=1)
    places = [(pair, at, n) for n, r in enumerate(known) for at, pair in enumerate(r["pairs"]) if pair in anchors[n]]
    places = spark.createDataFrame(places, "_pair string, _offset int, _template int")
    wanted = [(n, r["license"], r["template"], len(r["pairs"]) + 1, sets[n]) for n, r in enumerate(known)]
    wanted = spark.createDataFrame(wanted, "_template int, license string, template string, _length int, _t array<string>")

    text = F.col(text_col)
    paragraphs = F.when(text.rlike(r"\n"), F.split(text, r"\n(?:[^\p{L}\p{N}\n]*\n)+")).otherwise(F.array())
    lines = F.transform(F.array_distinct(F.concat(F.split(text, r"\n"), paragraphs)), lambda x: F.struct(x.alias("text"), F.lit(False).alias("inside")))
    plain, possible = F.lower(text), F.lit(False)
    for words in needed:
        possible |= reduce(and_, [plain.contains(word) for word in words])
    # a word keeps what follows it up to the next, so that a stretch can be given as it was written
    tokens = F.regexp_extract_all("_text", F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
    words = F.transform("_tokens", lambda x: F.lower(F.regexp_replace(x, r"[^\p{L}\p{N}]+", "")))
    rare = sorted(set().union(*anchors))

    def around(hit: Column) -> Column:
        """An anchor with what lies around it, or with its whole line or paragraph."""
        start = F.greatest(hit["at"] - longest, F.lit(0))
        near = F.when(F.col("_inside"), F.slice("_tokens", start + 1, F.lit(2 * longest + 1)))
        return F.struct(hit["pair"].alias("_pair"), hit["at"].alias("_place"), start.alias("_from"), near.alias("_near"))

    hits = F.when(F.col("_inside"), F.transform("_pairs", lambda x, at: F.struct(x.alias("pair"), at.alias("at"))))
    hits = hits.otherwise(F.transform("_set", lambda x: F.struct(x.alias("pair"), F.lit(0).alias("at"))))
    whole_text = F.array(F.struct(text.alias("text"), F.lit(True).alias("inside")))
    near = (
        docs.where(possible)
        .select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), F.concat(lines, whole_text).alias("_pieces"))
        .select("_row", "_id", F.posexplode("_pieces").alias("_at", "_piece"))
        .select("_row", "_id", "_at", F.col("_piece.text").alias("_text"), F.col("_piece.inside").alias("_inside"))
        .select("*", tokens.alias("_tokens"))
        .where(F.size("_tokens") > least)
        .select("*", words.alias("_words"))
        .select("*", _pairs(F.col("_words")).alias("_pairs"))
        .select("*", F.array_distinct("_pairs").alias("_set"))
        .where(F.col("_inside") | (F.size("_set") <= most))
        .select("*", F.filter(hits, lambda x: x["pair"].isin(rare)).alias("_hits"))
        .where(F.size("_hits") > 0)
        .select("_row", "_id", "_at", "_inside", F.when(~F.col("_inside"), F.col("_text")).alias("_text"), F.when(~F.col("_inside"), F.col("_set")).alias("_set"), F.transform("_hits", around).alias("_hits"))
        .select("_row", "_id", "_at", "_inside", "_text", "_set", F.inline("_hits"))
    )
    start = F.when(F.col("_inside"), F.col("_place") - F.col("_offset")).otherwise(F.lit(0))
    stretch = F.slice("_near", F.greatest("_start", F.lit(0)) - F.col("_from") + 1, F.col("_length") + F.least("_start", F.lit(0)))
    shared, both = F.size(F.array_intersect("_s", "_t")), F.size("_s") + F.size("_t")
    better = F.when(F.col("_inside"), both - 3 * F.col("_shared")).otherwise(-F.col("dice"))  # the most text explained, or the closest
    found = (
        near.join(F.broadcast(places), "_pair")
        .join(F.broadcast(wanted), "_template")
        .select("*", start.alias("_start"))
        .select("*", F.when(F.col("_inside"), F.regexp_replace(F.array_join(stretch, ""), r"\s+$", "")).otherwise(F.col("_text")).alias("segment"))
        .select("*", F.when(F.col("_inside"), F.array_distinct(_pairs(_words(F.col("segment"))))).otherwise(F.col("_set")).alias("_s"))
        .select("*", shared.alias("_shared"))
        .select("*", (2 * F.col("_shared") / both).alias("dice"))
        .where(F.col("dice") >= least_dice)
    )
    notice = F.struct(
        better.cast("double").alias("order"), "license", "template", "segment", "dice", F.col("_s").alias("pairs"), F.col("_shared").alias("shared"),
        F.col("_inside").alias("inside"), F.col("_start").alias("start"), (F.col("_start") + F.col("_length")).alias("end"),
    )
    return (
        found.groupBy("_row", "_at", "_start")
        .agg(F.first("_id").alias("_id"), F.min(notice).alias("_best"))
        .groupBy("_row")
        .agg(F.first("_id").alias(id_col), F.array_sort(F.collect_list("_best")).alias("_found"))
        .select(id_col, F.explode(_without_overlap(F.col("_found"))).alias("_notice"))
        .select(id_col, "_notice.segment", "_notice.license", "_notice.template", "_notice.dice")
    )
