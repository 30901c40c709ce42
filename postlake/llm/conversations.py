"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then pairs of a user's and an
assistant's turn. A grammar in Chomsky normal form describes what may stand between any two places of
such a conversation; its places are the start and those after a system, a user's and an assistant's turn:

* ``X[p, q]`` becomes ``X[p, m] X[m, q]`` for every place ``m`` between;
* ``X[p, q]`` becomes one turn if its role leads from ``p`` to ``q``.

The weighted parser fills a table over spans of turns, from single turns to the whole conversation.
Each cell holds the cheapest way to derive its span, as a cost and an audit with a letter for each
edit; of equally cheap ones the first in ASCII order. Turns may also be derived from nothing, which
``INSERTED`` closes over once for all spans. As the grammar has a rule for every place, a span may be
split anywhere and its halves suffice, so the work grows with the conversation's length and not with
its cube. Long conversations are parsed in spans of ``SPAN`` turns by many tasks.

Audits can be compared as they are built: two of one span and cost differ before either ends.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.operators.ranking import number_rows

SPAN = 1024
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # costs; keeping a turn is free
WHITE_SPACE = " \t\n\x0b\x0c\r"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
RULES = {
    "s": [(START, AFTER_SYSTEM)],
    "u": [(START, AFTER_USER), (AFTER_SYSTEM, AFTER_USER), (AFTER_ASSISTANT, AFTER_USER)],
    "a": [(AFTER_USER, AFTER_ASSISTANT)],
}
Cells = dict[tuple[int, int], tuple[int, str]]  # the places around a span -> cost and audit


def _cheapest(ways: list[tuple[tuple[int, int], tuple[int, str]]]) -> Cells:
    cells: Cells = {}
    for places, way in ways:
        if places not in cells or way < cells[places]:
            cells[places] = way
    return cells


def join_spans(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together."""
    return _cheapest(
        [((p, q), (cost + more, audit + then)) for (p, m), (cost, audit) in left.items() for (n, q), (more, then) in right.items() if m == n]
    )


_NOTHING: Cells = {(place, place): (0, "") for place in range(4)}
_ONE_INSERTED = _cheapest([*_NOTHING.items(), *((places, (INSERT, "I")) for role in "ua" for places in RULES[role])])
INSERTED = reduce(join_spans, [_ONE_INSERTED] * 4)


@lru_cache(maxsize=None)
def _turn(code: str) -> Cells:
    """The cells of one turn, inserted ones before it included. ``code`` is its role's initial and its fault's."""
    initial, fault = code
    ways = [((place, place), (DELETE, "D")) for place in range(4)]
    if fault not in "bd":
        more = TRUNCATED if fault == "t" else 0
        ways += [(places, (more, "K")) for places in RULES.get(initial, [])]
        ways += [(places, (REROLE + more, "R")) for role in "ua" for places in RULES[role]]
    return join_spans(INSERTED, _cheapest(ways))


def join_all(spans: list[Cells]) -> Cells:
    """The cells of spans that follow one another, joined in pairs of ever longer ones."""
    while len(spans) > 1:
        spans = [join_spans(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0] if spans else _NOTHING


@lru_cache(maxsize=20_000)
def parse_span(codes: str) -> Cells:
    """The cells of a span, given by two letters for each turn."""
    return join_all([_turn(codes[i : i + 2]) for i in range(0, len(codes), 2)])


def cheapest_repair(spans: list[Cells]) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation, given by its spans in order."""
    whole = join_spans(join_all(spans), INSERTED)
    return min(whole[places] for places in ((START, START), (START, AFTER_ASSISTANT)) if places in whole)


def steps_of(audit: str) -> list[tuple[int | None, int, str | None]]:
    """What the edits leave: for each turn the number of its source (from 1), its place and its new role, if any.

    Pairs have an even number of turns, so an odd total tells that a system turn comes first.
    """
    left = [(edit, source) for edit, source in zip(audit, _sources(audit), strict=True) if edit != "D"]
    odd = len(left) % 2
    return [(None if edit == "I" else source, place, None if edit == "K" else ("user", "assistant")[(place - odd) % 2]) for place, (edit, source) in enumerate(left)]


def _sources(audit: str) -> list[int]:
    source, found = 0, []
    for edit in audit:
        source += edit != "I"
        found.append(source)
    return found


def check_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Turns come in order of ``turn``, NULL first, then
    of role and text. A NULL role or text counts as empty; a NULL ``conv_id`` is a conversation too.
    ``fault`` is ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` (no end mark) or NULL.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    keyed = rows.withColumn("conversation", F.struct("conv_id"))
    numbered = number_rows(keyed, ["conversation"], order, "number").withColumn("said", F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256))
    first = numbered.groupBy("conversation", "said").agg(F.min("number").alias("number")).withColumn("is_new", F.lit(True))
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(ending == "", "blank").when(F.col("is_new").isNull(), "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    return numbered.join(first, ["conversation", "said", "number"], "left").select("conversation", "conv_id", "number", "turn", "role", "text", fault.alias("fault")).checkpoint()


def repair_conversations(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of each conversation of :func:`check_turns`, and the repaired turns.

    The first table has a row per conversation with ``cost`` and ``audit``: K keeps a turn, R gives it
    another role, D deletes it (blank and duplicate ones must go) and I inserts an empty one. The second
    has the turns that remain: ``conversation``, ``conv_id``, ``place`` (from 0), ``role`` and ``text``.
    """

    @F.arrow_udf("array<struct<p:int,q:int,cost:long,audit:string>>")
    def parsed(codes: pa.Array) -> pa.Array:
        cells = [[{"p": p, "q": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in parse_span(code).items()] for code in codes.to_pylist()]
        return pa.array(cells, pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))

    @F.arrow_udf("struct<cost:long,audit:string>")
    def solved(spans: pa.Array) -> pa.Array:
        found = [cheapest_repair([{(c["p"], c["q"]): (c["cost"], c["audit"]) for c in span["cells"]} for span in held]) for held in spans.to_pylist()]
        return pa.array([{"cost": cost, "audit": audit} for cost, audit in found], pa.struct([("cost", pa.int64()), ("audit", pa.string())]))

    @F.arrow_udf("array<struct<number:int,place:int,new_role:string>>")
    def steps(audits: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("number", pa.int32()), ("place", pa.int32()), ("new_role", pa.string())]))
        return pa.array([[dict(zip(("number", "place", "new_role"), step, strict=True)) for step in steps_of(audit)] for audit in audits.to_pylist()], kind)

    initial = F.when(F.left("role", F.lit(1)).isin(*RULES), F.left("role", F.lit(1))).otherwise("-")
    code = F.concat(initial, F.coalesce(F.left("fault", F.lit(1)), F.lit("-")))
    span = F.floor((F.col("number") - 1) / SPAN).alias("span")
    in_order = F.sort_array(F.collect_list(F.struct("number", code.alias("code"))))  # a span's turns at most
    spans = checked.groupBy("conversation", span).agg(F.array_join(F.transform(in_order, lambda t: t["code"]), "").alias("codes"))
    cells = spans.select("conversation", "span", parsed("codes").alias("cells"))
    repairs = cells.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("span", "cells"))).alias("spans"))
    repairs = repairs.select("conversation", solved("spans").alias("repair")).select("conversation", "conversation.conv_id", "repair.*").checkpoint()

    left = repairs.select("conversation", "conv_id", F.explode(steps("audit")).alias("step")).select("conversation", "conv_id", "step.*")
    source = checked.select("conversation", "number", "role", "text")
    turns = left.join(source, ["conversation", "number"], "left").select(
        "conversation", "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return repairs, turns


def conversation_report(checked: DataFrame) -> DataFrame:
    """Per conversation of :func:`check_turns`: its faults, its repair and a digest of the repaired turns.

    ``gaps`` counts the numbers missing between the first and the last ``turn``; ``blank``, ``duplicate``
    and ``truncated`` count faults, and ``illegal`` neighbours whose roles can't follow one another.
    ``repaired_sha256`` is that of the repaired ``role:text`` lines, joined by line breaks.
    """
    repairs, turns = repair_conversations(checked)
    following = checked.select("conversation", (F.col("number") - 1).alias("number"), F.left("role", F.lit(1)).alias("next"))
    pairs = checked.join(following, ["conversation", "number"], "left")
    pair = F.concat(F.left("role", F.lit(1)), "next")
    faults = pairs.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(~pair.isin("su", "ua", "au")).alias("illegal"),
    )
    lines = F.sort_array(F.collect_list(F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))))
    digests = turns.groupBy("conversation").agg(F.sha2(F.array_join(F.transform(lines, lambda t: t["line"]), "\n"), 256).alias("repaired_sha256"))
    found = faults.join(repairs, "conversation").join(digests, "conversation", "left")
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", digest)
