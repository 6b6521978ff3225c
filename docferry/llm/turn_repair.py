"""Repair of conversations whose turns are damaged or out of order.

A sound conversation has an optional system turn and then user and assistant turns
by turns, ending with the assistant's; or no turn at all.  Every conversation is
reduced to a signature, one letter for each turn: its role and its fault.  All
signatures go into one automaton that shares their endings: a node stands for an
ending, however many conversations have it.  From the last turn back, each node gets
the least cost to repair its ending and the first edit of the best way to do so, for
each state of the grammar.  The best edits for a signature are then read off.

Edits, named by their initials: Keep a turn, Rerole it, Delete it, Insert an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.llm.rows import text_key
from docferry.llm.scratch import Scratch

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: U+0020 and U+0009 to U+000D.
SPACE = " \t\n\x0b\x0c\r"

# States of the grammar: at the start, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn with the role that the grammar asks for next.
EXPECTED = (USER, USER, ASSISTANT, USER)
#: The state after a turn that is kept, by its role's initial.
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {USER: "user", ASSISTANT: "assistant"}


class Ending(NamedTuple):
    """For each state: what the rest costs at least, and the first edit."""

    cost: tuple[int, ...]
    edit: tuple[str, ...]


def _with_inserts(cost: list[float], edit: list[str]) -> Ending:
    """Insert turns where that is cheaper, or as cheap and first by letter."""
    changed = True
    while changed:
        changed = False
        for state in range(4):
            other = (INSERT + cost[EXPECTED[state]], "I")
            if other < (cost[state], edit[state]):
                (cost[state], edit[state]), changed = other, True
    return Ending(tuple(cost), tuple(edit))


NOTHING_LEFT = _with_inserts([0, float("inf"), float("inf"), 0], ["", "~", "~", ""])


def before(sign: str, rest: Ending) -> Ending:
    """The ending that has one more turn in front.

    Two ways from the same state differ in their first edit, so of the cheapest
    ones the first letter alone decides which is first by letters.
    """
    cost, edit = [], []
    for state in range(4):
        ways = [(DELETE + rest.cost[state], "D")]
        if sign != "x":
            extra = TRUNCATED if sign.isupper() else 0
            ways.append((REROLE + extra + rest.cost[EXPECTED[state]], "R"))
            if sign.lower() in KEPT[state]:
                ways.append((extra + rest.cost[KEPT[state][sign.lower()]], "K"))
        best = min(ways)
        cost.append(best[0])
        edit.append(best[1])
    return _with_inserts(cost, edit)


def cheapest_edits(signature: str, endings: list[Ending]) -> str:
    """All edits; ``endings[n]`` stands for the last n turns."""
    out, state, left = [], START, len(signature)
    while edit := endings[left].edit[state]:
        out.append(edit)
        if edit == "K":
            state = KEPT[state][signature[-left].lower()]
        elif edit != "D":
            state = EXPECTED[state]
        left -= edit != "I"
    return "".join(out)


def repair_signatures(signatures: DataFrame) -> DataFrame:
    """The cost and the edits of every distinct ``signature``.

    Signatures are sorted from their last letter on.  What one shares with the one
    before it is then on the stack, so each node of the automaton is worked out once
    and only those of one signature are held.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, endings = "", [NOTHING_LEFT]
        for batch in batches:
            rows = []
            for signature in batch["signature"]:
                turned = signature[::-1]
                shared = next((i for i, (a, b) in enumerate(zip(turned, last)) if a != b), min(len(turned), len(last)))
                del endings[shared + 1:]
                for sign in turned[shared:]:
                    endings.append(before(sign, endings[-1]))
                last = turned
                rows.append((signature, endings[-1].cost[START], cheapest_edits(signature, endings)))
            yield pd.DataFrame(rows, columns=["signature", "cost", "edits"])

    ordered = signatures.select("signature").distinct().repartitionByRange(F.reverse("signature")).sortWithinPartitions(
        F.reverse("signature"))
    return ordered.mapInPandas(run, "signature string, cost long, edits string")


def _clean(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    return turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].cast("long").alias("turn"), role.alias("role"),
        text_key(text).alias("text_key"), text.alias("text"))


def find_faults(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its signature and how often each fault occurs.

    A turn's first fault counts: ``blank`` without any letter or sign, ``duplicate``
    if an earlier turn has its role and text, ``truncated`` if it doesn't end in
    ``.``, ``!`` or ``?``.  ``illegal`` counts neighbours whose roles may not follow
    each other, and ``gaps`` the numbers missing between the first and last turn.

    A signature has an ``x`` for each blank or duplicate turn, else the role's
    initial (``o`` for other roles), as a capital where the turn is truncated.
    """
    rows = _clean(turns)
    trimmed = F.rtrim(rows["text"], F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    rows = rows.select("conv_id", "turn", "role", "text_key", (trimmed == "").alias("blank"),
                       (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("cut"),
                       F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text_key").orderBy(F.col("turn").asc_nulls_first())
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text_key", "copy")
    rows = rows.withColumn("copy", F.row_number().over(same)).withColumn("previous", F.lag("initial").over(order))
    removed = F.col("blank") | (F.col("copy") > 1)
    sign = F.when(removed, "x").when(F.col("cut"), F.upper("initial")).otherwise(F.col("initial"))
    pair = F.concat("previous", "initial")
    each = rows.select(
        "conv_id", "turn", F.struct("turn", "role", "text_key", "copy", sign.alias("sign")).alias("row"),
        F.col("blank").cast("long").alias("blank"), (~F.col("blank") & (F.col("copy") > 1)).cast("long").alias("duplicate"),
        (~removed & F.col("cut")).cast("long").alias("truncated"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).cast("long").alias("illegal"))
    spread = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    return each.groupBy("conv_id").agg(
        F.coalesce(spread, F.lit(0)).cast("long").alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
        F.array_join(F.transform(F.sort_array(F.collect_list("row")), lambda r: r["sign"]), "").alias("signature"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """``find_faults`` with the least ``cost`` to repair each conversation and its ``edits``.

    Turns are ordered by ``turn``, nulls first; where that ties, by role and then a
    digest of the text.  Null roles and texts count as empty; rows without conv_id
    belong to no conversation.  Blank and
    duplicate turns must be deleted.  Of equally cheap edits, the first by letters
    are taken.  An empty table gives no rows.
    """
    scratch = Scratch(turns.sparkSession, "turn-repair")
    faults = scratch.store(find_faults(turns), "faults")
    # Both sides are stored, so that Spark can split a signature that very many share.
    return faults.join(scratch.store(repair_signatures(faults), "repairs"), "signature")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place (from 0), edit, role, text.

    ``plans`` comes from ``plan_repairs`` of the same turns.  The turns of a
    conversation lie one after another in one partition.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, edits, at, state, place, out = None, "", 0, START, 0, []

        def add(edit: str, role: str, text: str) -> None:
            nonlocal place
            out.append((conv_id, place, edit, role, text))
            place += 1

        def insert() -> None:
            nonlocal at, state
            while edits[at:at + 1] == "I":
                state = EXPECTED[state]
                add("I", ROLES[state], "")
                at += 1

        for batch in batches:
            for own, plan, role, text in batch[["conv_id", "edits", "role", "text"]].itertuples(index=False, name=None):
                if plan is not None:
                    conv_id, edits, at, state, place = own, plan, 0, START, 0
                else:
                    edit, at = edits[at], at + 1
                    if edit == "K":
                        state = KEPT[state][role[0]]
                        add(edit, role, text)
                    elif edit == "R":
                        state = EXPECTED[state]
                        add(edit, ROLES[state], text)
                insert()
            yield pd.DataFrame(out, columns=["conv_id", "place", "edit", "role", "text"])
            out.clear()

    rows = _clean(turns).unionByName(plans.select("conv_id", "edits"), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("edits").isNull(), F.col("turn").asc_nulls_first(), "role", "text_key").select(
        "conv_id", "edits", "role", "text")
    return ordered.mapInPandas(run, "conv_id long, place long, edit string, role string, text string")
