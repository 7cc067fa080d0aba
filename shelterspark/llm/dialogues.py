"""Repair of conversations whose turns are missing, empty, repeated, cut short or out of order.

A sound conversation may open with the system and then alternates between user and
assistant, who speaks last.  The cheapest edits that make it so are found by one
dynamic program over whole numbers.  A number's high digits are the cost and its low
digits the letters of the edits, so the smaller number is the better repair, and of
two equally cheap ones the alphabetically first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space as the word pattern of this package has it.
BLANKS = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
# The initials that may follow each one, and those that may stand last; the empty text is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
LAST = ("", "a")
CHANGE, DELETE = 3, 4
# Edits in alphabetical order; the digit 0 fills the places after the last one.
DELETED, INSERTED, KEPT, RENAMED = 1, 2, 3, 4
LETTERS, DIGIT = "-DIKR", 3

COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired")
REPORT = ", ".join(f"{c} long" for c in COLUMNS[:6]) + ", audit string, repaired array<struct<role:string,text:string>>"
KINDS = (*[pa.int64()] * 6, pa.string(), pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})))


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn, or an empty text."""
    seen, found = set(), []
    for turn in turns:
        body = turn[1].rstrip(BLANKS)
        found.append("blank" if not body else "duplicate" if turn in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def cheapest_edits(initials: list[str], found: list[str]) -> tuple[int, str]:
    """The cost and the letters of the best repair of turns with these initials and faults.

    The program runs from the last turn to the first.  An edit put in front moves the
    letters behind it by one place.  Two inserted turns in a row are the most that can help.
    """
    width = DIGIT * 3 * (len(initials) + 1)
    letters = (1 << width) - 1

    def then(edit: int, cost: int, rest: int) -> int:
        return ((rest >> width) + cost << width) + (edit << width - DIGIT) + ((rest & letters) >> DIGIT)

    never = 1 << width + 64
    best = {state: 0 if state in LAST else never for state in NEXT}
    for at in range(len(initials), -1, -1):
        if at < len(initials):
            initial, fault, after = initials[at], found[at], best
            best = {state: then(DELETED, DELETE, after[state]) for state in NEXT}
            if fault not in ("blank", "duplicate"):
                extra = CHANGE if fault == "truncated" else 0
                for state, follow in NEXT.items():
                    options = [then(RENAMED, CHANGE + extra, after[i]) for i in follow if i in ROLES]
                    if initial and initial in follow:
                        options.append(then(KEPT, extra, after[initial]))
                    best[state] = min(best[state], *options)
        for _ in range(2):
            best = {s: min(best[s], *(then(INSERTED, CHANGE, best[i]) for i in NEXT[s] if i in ROLES)) for s in NEXT}
    cost, rest = best[""] >> width, best[""] & letters
    digits = (rest >> shift & (1 << DIGIT) - 1 for shift in range(width - DIGIT, -1, -DIGIT))
    return cost, "".join(LETTERS[d] for d in digits if d)


def edited(turns: list[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The repaired turns."""
    state, rest = "", iter(turns)
    for letter in audit:
        role, text = next(rest) if letter != "I" else ("", "")
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES[next(i for i in NEXT[state] if i in ROLES)]
        state = role[0]
        yield role, text


def report(numbers: list[int], turns: list[tuple[str, str]]) -> tuple:
    """What is wrong with a conversation and how it reads once repaired (see ``REPORT``)."""
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(initials, found)
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(found.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        [{"role": role, "text": text} for role, text in edited(turns, audit)],
    )


def repaired(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations`` or ``turns``, with the columns ``REPORT``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken in order of their
    number, NULL first, then by role and text.  A NULL role or text counts as one space, and a NULL
    ``conv_id`` is a conversation of its own.  One without turns has zeros and nothing repaired.  The
    turns of a conversation pass through one task in a stream, as each edit depends on all others.
    """
    one_space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = turns.select("conv_id", F.lit(True).alias("present"), "turn", one_space("role"), one_space("text"))
    named = conversations.select("conv_id").distinct().selectExpr("conv_id", "false", "cast(null as bigint)", "''", "''")

    def reports(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, found in groupby(rows, key=lambda row: row[0]):
            found = [row[2:] for row in found if row[1]]
            yield conv_id, *report([turn for turn, _, _ in found if turn is not None], [row[1:] for row in found])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            rows = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
            done, kinds = reports(rows), [first.schema.field("conv_id").type, *KINDS]
            while part := list(islice(done, 1000)):
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*part), kinds)], ["conv_id", *COLUMNS])

    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}"
    order = ("conv_id", "turn", "role", "text")
    return rows.union(named).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(repair, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, costs and edits of every conversation, with a digest of its repaired text."""
    text = F.array_join(F.transform("repaired", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)), "\n")
    return repaired(turns, conversations).withColumn("repaired_sha256", F.sha2(text, 256)).drop("repaired")
